"""Overviews: engagement of accounts, reach of campaigns, and enrichment steps done and open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEVER_CLASSIFIED = dt.date(1970, 1, 1)
# The tag, and the tagger, that mark an address as enhanced.
ENHANCED_TAG, ENHANCING_TAGGER = 12, 16


def live_ids(crmentity: DataFrame) -> DataFrame:
    return crmentity.where("deleted = 0").select("crmid")


def account_engagement(interactions: DataFrame, crmentity: DataFrame, accounts: DataFrame,
                       contactdetails: DataFrame) -> DataFrame:
    """Per live account: its live contacts, and the interactions of their addresses.

    Addresses match in lower case, untrimmed.  An interaction counts once for an account even if
    several of its contacts share the address.  The log is reduced to one row per address, type
    and day before it meets the contacts, so a busy address stays small.
    """
    live = live_ids(crmentity)
    contacts = (contactdetails.join(live, F.col("contactid") == F.col("crmid"), "left_semi")
                .where("accountid is not null").select("accountid", F.lower("email").alias("address")))
    events = (interactions.where("email is not null and email <> ''")
              .groupBy(F.lower("email").alias("address"), F.to_date("occurred_at").alias("day"), "interaction_type_id")
              .agg(F.count("*").alias("n"), F.max("occurred_at").alias("latest")))
    shared = contacts.groupBy("accountid", "address").agg(F.count("*").alias("sharing"))
    people = shared.groupBy("accountid").agg(F.sum("sharing").alias("contacts"))
    active = shared.join(events.select("address").distinct(), "address").groupBy("accountid").agg(
        F.sum("sharing").alias("engaged_contacts"))
    engaged = shared.join(events, "address").groupBy("accountid").agg(
        F.sum("n").alias("interactions"), F.count_distinct("interaction_type_id").alias("interaction_types_used"),
        F.count_distinct("day").alias("active_days"), F.max("latest").alias("last_interaction"))
    found = accounts.join(live, F.col("accountid") == F.col("crmid"), "left_semi").select("accountid", "accountname")
    for part in (people, active, engaged):
        found = found.join(part, "accountid", "left")
    counts = ["contacts", "engaged_contacts", "interactions", "interaction_types_used", "active_days"]
    return found.select("accountid", "accountname", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        "last_interaction")


def campaign_performance(stored: DataFrame, added: DataFrame, crmentity: DataFrame, contactdetails: DataFrame,
                         contactscf: DataFrame) -> DataFrame:
    """Per campaign: clicks, clickers, and how many of them are live contacts and customers.

    ``stored`` and ``added`` are click tables that share no row.  Clickers are distinct addresses
    as typed; one is known if it equals a live contact's lower-cased address.  Clicks are reduced
    to one row per campaign and address first, so neither a busy campaign nor a busy address is
    gathered in one task.  Clicks without a campaign form one group.
    """
    columns = ["campaign_id", "email", "timestamp"]
    clicks = stored.select(*columns, F.lit(0).alias("new")).union(added.select(*columns, F.lit(1)))
    clickers = clicks.groupBy("campaign_id", "email").agg(
        F.count("*").alias("clicks"), F.sum("new").alias("new"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"))
    people = (contactdetails.where("email is not null").join(live_ids(crmentity), F.col("contactid") == F.col("crmid"), "left_semi")
              .join(contactscf.select("contactid", "cf_927"), "contactid", "left")
              .groupBy(F.lower("email").alias("email")).agg(F.count_if(F.col("cf_927") == "1").alias("buying")))
    return clickers.join(people, "email", "left").groupBy("campaign_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("new").alias("new_clicks"), F.count("email").alias("clickers"),
        F.count("buying").alias("known_clickers"), F.count_if(F.col("buying") > 0).alias("customers"),
        F.min("first").alias("first_click"), F.max("last").alias("last_click"))


def enrichment_status(crmentity: DataFrame, accounts: DataFrame, accountscf: DataFrame, contactdetails: DataFrame,
                      contactscf: DataFrame, phone_enrichment_logs: DataFrame, freetagged_objects: DataFrame) -> DataFrame:
    """Which enrichment steps are done for each live account and contact, and how many are open."""
    def yes(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    unknown = F.lit(None).cast("boolean")
    both = accounts.select("accountid").join(accountscf, "accountid", "left").select(
        F.lit("account").alias("entity"), F.col("accountid").alias("id"),
        yes(F.col("cf_925") > F.lit(NEVER_CLASSIFIED)).alias("classified"), unknown.alias("email_verified"),
        F.col("cf_943").isNotNull().alias("address_started"),
    ).union(contactdetails.select("contactid").join(contactscf, "contactid", "left").select(
        F.lit("contact"), "contactid", unknown, yes(F.col("cf_907") != ""), F.col("cf_941").isNotNull()))
    phones = phone_enrichment_logs.where("Phone not in ('', 'None')").select(F.col("crmid").alias("id")).distinct().withColumn(
        "phone", F.lit(True))
    tagged = freetagged_objects.where((F.col("tag_id") == ENHANCED_TAG) & (F.col("tagger_id") == ENHANCING_TAGGER)
                                      & F.col("module").isNotNull())
    enhanced = tagged.select(F.col("object_id").alias("id")).distinct().withColumn("enhanced", F.lit(True))
    headers = crmentity.where("deleted = 0").select(F.col("crmid").alias("id"), "smownerid")
    found = both.join(headers, "id").join(phones, "id", "left").join(enhanced, "id", "left").select(
        "entity", F.col("id").alias("crmid"), "smownerid", "classified", "email_verified", yes(F.col("phone")).alias("phone_found"),
        "address_started", yes(F.col("enhanced")).alias("address_enhanced"))
    steps = ["classified", "email_verified", "phone_found", "address_started", "address_enhanced"]
    still_open = [F.when(~F.col(s), 1).otherwise(0) for s in steps]
    return found.withColumn("open_steps", sum(still_open[1:], still_open[0]))
