"""Customer status messages applied to contacts and accounts.

A message says that the customer behind an email (a contact) or a domain (an
account) became ``active`` or ``inactive``.  Keys are lower-cased, not trimmed, and
match *live* entities: header ``deleted = 0`` and a custom-field row.

* An activation marks the lowest-id live match as a customer (flag ``'1'``, first
  purchase dated today).  A key with no live match creates one new entity from its
  earliest activation.
* A deactivation marks **every** live match as an ex-customer (flag ``'0'``, dated
  today) and never creates anything.

A mixed feed is applied in arrival order without replaying it message by message:
per key it is enough to know the first and last activation and the last
deactivation.  All steps are aggregates per key (combined partially before the
shuffle, so a key that holds a large share of the feed costs one small row per
task) and equi-joins on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.functions.expressions import date_lit, ts_lit, unicode_strip
from crmlake.operators.records import ACCOUNT_CF_TEXT_DEFAULT_BLANK, as_table, number_by_seq
from crmlake.sources import feed as fd

ACTIVE, INACTIVE = "active", "inactive"
CONTACT, ACCOUNT = "contact", "account"
STATUS_SOURCE = "Customer Status Update"
# Names given to a contact created by an activation that sends none.
DEFAULT_FIRSTNAME, DEFAULT_LASTNAME = "Valued", "Customer"
FIRSTNAME_MAX, LASTNAME_MAX, ACCOUNTNAME_MAX = 40, 80, 100
# Custom-field columns per entity kind: (table, id, flag, first purchase, ex-customer).
CUSTOM = {
    CONTACT: ("contactscf", "contactid", "cf_927", "cf_929", "cf_931"),
    ACCOUNT: ("accountscf", "accountid", "cf_933", "cf_935", "cf_937"),
}
KEY_FIELD = {CONTACT: "email", ACCOUNT: "domain"}


# Messages --------------------------------------------------------------------------

def status_messages(items: DataFrame) -> DataFrame:
    """One row per customer-status message (``seq, doc``), judged.

    Columns: ``seq, status, data_type, key_text`` (the email or domain as typed),
    ``match_key`` (lower-cased), ``firstname, lastname, accountname`` (as sent) and
    ``reject_reason`` (null for a usable message): ``unknown_status`` unless the
    trimmed, lower-cased status is active or inactive; ``unknown_type`` unless
    ``dataType`` is exactly contact or account; ``missing_key`` for an absent,
    null or empty email or domain.
    """
    doc = F.col("doc")
    status = F.lower(unicode_strip(fd.text(doc, "status")))
    data_type = fd.text(doc, "dataType")
    key_text = (F.when(data_type == CONTACT, fd.text(doc, KEY_FIELD[CONTACT]))
                .when(data_type == ACCOUNT, fd.text(doc, KEY_FIELD[ACCOUNT])))
    reason = (F.when(~F.coalesce(status.isin(ACTIVE, INACTIVE), F.lit(False)), F.lit("unknown_status"))
              .when(~F.coalesce(data_type.isin(CONTACT, ACCOUNT), F.lit(False)), F.lit("unknown_type"))
              .when(key_text.isNull() | (key_text == ""), F.lit("missing_key")))
    return items.select(
        "seq", status.alias("status"), data_type.alias("data_type"), key_text.alias("key_text"),
        F.lower(key_text).alias("match_key"),
        fd.text(doc, "firstname").alias("firstname"), fd.text(doc, "lastname").alias("lastname"),
        fd.text(doc, "accountname").alias("accountname"), reason.alias("reject_reason"),
    )


# Live entities ---------------------------------------------------------------------

def live_contacts(crmentity: DataFrame, contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """``data_type, match_key, crmid, name1, name2`` of live contacts with an email."""
    live = crmentity.where(F.col("deleted") == 0).select(F.col("crmid").alias("contactid"))
    return (contactdetails.where(F.col("email").isNotNull())
            .join(live, "contactid", "left_semi")
            .join(contactscf.select("contactid"), "contactid", "left_semi")
            .select(F.lit(CONTACT).alias("data_type"), F.lower("email").alias("match_key"),
                    F.col("contactid").alias("crmid"), F.col("firstname").alias("name1"),
                    F.col("lastname").alias("name2")))


def live_accounts(crmentity: DataFrame, accounts: DataFrame, accountscf: DataFrame) -> DataFrame:
    """``data_type, match_key, crmid, name1, name2`` of live accounts with a domain."""
    live = crmentity.where(F.col("deleted") == 0).select(F.col("crmid").alias("accountid"))
    cf = (accountscf.where(F.col("cf_869").isNotNull()).select("accountid", "cf_869")
          .join(live, "accountid", "left_semi"))
    return (cf.join(accounts.select("accountid", "accountname"), "accountid", "left")
            .select(F.lit(ACCOUNT).alias("data_type"), F.lower("cf_869").alias("match_key"),
                    F.col("accountid").alias("crmid"), F.col("accountname").alias("name1"),
                    F.lit(None).cast("string").alias("name2")))


def _seq_when(cond: Column) -> Column:
    return F.when(cond, F.col("seq"))


def _earliest(cond: Column, *cols: str) -> Column:
    """The struct ``(seq, cols...)`` of the earliest message meeting ``cond``."""
    return F.min(F.when(cond, F.struct("seq", *cols)))


# Mixed feed ------------------------------------------------------------------------

def key_summaries(messages: DataFrame) -> DataFrame:
    """Per ``data_type, match_key`` of usable messages: first and last activation, last
    deactivation and the earliest activation's sent fields (``first``)."""
    ok = messages.where(F.col("reject_reason").isNull())
    active = F.col("status") == ACTIVE
    return ok.groupBy("data_type", "match_key").agg(
        F.min(_seq_when(active)).alias("first_active"),
        F.max(_seq_when(active)).alias("last_active"),
        F.max(_seq_when(~active)).alias("last_inactive"),
        _earliest(active, "key_text", "firstname", "lastname", "accountname").alias("first"),
    )


def matched_entities(messages: DataFrame, live: DataFrame) -> DataFrame:
    """The ``live`` entities that usable messages name."""
    named = messages.where(F.col("reject_reason").isNull()).select("data_type", "match_key").distinct()
    return live.join(named, ["data_type", "match_key"], "left_semi")


def key_targets(messages: DataFrame, matched: DataFrame) -> DataFrame:
    """:func:`key_summaries` with each key's lowest-id match as ``t``, null without one."""
    lowest = matched.groupBy("data_type", "match_key").agg(F.min(F.struct("crmid", "name1", "name2")).alias("t"))
    return key_summaries(messages).join(lowest, ["data_type", "match_key"], "left")


def status_changes(messages: DataFrame, live: DataFrame, counter: int, *, create: bool = True) -> DataFrame:
    """The entities a status feed changes, one row each, and the entities it creates.

    ``messages`` from :func:`status_messages`; ``live`` from :func:`live_contacts`
    and/or :func:`live_accounts` (the entities that exist before the feed);
    ``counter`` the highest issued id.  Columns: ``data_type, match_key, crmid,
    created, active_flag, purchase_set, ex_set, key_text, name1, name2`` where the
    names are the stored ones for existing entities and the new ones for created
    entities, and ``purchase_set`` / ``ex_set`` say whether the first-purchase or
    ex-customer date is set to today.

    Per key, the target of activations is the lowest-id live match; deactivations
    reach every live match.  Without a live match the earliest activation creates
    the entity; deactivations before it find nothing, later ones reach it.  The
    target's flag follows the key's last effective message.  New ids follow
    ``counter`` in the order of the creating message's ``seq``.  With ``create``
    false (a feed known to hold no activations) the creation step is left out.
    """
    matched = matched_entities(messages, live)
    return target_changes(key_targets(messages, matched), matched, counter, create=create)


def target_changes(per_key: DataFrame, matched: DataFrame, counter: int, *, create: bool = True) -> DataFrame:
    """:func:`status_changes` from its two intermediate tables, which are read several times."""
    # Existing targets: every message of the key took effect on them.
    existing = per_key.where(F.col("t").isNotNull()).select(
        "data_type", "match_key", F.col("t.crmid").alias("crmid"), F.lit(False).alias("created"),
        F.when(F.coalesce(F.col("last_active"), F.lit(-1)) > F.coalesce(F.col("last_inactive"), F.lit(-1)),
               F.lit("1")).otherwise(F.lit("0")).alias("active_flag"),
        F.col("first_active").isNotNull().alias("purchase_set"),
        F.col("last_inactive").isNotNull().alias("ex_set"),
        F.col("first.key_text").alias("key_text"), F.col("t.name1").alias("name1"), F.col("t.name2").alias("name2"),
    )
    # Other live matches take only the deactivations.
    others = (matched.join(per_key.where(F.col("last_inactive").isNotNull())
                           .select("data_type", "match_key", F.col("t.crmid").alias("_target")),
                           ["data_type", "match_key"])
              .where(F.col("crmid") != F.col("_target"))
              .select("data_type", "match_key", "crmid", F.lit(False).alias("created"), F.lit("0").alias("active_flag"),
                      F.lit(False).alias("purchase_set"), F.lit(True).alias("ex_set"),
                      F.lit(None).cast("string").alias("key_text"), "name1", "name2"))
    if not create:
        return existing.unionByName(others)
    # Keys without a live match: the earliest activation creates the entity.
    to_create = per_key.where(F.col("t").isNull() & F.col("first_active").isNotNull())
    numbered = number_by_seq(to_create.withColumn("_seq", F.col("first_active")), counter, seq_col="_seq",
                             out_col="crmid")
    is_contact = F.col("data_type") == CONTACT
    name1 = F.when(is_contact, F.substring(F.coalesce(F.col("first.firstname"), F.lit(DEFAULT_FIRSTNAME)), 1,
                                           FIRSTNAME_MAX)).otherwise(
        F.substring(F.coalesce(F.col("first.accountname"), F.col("first.key_text")), 1, ACCOUNTNAME_MAX))
    name2 = F.when(is_contact, F.substring(F.coalesce(F.col("first.lastname"), F.lit(DEFAULT_LASTNAME)), 1,
                                           LASTNAME_MAX))
    created = numbered.select(
        "data_type", "match_key", "crmid", F.lit(True).alias("created"),
        F.when(F.coalesce(F.col("last_inactive"), F.lit(-1)) > F.col("last_active"), F.lit("0"))
        .otherwise(F.lit("1")).alias("active_flag"),
        F.lit(True).alias("purchase_set"),
        F.coalesce(F.col("last_inactive") > F.col("first_active"), F.lit(False)).alias("ex_set"),
        F.col("first.key_text").alias("key_text"), name1.alias("name1"), name2.alias("name2"),
    )
    return existing.unionByName(others).unionByName(created)


def apply_to_custom_fields(custom: DataFrame, changes: DataFrame, data_type: str, *,
                           as_of: dt.datetime) -> DataFrame:
    """A new version of the custom-field table of ``data_type`` with ``changes`` applied.

    Rows of changed entities take the new flag and today's dates where set; other
    rows pass through unchanged.  Created entities are not added here.
    """
    table, key, flag, purchase, ex = CUSTOM[data_type]
    today = date_lit(as_of.date())
    c = (changes.where((F.col("data_type") == data_type) & ~F.col("created"))
         .select(F.col("crmid").alias(key), F.col("active_flag").alias("_flag"),
                 F.col("purchase_set").alias("_p"), F.col("ex_set").alias("_e")))
    joined = custom.join(c, key, "left")
    hit = F.col("_flag").isNotNull()
    out = []
    for name in custom.columns:
        if name == flag:
            out.append(F.when(hit, F.col("_flag")).otherwise(F.col(name)).alias(name))
        elif name == purchase:
            out.append(F.when(hit & F.col("_p"), today).otherwise(F.col(name)).alias(name))
        elif name == ex:
            out.append(F.when(hit & F.col("_e"), today).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def created_entity_tables(changes: DataFrame, *, as_of: dt.datetime,
                          names: list[str] | None = None) -> dict[str, DataFrame]:
    """Rows of every table (or of ``names``) for entities created by activations.

    Contacts get rows in all five contact tables; accounts get header, account and
    custom-field rows only (no address rows).
    """
    now, today = ts_lit(as_of), date_lit(as_of.date())
    new = changes.where("created")
    header = new.select(
        F.col("crmid"), F.when(F.col("data_type") == CONTACT, F.lit("Contacts")).otherwise(F.lit("Accounts"))
        .alias("setype"), F.lit(1).alias("smcreatorid"), F.lit(1).alias("smownerid"), F.lit(1).alias("modifiedby"),
        now.alias("createdtime"), now.alias("modifiedtime"), F.lit(0).alias("version"), F.lit(1).alias("presence"),
        F.lit(0).alias("deleted"), F.lit(STATUS_SOURCE).alias("source"))
    contacts = new.where(F.col("data_type") == CONTACT)
    accounts = new.where(F.col("data_type") == ACCOUNT)
    cid = F.col("crmid")
    ex_date = F.when(F.col("ex_set"), today)
    builders = {
        "crmentity": lambda: as_table(header, "crmentity"),
        "contactdetails": lambda: as_table(contacts.select(
            cid.alias("contactid"), F.concat(F.lit("CON"), cid.cast("string")).alias("contact_no"),
            F.col("name1").alias("firstname"), F.col("name2").alias("lastname"), F.col("key_text").alias("email")),
            "contactdetails"),
        "contactsubdetails": lambda: as_table(contacts.select(cid.alias("contactsubscriptionid")), "contactsubdetails"),
        "contactaddress": lambda: as_table(contacts.select(cid.alias("contactaddressid")), "contactaddress"),
        "contactscf": lambda: as_table(contacts.select(
            cid.alias("contactid"), F.col("active_flag").alias("cf_927"), today.alias("cf_929"),
            ex_date.alias("cf_931")), "contactscf"),
        "accounts": lambda: as_table(accounts.select(
            cid.alias("accountid"), F.concat(F.lit("ACC"), cid.cast("string")).alias("account_no"),
            F.col("name1").alias("accountname")), "accounts"),
        "accountscf": lambda: as_table(accounts.select(
            cid.alias("accountid"), F.col("key_text").alias("cf_869"),
            *[F.lit("").alias(c) for c in ACCOUNT_CF_TEXT_DEFAULT_BLANK if c != "cf_869"],
            date_lit(dt.date(1970, 1, 1)).alias("cf_925"), F.col("active_flag").alias("cf_933"),
            today.alias("cf_935"), ex_date.alias("cf_937")), "accountscf"),
    }
    return {n: build() for n, build in builders.items() if names is None or n in names}


def unmatched_keys(messages: DataFrame, live: DataFrame) -> DataFrame:
    """Usable messages whose key matches no live entity: ``seq, data_type, match_key, status``."""
    ok = messages.where(F.col("reject_reason").isNull())
    return (ok.join(live.select("data_type", "match_key"), ["data_type", "match_key"], "left_anti")
            .select("seq", "data_type", "match_key", "status"))
