"""Who might buy, and why others did: unknown visitors, channels before purchases, and purchase scores.

Addresses match without outer white space and regardless of case.  Logs are reduced per address before they meet
contacts, so an address that holds much of a log stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import address_key, date_lit, small_side
from crmlake.operators.overviews import live_ids
from crmlake.sources.store import staged

WEB_FORM, SOCIAL = 42, 2
# A purchase within this many days is what a score predicts.
HORIZON_DAYS = 90
RECENT_DAYS = (7, 30, HORIZON_DAYS)
# One contact in so many is kept from learning while the model's quality is measured.
TEST_SHARE = 5


def live_contacts(crmentity: DataFrame, contactdetails: DataFrame) -> DataFrame:
    return contactdetails.join(live_ids(crmentity), F.col("contactid") == F.col("crmid"), "left_semi")


def new_leads(interactions: DataFrame, email_clicks: DataFrame, crmentity: DataFrame, contactdetails: DataFrame,
              accountscf: DataFrame) -> DataFrame:
    """Every address that interacts or clicks but is no live contact's, with the live account of its domain and its owner.

    Where several live accounts have the domain, the lowest id counts.
    """
    one, none = F.lit(1), F.lit(0)
    events = interactions.select(
        address_key(F.col("email")).alias("email"), one.alias("interaction"),
        F.when(F.col("interaction_type_id") == WEB_FORM, 1).otherwise(0).alias("form"), none.alias("click"), F.col("occurred_at").alias("at"),
    ).union(email_clicks.select(address_key(F.col("email")), none, none, one, "timestamp"))
    seen = events.where("email is not null").groupBy("email").agg(
        F.sum("interaction").alias("interactions"), F.sum("form").alias("web_forms"), F.sum("click").alias("clicks"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    known = live_contacts(crmentity, contactdetails).select(F.explode(F.array("email", "secondaryemail")).alias("email")).select(
        address_key(F.col("email")).alias("email")).where("email is not null")
    owners = (accountscf.select("accountid", address_key(F.col("cf_869")).alias("domain")).where("domain is not null")
              .join(crmentity.where("deleted = 0").select(F.col("crmid").alias("accountid"), "smownerid"), "accountid")
              .groupBy("domain").agg(F.min(F.struct("accountid", "smownerid")).alias("account")))
    # Written first, so that the join can split a mail provider's domain that many leads share.
    owners = staged(owners, "domain_owners")
    domain = F.when(F.contains("email", F.lit("@")), F.substring_index("email", "@", -1))
    return (seen.join(known, "email", "left_anti").withColumn("domain", domain).join(owners, "domain", "left")
            .select(*seen.columns, "account.accountid", "account.smownerid"))


def purchase_attribution(interactions: DataFrame, interaction_types: DataFrame, email_clicks: DataFrame, crmentity: DataFrame,
                         contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """Per interaction type and campaign: touches of buyers before their first purchase, and the buyers' credit.

    A buyer's first and last touch each count for one channel; ties go to the first source, then channel, nulls last.
    Each buyer's credit of 1 is shared equally among all touches.
    """
    bought = (live_contacts(crmentity, contactdetails).join(contactscf.where("cf_929 is not null").select("contactid", "cf_929"), "contactid")
              .groupBy(address_key(F.col("email")).alias("address")).agg(F.min("cf_929").alias("bought")).where("address is not null"))
    names = small_side(interaction_types.select(F.col("id").alias("interaction_type_id"), F.col("name").alias("channel")))

    def daily(log: DataFrame, channel: str, at: str) -> DataFrame:
        return (log.where(F.col(at).isNotNull()).groupBy(address_key(F.col("email")).alias("address"), channel, F.to_date(at).alias("day"))
                .agg(F.count("*").alias("n"), F.min(at).alias("first"), F.max(at).alias("last")).where("address is not null"))
    days = daily(interactions, "interaction_type_id", "occurred_at").join(names, "interaction_type_id", "left").select(
        F.lit("interaction").alias("source"), "channel", "address", "day", "n", "first", "last",
    ).union(daily(email_clicks, "campaign_id", "timestamp").select(F.lit("click"), "campaign_id", "address", "day", "n", "first", "last"))
    # At most one row per buyer and channel from here on.
    touches = days.join(bought, "address").where("day < bought").groupBy("address", "source", "channel").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    buyer = Window.partitionBy("address")
    order = [F.col("source"), F.asc_nulls_last("channel")]
    ranked = touches.select(
        "source", "channel", "n", (F.col("n") / F.sum("n").over(buyer)).alias("credit"),
        F.row_number().over(buyer.orderBy("first", *order)).alias("from_first"),
        F.row_number().over(buyer.orderBy(F.desc("last"), *order)).alias("from_last"))
    return ranked.groupBy("source", "channel").agg(
        F.sum("n").alias("touches"), F.count("*").alias("buyers"), F.count_if(F.col("from_first") == 1).alias("first_touch_buyers"),
        F.count_if(F.col("from_last") == 1).alias("last_touch_buyers"), F.sum("credit").alias("credit"))


# Purchase scores ------------------------------------------------------------------------

def activity(interactions: DataFrame, email_clicks: DataFrame, day: dt.date) -> DataFrame:
    """Per address, what it did before ``day``: how much, of which types and how recently."""
    def known(log: DataFrame, kind: Column, at: str) -> DataFrame:
        return log.where(F.col(at) < date_lit(day)).select(
            address_key(F.col("email")).alias("address"), kind.cast("int").alias("kind"), F.datediff(date_lit(day), at).alias("age"))
    # Clicks are a kind of their own that no interaction type has.
    clicks, events = F.col("kind") == -1, F.coalesce(F.col("kind") != -1, F.lit(True))
    log = known(interactions, F.col("interaction_type_id"), "occurred_at").union(known(email_clicks, F.lit(-1), "timestamp"))
    counts = {f"{name}_{days}": F.count_if(is_kind & (F.col("age") <= days))
              for name, is_kind in (("events", events), ("clicks", clicks)) for days in RECENT_DAYS}
    return log.where("address is not null").groupBy("address").agg(
        *[n.alias(name) for name, n in counts.items()],
        F.count_if(events).alias("events_ever"), F.count_if(clicks).alias("clicks_ever"),
        F.count_if(F.col("kind") == WEB_FORM).alias("forms_ever"), F.count_if(F.col("kind") == SOCIAL).alias("social_ever"),
        F.count_distinct("kind").alias("kinds"), F.min("age").alias("age"))


def score_inputs(contacts: DataFrame, interactions: DataFrame, email_clicks: DataFrame, day: dt.date) -> DataFrame:
    """``contacts(contactid, email, bought)`` that had not bought before ``day``, with the numbers a score is made of."""
    known = activity(interactions, email_clicks, day)
    # A contact without an address gets a key of its own that no address can be.
    key = F.coalesce(address_key(F.col("email")), F.concat(F.lit(" "), F.col("contactid").cast("string")))
    open_then = contacts.where(F.col("bought").isNull() | (F.col("bought") >= date_lit(day))).withColumn("address", key)
    counts = [c for c in known.columns if c not in ("address", "age")]
    some = [F.coalesce(F.col(c) > 0, F.lit(False)).cast("double").alias(f"any_{c}") for c in counts]
    size = [F.log1p(F.coalesce(c, F.lit(0))).alias(f"log_{c}") for c in counts]
    recency = F.coalesce(1 / (1 + F.col("age") / 30), F.lit(0.0)).alias("recency")
    return open_then.join(known, "address", "left").select("contactid", "bought", *some, *size, recency)


def learn_scores(inputs: DataFrame) -> PipelineModel:
    """A logistic regression on ``inputs`` with a ``label``."""
    names = [c for c in inputs.columns if c not in ("contactid", "bought", "label")]
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="inputs"),
                            LogisticRegression(featuresCol="inputs", regParam=1e-4, maxIter=50)]).fit(inputs)


def with_label(inputs: DataFrame, until: dt.date) -> DataFrame:
    """``inputs`` with ``label`` 1 for contacts that bought before ``until``."""
    return inputs.withColumn("label", F.coalesce(F.col("bought") < date_lit(until), F.lit(False)).cast("double"))


def scored(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    return model.transform(inputs).withColumn("score", vector_to_array("probability")[1])


def score_quality(labelled: DataFrame) -> DataFrame:
    """One row on contacts that a trial model did not learn from: their number, share of buyers, mean score and ranking quality.

    ``ranking`` is the share of pairs of a buyer and another in which the buyer scores higher; null without such pairs.
    """
    apart = F.pmod(F.xxhash64("contactid"), F.lit(TEST_SHARE)) == 0
    rest, kept = labelled.where(~apart), labelled.where(apart)
    spark = labelled.sparkSession
    if rest.isEmpty() or kept.isEmpty():
        return spark.createDataFrame([], "contacts long, bought double, mean_score double, ranking double")
    judged = scored(learn_scores(rest), kept)
    row = judged.agg(F.count("*"), F.avg("label"), F.avg("score")).first()
    ranking = BinaryClassificationEvaluator().evaluate(judged) if 0 < row[1] < 1 else None
    return spark.createDataFrame([(*row, ranking)], "contacts long, bought double, mean_score double, ranking double")
