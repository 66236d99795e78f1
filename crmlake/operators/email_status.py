"""Email delivery logs applied to contacts' email verdicts.

Each delivery log is judged once (address, verdict, date; see
:func:`crmlake.operators.cleaning.judge_delivery_logs`).  Per address the valid log
that arrived last wins, whatever date it carries.  Every contact whose lower-cased
email equals that address and that has a custom-field row takes the verdict and
date, deleted or not.

All steps are aggregates and equi-joins on the address: the winner per address is
a ``max_by`` that combines partially before the shuffle, so an address that holds a
large share of all logs does not gather its logs into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contact_keys(contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """``contactid, email_key`` of contacts with a custom-field row (email lower-cased, not trimmed)."""
    return (contactdetails.where(F.col("email").isNotNull())
            .select("contactid", F.lower("email").alias("email_key"))
            .join(contactscf.select("contactid"), "contactid", "left_semi"))


def latest_verdicts(judged: DataFrame) -> DataFrame:
    """Per address, the verdict and date of its valid log with the highest ``seq``."""
    valid = judged.where(F.col("verdict").isNotNull())
    won = valid.groupBy("email").agg(F.max_by(F.struct("verdict", "log_date", "seq"), "seq").alias("w"))
    return won.select("email", F.col("w.verdict").alias("verdict"), F.col("w.log_date").alias("log_date"),
                      F.col("w.seq").alias("seq"))


def apply_email_status(judged: DataFrame, contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """``contactid, cf_907, cf_923`` for every contact a winning log sets."""
    winners = latest_verdicts(judged)
    keys = contact_keys(contactdetails, contactscf)
    return keys.join(winners, keys.email_key == winners.email).select(
        "contactid", F.col("verdict").alias("cf_907"), F.col("log_date").alias("cf_923"))


def updated_custom_fields(contactscf: DataFrame, updates: DataFrame) -> DataFrame:
    """A new version of ``contactscf`` with the verdict and date of updated contacts replaced."""
    u = updates.select("contactid", F.col("cf_907").alias("_v"), F.col("cf_923").alias("_d"),
                       F.lit(True).alias("_hit"))
    joined = contactscf.join(u, "contactid", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        F.when(hit, F.col("_v")).otherwise(F.col(c)).alias(c) if c == "cf_907"
        else F.when(hit, F.col("_d")).otherwise(F.col(c)).alias(c) if c == "cf_923"
        else F.col(c)
        for c in contactscf.columns
    ])


def email_status_audit(judged: DataFrame, contactdetails: DataFrame, contactscf: DataFrame) -> DataFrame:
    """Per log: ``seq, email, status, reason, matched_contacts``.

    Matches are counted per address first, so the join adds one row per log at most.  Logs
    without an address take no part in it.
    """
    matches = contact_keys(contactdetails, contactscf).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("matched_contacts"))
    addressed = judged.where(F.col("email").isNotNull()).join(matches, F.col("email") == matches.email_key, "left").drop("email_key")
    joined = addressed.unionByName(judged.where(F.col("email").isNull()), allowMissingColumns=True)
    n = F.coalesce(F.col("matched_contacts"), F.lit(0)).cast("long")
    valid = F.col("verdict").isNotNull()
    reason = (F.when(F.col("skip_reason").isNotNull(), F.col("skip_reason"))
              .when(n == 0, F.lit("no_contact")))
    return joined.select(
        "seq", "email",
        F.when(valid & (n > 0), F.lit("updated")).otherwise(F.lit("skipped")).alias("status"),
        reason.alias("reason"),
        n.alias("matched_contacts"),
    )


def _as_variant(c):
    """A scalar column as a variant value (JSON null when null)."""
    return F.variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})),
                         "$.v", "variant")


def refresh_contact_documents(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """Stored contact documents with the latest verdict and date copied into ``custom_fields``.

    ``documents`` has ``email`` (the store's key) and ``document`` (a JSON object).
    A document whose key has a winning log gets ``custom_fields.cf_907`` and
    ``cf_923`` (``yyyy-MM-dd``), the section being created when missing; its other
    keys and values are kept as they were.  Documents are never created.  Output: the
    columns of ``documents`` and ``refreshed``.
    """
    winners = latest_verdicts(judged).select(
        F.col("email").alias("_key"), "verdict", F.date_format("log_date", "yyyy-MM-dd").alias("_date"))
    doc = F.try_parse_json("document")
    parsed = documents.withColumn("_top", F.try_variant_get(doc, "$", "map<string,variant>"))
    joined = parsed.join(winners, parsed.email == winners._key, "left")
    top = F.col("_top")
    custom = F.coalesce(F.try_variant_get(top["custom_fields"], "$", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    new_custom = F.map_concat(
        F.map_filter(custom, lambda k, v: ~k.isin("cf_907", "cf_923")),
        F.create_map(F.lit("cf_907"), _as_variant(F.col("verdict")),
                     F.lit("cf_923"), _as_variant(F.col("_date"))),
    )
    rebuilt = F.map_concat(F.map_filter(top, lambda k, v: k != "custom_fields"),
                           F.create_map(F.lit("custom_fields"), F.to_variant_object(new_custom)))
    hit = F.col("_key").isNotNull() & top.isNotNull()
    document = F.when(hit, F.to_json(rebuilt)).otherwise(F.col("document")).alias("document")
    return joined.select(*[document if c == "document" else F.col(c) for c in documents.columns], hit.alias("refreshed"))
