"""Dashboard snapshots: report rows published as JSON text, and read back.

A snapshot is one run folder (see :mod:`crmlake.sources.store`) holding an
``entries`` table of ``(section, entry_key, entry_json)`` and a ``metadata`` table
written after it; the run's completion marker comes last.  Readers open only the
newest complete snapshot, so a failed refresh leaves the previous one in place.

All reports of a snapshot are unioned into one DataFrame and written by a single
job, so Spark plans the fifteen engagement reports together and can reuse
exchanges they share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.functions.expressions import unicode_strip
from crmlake.operators import interactions as I
from crmlake.operators import scorecards as S

# Text forms of stored values: timestamps with a space, dates as ISO days, nulls kept.
SNAPSHOT_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
ENTRY_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("entry_key", T.StringType()),
    T.StructField("entry_json", T.StringType()),
])
LAST_UPDATE = "last_update"
NOT_AVAILABLE = "N/A"


def row_json(columns: list[str]) -> Column:
    """Each row as a JSON object of ``columns`` in order, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), SNAPSHOT_JSON)


def entries(section: str, df: DataFrame, key: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """The rows of one report as snapshot entries (``columns`` default to all of ``df``)."""
    return df.select(F.lit(section).alias("section"),
                     (key if key is not None else F.lit(None)).cast("string").alias("entry_key"),
                     row_json(columns or df.columns).alias("entry_json"))


def scalar_entry(section: str, value: Column, like: DataFrame) -> DataFrame:
    """One entry holding a single JSON value (a string or null) computed from ``like``."""
    return like.select(F.lit(section).alias("section"), F.lit(None).cast("string").alias("entry_key"),
                       F.to_json(F.array(value))
                       .substr(F.lit(2), F.length(F.to_json(F.array(value))) - 2).alias("entry_json"))


def stamp_text(as_of: dt.datetime) -> str:
    return as_of.strftime(STAMP_FORMAT)


def metadata(spark, as_of: dt.datetime) -> DataFrame:
    """The snapshot's ``last_update`` entry."""
    return spark.createDataFrame([(LAST_UPDATE, None, f'"{stamp_text(as_of)}"')], ENTRY_SCHEMA)


# Interaction dashboard ----------------------------------------------------------------

def interaction_entries(interactions: DataFrame, interaction_types: DataFrame, *, as_of: dt.datetime,
                        users: DataFrame | None = None, recent: DataFrame | None = None) -> DataFrame:
    """Every row of the fifteen engagement reports as a snapshot entry (section = report name).

    ``users`` may pass a stored per-user aggregate, which the four per-user reports
    then read instead of each aggregating the whole log again.  ``recent`` may pass the stored
    :func:`crmlake.operators.interactions.recent_events`, for the reports that look at no others.
    """
    out = None
    for name, build in I.REPORTS.items():
        log = recent if recent is not None and name in I.RECENT_REPORTS else interactions
        part = entries(name, build(log, interaction_types, as_of, users))
        out = part if out is None else out.unionByName(part)
    return out


def report_counts(spark, stored: DataFrame, sections: list[str]) -> DataFrame:
    """Rows stored per section, listing sections with no rows as 0."""
    names = spark.createDataFrame([(s,) for s in sections], "section string")
    counts = stored.groupBy("section").agg(F.count(F.lit(1)).alias("row_count"))
    return (names.join(counts, "section", "left")
            .select("section", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")))


# Classification dashboard ---------------------------------------------------------------

CLASSIFICATION_SECTIONS = ("data", "email_status_metrics", "phone_metrics", "address_enhance_metrics",
                           "overall_oldest_date", LAST_UPDATE)


def classification_data(recency: DataFrame, *, as_of: dt.datetime) -> DataFrame:
    """Rows of the classification scorecard keyed by trimmed account type.

    Where several labels trim to one key, the label sorting last (binary order)
    wins.  Dates become text, ``'N/A'`` when missing, and ``updated_at`` is added.
    """
    keyed = recency.withColumn("_key", unicode_strip(F.col("account_type")))
    cols = ["account_type", "last_24h", "last_7d", "last_30d", "total", "oldest_date", "newest_date"]
    won = keyed.groupBy("_key").agg(F.max_by(F.struct(*cols), "account_type").alias("w"))
    return won.select(
        F.col("_key").alias("entry_key"),
        *[F.col(f"w.{c}").alias(c) for c in cols[:5]],
        F.coalesce(F.date_format("w.oldest_date", "yyyy-MM-dd"), F.lit(NOT_AVAILABLE)).alias("oldest_date"),
        F.coalesce(F.date_format("w.newest_date", "yyyy-MM-dd"), F.lit(NOT_AVAILABLE)).alias("newest_date"),
        F.lit(stamp_text(as_of)).alias("updated_at"),
    )


def classification_entries(
    accounts: DataFrame, accountscf: DataFrame, contactscf: DataFrame, phone_enrichment_logs: DataFrame,
    freetagged_objects: DataFrame, *, as_of: dt.datetime, limit: int = S.SCORECARD_LIMIT,
) -> DataFrame:
    """Every entry of the classification snapshot except ``last_update``."""
    data = classification_data(S.classification_recency(accounts, accountscf, as_of=as_of), as_of=as_of)
    email = S.email_verification_recency(contactscf, as_of=as_of, limit=limit)
    phone = S.phone_enrichment_recency(phone_enrichment_logs, as_of=as_of, limit=limit)
    address = S.address_recency(freetagged_objects, accountscf, contactscf, as_of=as_of, limit=limit)
    never = F.lit(S.CLASSIFICATION_NEVER.isoformat()).cast("date")
    oldest = accountscf.where(F.col("cf_925") > never).agg(F.min("cf_925").alias("d"))
    return (
        entries("data", data, F.col("entry_key"), [c for c in data.columns if c != "entry_key"])
        .unionByName(entries("email_status_metrics", email, F.col("email_status")))
        .unionByName(entries("phone_metrics", phone, F.col("platform")))
        .unionByName(entries("address_enhance_metrics", address, F.col("module")))
        .unionByName(scalar_entry("overall_oldest_date", F.date_format("d", "yyyy-MM-dd"), oldest))
    )


def _json_text(c: Column, field: str) -> Column:
    return F.get_json_object(c, f"$.{field}")


def scalar_text(stored: DataFrame, section: str) -> str | None:
    """A stored scalar as text: the JSON string's content, or the raw text if it does not parse.

    Only the one stored entry reaches the driver.
    """
    raw = F.col("entry_json")
    parsed = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>")[0]
    row = stored.where(F.col("section") == section).select(F.coalesce(parsed, raw).alias("v")).first()
    return None if row is None else row["v"]


def read_classification_rows(stored: DataFrame) -> DataFrame:
    """One row per stored ``data`` entry, with the snapshot's stamps on every row.

    A count that is not an integer reads as 0; a missing type reads as its key.
    """
    raw = F.col("entry_json")
    return stored.where(F.col("section") == "data").select(
        F.coalesce(_json_text(raw, "account_type"), F.col("entry_key")).alias("account_type"),
        *[F.coalesce(_json_text(raw, c).try_cast("bigint"), F.lit(0)).cast("long").alias(c)
          for c in ("last_24h", "last_7d", "last_30d", "total")],
        *[F.coalesce(_json_text(raw, c), F.lit(NOT_AVAILABLE)).alias(c) for c in ("oldest_date", "newest_date")],
        _json_text(raw, "updated_at").alias("updated_at"),
        F.lit(scalar_text(stored, LAST_UPDATE)).cast("string").alias("last_update"),
        F.lit(scalar_text(stored, "overall_oldest_date")).cast("string").alias("overall_oldest_date"),
    )
