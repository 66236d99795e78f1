"""Dashboard jobs: publish the engagement and classification snapshots, and read them back.

Each refresh writes a complete new snapshot run; readers take the newest run that
carries its completion marker, so a failed refresh leaves the previous snapshot
readable and unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake import settings
from crmlake.operators import dashboards as D
from crmlake.operators import interactions as I
from crmlake.operators import reference_sql
from crmlake.sources.store import latest_complete_run, new_run_dir, read_run_table, write_run
from crmlake.sources.tables import CrmTables

INTERACTION_KIND = "interaction_dashboard"
CLASSIFICATION_KIND = "classification_dashboard"

# Rows the engagement snapshot stores per report, stated in DuckDB SQL by counting the rows of each
# report's own statement.
REFRESH_INTERACTION_DASHBOARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count FROM (\n{reference_sql(name)}\n) r"
    for name in I.REPORTS
)


def _stored(spark: SparkSession, run: str) -> DataFrame:
    return read_run_table(spark, run, "entries").unionByName(read_run_table(spark, run, "metadata"))


# Engagement reports -------------------------------------------------------------------

def _all_events(spark: SparkSession, run: str) -> DataFrame:
    """The hourly events of a run and of the earlier ones that it builds on."""
    parts = [row["run"] for row in read_run_table(spark, run, "_parts").collect()]
    return spark.read.parquet(*[f"{part}/_events" for part in parts])


def publish_interaction_dashboard(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                                  since: str | None = None) -> str:
    """Compute the fifteen engagement reports and publish them; returns the run folder.

    The log is read once, into hourly events; the per-user aggregate and the recent events that
    several reports share come from those.  All are written into the run, and the reports then by one job.

    ``since`` may name an earlier run over the same log.  Then only events with higher ids than it had are read from the
    log, late ones included, since ids rise as events arrive; the rest comes from what the earlier runs stored, which
    therefore have to be kept.  A run without ``since`` starts afresh.
    """
    t = CrmTables(spark, tables_dir)
    as_of = settings.as_of(spark, as_of)
    run, log, parts = new_run_dir(spark, INTERACTION_KIND), t.interactions, []
    if since:
        parts = [row["run"] for row in read_run_table(spark, since, "_parts").collect()]
        last = _all_events(spark, since).agg(F.max("last_id")).first()[0]
        log = log if last is None else log.where(F.col("id") > last)
    return write_run(spark, INTERACTION_KIND, {
        "_events": I.hourly_events(log),
        "_parts": spark.createDataFrame([(part,) for part in [*parts, run]], "run string"),
        "_per_user": lambda r: I.per_user(_all_events(spark, r)),
        "_recent": lambda r: I.recent_events(_all_events(spark, r), as_of),
        "entries": lambda r: D.interaction_entries(_all_events(spark, r), t.interaction_types, as_of=as_of,
                                                   users=read_run_table(spark, r, "_per_user"),
                                                   recent=read_run_table(spark, r, "_recent")),
        "metadata": D.metadata(spark, as_of),
    }, run_dir=run)


def refresh_interaction_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot and report the rows stored per report."""
    run = publish_interaction_dashboard(spark, tables_dir)
    counts = D.report_counts(spark, read_run_table(spark, run, "entries"), list(I.REPORTS))
    return counts.select(F.col("section").alias("report"), "row_count")


def read_interaction_dashboard(spark: SparkSession) -> DataFrame:
    """Every stored report row of the newest complete snapshot, plus its ``_last_update`` row.

    No snapshot gives an empty result.
    """
    run = latest_complete_run(spark, INTERACTION_KIND)
    if run is None:
        return spark.createDataFrame([], "report string, row_json string")
    stored = _stored(spark, run)
    return stored.select(
        F.when(F.col("section") == D.LAST_UPDATE, F.lit("_" + D.LAST_UPDATE)).otherwise(F.col("section"))
        .alias("report"),
        F.col("entry_json").alias("row_json"))


def read_interaction_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    publish_interaction_dashboard(spark, tables_dir)
    return read_interaction_dashboard(spark)


# Classification -----------------------------------------------------------------------

def publish_classification_dashboard(spark: SparkSession, tables_dir: str,
                                     as_of: dt.datetime | None = None) -> str:
    """Publish the classification, email, phone and address scorecards; returns the run folder."""
    t = CrmTables(spark, tables_dir)
    as_of = settings.as_of(spark, as_of)
    return write_run(spark, CLASSIFICATION_KIND, {
        "entries": D.classification_entries(t.accounts, t.accountscf, t.contactscf, t.phone_enrichment_logs,
                                            t.freetagged_objects, as_of=as_of),
        "metadata": D.metadata(spark, as_of),
    })


def refresh_classification_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a snapshot and report the entries stored per section."""
    run = publish_classification_dashboard(spark, tables_dir)
    return D.report_counts(spark, _stored(spark, run), list(D.CLASSIFICATION_SECTIONS))


def read_classification_dashboard(spark: SparkSession) -> DataFrame:
    """One row per stored account type of the newest complete snapshot; none without one."""
    run = latest_complete_run(spark, CLASSIFICATION_KIND)
    if run is None:
        return spark.createDataFrame(
            [], "account_type string, last_24h bigint, last_7d bigint, last_30d bigint, total bigint, "
                "oldest_date string, newest_date string, updated_at string, last_update string, "
                "overall_oldest_date string")
    return D.read_classification_rows(_stored(spark, run))


def read_classification_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    publish_classification_dashboard(spark, tables_dir)
    return read_classification_dashboard(spark)
