"""Snapshot publish and read-back laws of the two dashboards."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crmlake import settings
from crmlake.functions.expressions import unicode_strip
from crmlake.operators import dashboards as D
from crmlake.operators import interactions as I
from crmlake.operators import scorecards as S
from crmlake.plans import dashboards
from crmlake.sources import store
from crmlake.sources.tables import CrmTables

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def fresh_output(spark, tmp_path):
    """A new, empty output root for the test."""
    old = spark.conf.get("spark.crmlake.outputDir", None)
    spark.conf.set("spark.crmlake.outputDir", str(tmp_path / "out"))
    yield
    if old is None:
        spark.conf.unset("spark.crmlake.outputDir")
    else:
        spark.conf.set("spark.crmlake.outputDir", old)


def test_no_snapshot_reads_empty(spark, fresh_output):
    assert dashboards.read_interaction_dashboard(spark).count() == 0
    assert dashboards.read_classification_dashboard(spark).count() == 0


def test_interaction_snapshot_equals_reports(spark, fresh_output):
    counts = {r.report: r.row_count for r in dashboards.refresh_interaction_dashboard_job(spark, TABLES).collect()}
    t = CrmTables(spark, TABLES)
    as_of = settings.as_of(spark)
    stored = dashboards.read_interaction_dashboard(spark).collect()
    assert [r.row_json for r in stored if r.report == "_last_update"] == ['"2025-06-28 12:00:00"']
    for name, build in I.REPORTS.items():
        report = build(t.interactions, t.interaction_types, as_of)
        direct = Counter(r[0] for r in report.select(D.row_json(report.columns)).collect())
        assert counts[name] == sum(direct.values()), name
        assert Counter(r.row_json for r in stored if r.report == name) == direct, name


def test_recent_reports_need_only_recent_events(spark):
    t = CrmTables(spark, TABLES)
    as_of = settings.as_of(spark)
    recent = I.recent_events(t.interactions, as_of)
    assert 0 < recent.count() < t.interactions.count() / 2
    for name in I.RECENT_REPORTS:
        of_all, of_recent = (I.REPORTS[name](log, t.interaction_types, as_of).collect() for log in (t.interactions, recent))
        assert of_all == of_recent and of_all, name
    # No recent events are given here, so nothing can come from the whole log.
    entries = D.interaction_entries(t.interactions, t.interaction_types, as_of=as_of, recent=recent.where("false"))
    assert entries.where(F.col("section").isin(*I.RECENT_REPORTS)).isEmpty()


def test_refresh_from_new_events_gives_the_same_snapshot(spark, fresh_output, tmp_path):
    log = CrmTables(spark, TABLES).interactions
    folder = tmp_path / "tables"
    folder.mkdir()
    os.symlink(f"{TABLES}/interaction_types.parquet", folder / "interaction_types.parquet")
    cuts = [0, *log.approxQuantile("id", [0.5, 0.9], 0.01), 1 << 60]
    run = None
    for at in range(3):
        log.where(F.col("id").between(cuts[at] + (at > 0), cuts[at + 1])).write.mode("append").parquet(f"{folder}/interactions.parquet")
        run = dashboards.publish_interaction_dashboard(spark, str(folder), since=run)
    # Only the last tenth of the log was read for the last run.
    assert store.read_run_table(spark, run, "_events").agg(F.sum("events")).first()[0] < log.count() / 5
    again = dashboards.publish_interaction_dashboard(spark, str(folder), since=run)
    assert store.read_run_table(spark, again, "_events").isEmpty()
    whole = dashboards.publish_interaction_dashboard(spark, TABLES)
    expected = Counter(map(tuple, store.read_run_table(spark, whole, "entries").collect()))
    for refreshed in (run, again):
        assert Counter(map(tuple, store.read_run_table(spark, refreshed, "entries").collect())) == expected


def test_failed_refresh_keeps_previous_snapshot(spark, fresh_output):
    first = dashboards.publish_interaction_dashboard(spark, TABLES)

    def boom(run_dir):
        raise RuntimeError("made-up failure in the middle of a refresh")

    with pytest.raises(RuntimeError):
        store.write_run(spark, dashboards.INTERACTION_KIND, {
            "entries": spark.createDataFrame([], D.ENTRY_SCHEMA), "metadata": boom})
    latest = store.latest_complete_run(spark, dashboards.INTERACTION_KIND)
    assert latest.rsplit("/", 1)[-1] == first.rsplit("/", 1)[-1]


def test_classification_snapshot_equals_scorecard(spark, fresh_output):
    sections = {r.section: r.row_count for r in dashboards.refresh_classification_dashboard_job(spark, TABLES).collect()}
    assert sections["last_update"] == 1 and sections["overall_oldest_date"] == 1
    t = CrmTables(spark, TABLES)
    recency = S.classification_recency(t.accounts, t.accountscf, as_of=settings.as_of(spark))
    keyed = recency.withColumn("k", unicode_strip(F.col("account_type")))
    best = {}
    for r in keyed.collect():
        if r.k not in best or r.account_type > best[r.k].account_type:
            best[r.k] = r
    rows = dashboards.read_classification_dashboard(spark).collect()
    assert sections["data"] == len(rows) == len(best)
    got = {r.account_type: (r.last_24h, r.last_7d, r.last_30d, r.total, r.oldest_date, r.newest_date) for r in rows}
    want = {b.account_type: (b.last_24h, b.last_7d, b.last_30d, b.total, b.oldest_date.isoformat(),
                             b.newest_date.isoformat()) for b in best.values()}
    assert got == want
    assert {(r.updated_at, r.last_update) for r in rows} == {("2025-06-28 12:00:00", "2025-06-28 12:00:00")}
    oldest = recency.first().overall_oldest_date.isoformat()
    assert {r.overall_oldest_date for r in rows} == {oldest}


def test_refresh_interaction_dashboard_matches_its_sql(spark, fresh_output):
    from tests.oracle import assert_same
    assert_same(dashboards.refresh_interaction_dashboard_job(spark, TABLES),
                dashboards.REFRESH_INTERACTION_DASHBOARD_SQL, TABLES)
