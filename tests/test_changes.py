"""Write, upsert and ingest jobs against plain-Python replays of the same feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crmlake.plans import changes, storage
from tests import bruteforce as B

SCALES = ("sf0.01", "odd")


def folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _d(v):
    return v.date() if isinstance(v, dt.datetime) else v


@pytest.mark.parametrize("scale", SCALES)
def test_apply_email_status_matches_replay(spark, scale):
    expected, _ = B.email_status(folder(scale))
    got = {r.contactid: (r.cf_907, r.cf_923) for r in changes.apply_email_status_job(spark, folder(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_email_status_audit_matches_replay(spark, scale):
    _, expected = B.email_status(folder(scale))
    got = sorted(tuple(r) for r in changes.email_status_audit_job(spark, folder(scale)).collect())
    assert got == sorted(expected)
    updated = [r for r in got if r[2] == "updated"]
    assert all(r[4] > 0 and r[3] is None for r in updated)


def _status_rows(state, dates):
    rows = set()
    for (dtype, crmid), s in state.items():
        old_p, old_e = dates.get((dtype, crmid), (None, None))
        rows.add((dtype, s["key"], crmid, s["created"], s["flag"],
                  B.TODAY if s["purchase"] else _d(old_p), B.TODAY if s["ex"] else _d(old_e)))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_apply_customer_status_matches_replay(spark, scale):
    state = B.replay_customer_status(folder(scale))
    _, dates = B.live_entities(folder(scale))
    got = {tuple(r) for r in changes.apply_customer_status_job(spark, folder(scale)).collect()}
    assert got == _status_rows(state, dates)


@pytest.mark.parametrize("scale", SCALES)
def test_activate_contacts_matches_replay(spark, scale):
    state = B.replay_customer_status(folder(scale), types=("contact",), statuses=("active",))
    got = changes.activate_contacts_job(spark, folder(scale)).collect()
    assert {r.email_key for r in got} == {s["key"] for s in state.values()}
    by_key = {s["key"]: (cid, s["created"]) for (_, cid), s in state.items()}
    assert {r.email_key: (r.contactid, r.created) for r in got} == by_key
    created = {s["key"]: s["names"] for s in state.values() if s["created"]}
    assert {r.email_key: (r.firstname, r.lastname) for r in got if r.created} == created
    assert all(r.cf_927 == "1" and r.cf_929 == B.TODAY for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_activate_accounts_matches_replay(spark, scale):
    state = B.replay_customer_status(folder(scale), types=("account",), statuses=("active",))
    got = changes.activate_accounts_job(spark, folder(scale)).collect()
    by_key = {s["key"]: (cid, s["created"]) for (_, cid), s in state.items()}
    assert {r.domain_key: (r.accountid, r.created) for r in got} == by_key
    created = {s["key"]: s["names"][0] for s in state.values() if s["created"]}
    assert {r.domain_key: r.accountname for r in got if r.created} == created


@pytest.mark.parametrize("scale", SCALES)
def test_deactivations_match_replay(spark, scale):
    _, dates = B.live_entities(folder(scale))
    for dtype, job in (("contact", changes.deactivate_contacts_job), ("account", changes.deactivate_accounts_job)):
        state = B.replay_customer_status(folder(scale), types=(dtype,), statuses=("inactive",))
        expected = {(cid, "0", B.TODAY, _d(dates[(dtype, cid)][0])) for (_, cid), _s in state.items()}
        assert {tuple(r) for r in job(spark, folder(scale)).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_click_events_matches_replay(spark, scale):
    got = sorted(tuple(r) for r in changes.ingest_click_events_job(spark, folder(scale)).collect())
    assert got == sorted(B.click_rows(folder(scale)))


def test_click_replay_adds_nothing(spark):
    first = changes.ingest_click_events_job(spark, folder("sf0.01"))
    again = changes.ingest_click_events_job(spark, folder("sf0.01"), existing=first)
    assert again.where(F.col("campaign_id").isNotNull()).count() == 0
    assert again.count() == first.where(F.col("campaign_id").isNull()).count()


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_form_submissions_matches_replay(spark, scale):
    rows = changes.ingest_form_submissions_job(spark, folder(scale)).collect()
    expected = B.form_rows(folder(scale))
    assert sorted((r.seq, r.interaction_type_id, r.occurred_at, r.email, r.description, r.status, r.post_url)
                  for r in rows) == sorted(expected)
    top = int(B.table(folder(scale), "interactions")["id"].max())
    ids = [r.id for r in sorted(rows, key=lambda r: r.seq)]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


@pytest.mark.parametrize("scale", SCALES)
def test_assigned_ids_are_consecutive_after_the_counter(spark, scale):
    ids = changes.assign_entity_ids_job(spark, folder(scale)).orderBy("seq").collect()
    top = int(B.table(folder(scale), "crmentity")["crmid"].max())
    assert [r.new_id for r in ids] == list(range(top + 1, top + 1 + len(ids)))


def test_ids_do_not_depend_on_partitioning(spark):
    from crmlake.operators.records import number_by_seq
    rows = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    a = number_by_seq(rows.repartition(1), 100, bucket_rows=64).orderBy("seq").collect()
    b = number_by_seq(rows.repartition(13), 100, bucket_rows=64).orderBy("seq").collect()
    assert a == b and [r.new_id for r in a] == list(range(101, 5101))
    # One far-off value doesn't move the others into one bucket, and the order holds.
    far = rows.union(spark.range(1).select(F.lit(10**17).alias("seq")))
    assert [r.new_id for r in number_by_seq(far, 100, bucket_rows=64).orderBy("seq").collect()] == list(range(101, 5102))


def test_numbering_leaves_rows_in_several_tasks(spark):
    from crmlake.operators.records import number_by_seq
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = number_by_seq(spark.range(1, 50_001).withColumnRenamed("id", "seq"), 7)
        assert rows.where("new_id = seq + 7").count() == 50_000
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(setting)


def test_inserted_accounts_round_trip(spark):
    report = changes.insert_accounts_job(spark, folder("sf0.01"))
    headers = changes.build_entity_headers_job(spark, folder("sf0.01"))
    assert report.count() > 0
    # Every inserted account's id has a header built for it.
    assert report.join(headers, report.accountid == headers.crmid, "left_anti").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_patches_match_replay(spark, scale):
    for entity, job in (("account", changes.patch_accounts_job), ("contact", changes.patch_contacts_job)):
        got = {(r[0], r.section, r.field): r.value for r in job(spark, folder(scale)).collect()}
        expected = B.patches(folder(scale), entity)
        # A cleared field is a row with a null value, so rows are compared, not values by key.
        diff = set(got.items()) ^ set(expected.items())
        assert not diff, (entity, sorted(diff, key=str)[:5])


def test_patch_accounts_keeps_last_sent_value(spark):
    out = changes.patch_accounts_job(spark, folder("sf0.01"))
    assert out.groupBy("accountid", "section", "field").count().where("count > 1").count() == 0
    stamped = out.where((F.col("section") == "crmentity") & (F.col("field") == "modifiedtime"))
    assert stamped.where(F.col("value") != "2025-06-28 12:00:00").count() == 0


def test_write_crm_tables_reads_back_equal(spark):
    rows = storage.write_crm_tables_job(spark, folder("sf0.01")).collect()
    assert {r.table_name for r in rows} == set(storage.SAVED_TABLES)
    assert all(r.matches for r in rows)
    for r in rows:
        assert r.row_count == len(B.table(folder("sf0.01"), r.table_name))


def test_export_json_records_keep_nulls_and_text_forms(spark):
    import json
    rows = storage.export_json_records_job(spark, folder("odd")).collect()
    for r in rows:
        rec = json.loads(r.record)
        assert list(rec) == list(storage.EXPORT_COLUMNS)
        assert rec["accountid"] == r.accountid
        assert rec["createdtime"] is None or "T" in rec["createdtime"]
    assert any(v is None for r in rows for v in json.loads(r.record).values())


def test_patched_tables_carry_the_changes(spark):
    from crmlake.sources import store
    from crmlake.sources.schemas import REQUIRED
    from crmlake.sources.tables import read_table
    out = changes.patch_contacts_job(spark, folder("sf0.01")).collect()
    run = store.latest_complete_run(spark, "contact_patch")
    before = {r.contactid: r.asDict() for r in read_table(spark, folder("sf0.01"), "contactdetails", whole=True).collect()}
    after = {r.contactid: r.asDict() for r in spark.read.parquet(f"{run}/contactdetails").collect()}
    assert set(after) == set(before)
    sent = {}
    for r in out:
        if r.section == "contact_details":
            sent.setdefault(r.contactid, {})[r.field] = r.value
    strings = {f.name for f in read_table(spark, folder("sf0.01"), "contactdetails", whole=True).schema.fields
               if f.dataType.simpleString() == "string"}
    for cid, row in after.items():
        fields = sent.get(cid, {})
        for name, value in row.items():
            if name in fields and name in strings:
                kept = fields[name] is None and name in REQUIRED["contactdetails"]
                assert value == (before[cid][name] if kept else fields[name]), (cid, name)
            elif name not in fields:
                assert value == before[cid][name], (cid, name)


def test_unfit_patch_values_keep_the_stored_ones(spark):
    from crmlake.operators.records import apply_changes
    from crmlake.sources.schemas import SCHEMAS
    stored = {"accountid": 1, "accountname": "Acme", "account_no": "A1", "employees": 5, "industry": "Tools", "rating": "good"}
    row = tuple(stored.get(f.name) for f in SCHEMAS["accounts"].fields)
    table = spark.createDataFrame([row], SCHEMAS["accounts"])
    sent = {"employees": "many", "accountname": None, "industry": None, "rating": "poor"}
    changes = spark.createDataFrame([(1, "account_detail", k, v) for k, v in sent.items()], "id long, section string, field string, value string")
    new = apply_changes(table, "accounts", "accountid", changes, "account_detail").first()
    assert (new.employees, new.accountname, new.industry, new.rating) == (5, "Acme", None, "poor")


def test_headers_keep_sent_status_and_view_time(spark):
    from crmlake.operators.records import build_entity_headers
    # A message made up for the test.
    body = '{"crmentity": {"status": "open", "viewedtime": "2025-01-02 03:04:05"}}'
    items = spark.range(1).select(F.lit("account").alias("entity"), F.lit(7).alias("new_id"), F.parse_json(F.lit(body)).alias("doc"))
    header = build_entity_headers(items, as_of=dt.datetime(2025, 6, 28)).first()
    assert (header.status, header.viewedtime) == ("open", dt.datetime(2025, 1, 2, 3, 4, 5))
