"""Updates that build on each other, and campaign reach against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import duckdb
import pytest

from crmlake.plans import changes, updates
from crmlake.sources.store import latest_complete_run
from crmlake.sources.tables import CrmTables

DATA = os.environ["TEST_DATA_DIR"]
TODAY = dt.date(2025, 6, 28)


def write_feed(spark, folder, messages):
    """A folder with the smallest tables and a made-up feed of ``(kind, body)``."""
    os.makedirs(folder)
    for name in updates.ENTITY_TABLES:
        shutil.copy(f"{DATA}/sf0.001/{name}.parquet", folder)
    rows = [(i + 1, kind, dt.datetime(2025, 6, 1), "webhook", json.dumps(body)) for i, (kind, body) in enumerate(messages)]
    spark.createDataFrame(rows, "seq long, feed string, received_at timestamp_ntz, channel string, body string").write.parquet(
        f"{folder}/inbound_feed.parquet")
    return str(folder)


def test_each_step_builds_on_the_one_before(spark, tmp_path):
    old = {r.crmid for r in CrmTables(spark, f"{DATA}/sf0.001").crmentity.select("crmid").collect()}
    top = max(old)
    # Made-up messages: both new entities are patched, judged and deactivated in the same feed.
    feed = write_feed(spark, tmp_path / "first", [
        ("account_insert", {"crmentity": {"source": "TEST"}, "account_detail": {"accountname": "New"},
                            "account_custom_fields": {"cf_869": " ", "cf_933": None, "cf_935": "2025-1-2"}}),
        ("contact_insert", {"crmentity": {"source": "TEST"}, "contact_details": {"lastname": "One", "email": "old@new.test"}}),
        ("contact_insert", {"crmentity": {}, "contact_details": {"lastname": "Rejected"}}),
        ("account_patch", {"account_id": top + 1, "account_custom_fields": {"cf_869": "new.test", "cf_933": None, "cf_937": "soon"}}),
        ("contact_patch", {"contact_id": top + 2, "contact_details": {"email": "One@new.test"}}),
        ("contact_patch", {"contact_id": top + 99, "contact_details": {"email": "nobody@new.test"}}),
        ("delivery_log", {"recipient": "one@new.test", "delivery_log": {"status": "delivered", "date": "2025-05-04"}}),
        ("customer_status", {"status": "inactive", "dataType": "contact", "email": "one@new.test"}),
        ("customer_status", {"status": "active", "dataType": "contact", "email": "two@new.test"}),
    ])
    rows = {r.crmid: r for r in updates.update_crm_tables_job(spark, feed).collect()}
    assert {i for i, r in rows.items() if not r.created} == old
    assert {i for i, r in rows.items() if r.created} == {top + 1, top + 2, top + 3}
    account, contact, activated = rows[top + 1], rows[top + 2], rows[top + 3]
    assert (account.cf_869, account.cf_933, account.cf_935, account.cf_937) == ("new.test", "0", None, None)
    assert (contact.email, contact.cf_907, contact.cf_923) == ("One@new.test", "good", dt.date(2025, 5, 4))
    assert (contact.cf_927, contact.cf_929, contact.cf_931) == ("0", None, TODAY)
    assert (activated.email, activated.cf_927, activated.cf_929) == ("two@new.test", "1", TODAY)

    run = latest_complete_run(spark, "crm_update")
    assert [r.reject_reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["missing_source"]
    assert [r.id for r in spark.read.parquet(f"{run}/not_found").collect()] == [top + 99]
    assert {(r.field, r.value) for r in spark.read.parquet(f"{run}/not_stored").collect()} == {("cf_933", None), ("cf_937", "soon")}
    assert spark.read.parquet(f"{run}/counter").first().counter == top + 3

    later = write_feed(spark, tmp_path / "second", [
        ("contact_insert", {"crmentity": {"source": "TEST"}, "contact_details": {"lastname": "Three"}})])
    again = {r.crmid: r.created for r in updates.update_crm_tables_job(spark, later, start=run).collect()}
    assert again == {**dict.fromkeys(rows, False), top + 4: True}


def test_an_update_writes_each_table_once(spark, tmp_path):
    known = CrmTables(spark, f"{DATA}/sf0.001").accountscf.select("accountid").first().accountid
    # Made-up messages that reach the same tables in several steps.
    feed = write_feed(spark, tmp_path / "feed", [
        ("account_patch", {"account_id": known, "crmentity": {"source": "TEST"}, "account_custom_fields": {"cf_869": "patched.test"}}),
        ("customer_status", {"status": "active", "dataType": "account", "domain": "patched.test"}),
    ])
    run = updates.update_run(spark, feed)
    assert {f"{name}.parquet" for name in updates.ENTITY_TABLES} <= set(spark.read.json(f"{run}/_complete").first().tables)
    row = CrmTables(spark, run).accountscf.where(f"accountid = {known}").first()
    assert (row.cf_869, row.cf_933, row.cf_935) == ("patched.test", "1", TODAY)
    for step in ("account_patch", "contact_patch", "email_status", "customer_status"):
        marker = f"{latest_complete_run(spark, updates.STEP_OF + step)}/_complete"
        assert not set(spark.read.json(marker).first().tables) & set(updates.ENTITY_TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_campaign_reach_equals_plain_python(spark, scale):
    folder = f"{DATA}/{scale}"

    def table(name, columns, where="true"):
        return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet' WHERE {where}").fetchall()
    stored = table("email_clicks", "campaign_id, email, link, timestamp")
    have = {row[:3] for row in stored if None not in row[:3]}
    sent = [(r.campaign_id, r.email, r.link, r.timestamp) for r in changes.ingest_click_events_job(spark, folder).collect()]
    added = [row for row in sent if row[:3] not in have]
    assert len(added) < len(sent) or scale == "odd"
    live = {i for i, in table("crmentity", "crmid", "deleted = 0")}
    buying = {i for i, in table("contactscf", "contactid", "cf_927 = '1'")}
    people = [(email.lower(), i) for i, email in table("contactdetails", "contactid, email", "email IS NOT NULL") if i in live]
    known, customers = {e for e, _ in people}, {e for e, i in people if i in buying}
    expected = {}
    for campaign in {row[0] for row in stored + added}:
        own = [row for row in stored + added if row[0] == campaign]
        clickers = {row[1] for row in own} - {None}
        times = [row[3] for row in own if row[3] is not None]
        expected[campaign] = (len(own), sum(row[0] == campaign for row in added), len(clickers), len(clickers & known),
                              len(clickers & customers), min(times, default=None), max(times, default=None))
    got = {r[0]: tuple(r[1:]) for r in changes.campaign_performance_job(spark, folder).collect()}
    assert got == expected
