"""The rows that lookups return and that inserts and refreshes store, against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from crmlake.plans import changes, entities, storage
from crmlake.sources.schemas import SCHEMAS, whole_schema
from crmlake.sources.store import latest_complete_run
from crmlake.sources.tables import key_bounds_query, key_ranges
from tests import bruteforce as B

DATA = os.environ["TEST_DATA_DIR"]
SCALES = ("sf0.01", "odd")


def rows(scale, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{DATA}/{scale}/{name}.parquet'").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_contact_lookups_return_the_stored_fields(spark, scale):
    header = {r[0]: r[1:] for r in rows(scale, "crmentity", "crmid, setype, deleted")}
    details = {r[0]: r[1:] for r in rows(
        scale, "contactdetails", "contactid, firstname, lastname, email, phone, mobile, accountid, salutation, title, department")}
    custom = {r[0]: r[1:] for r in rows(scale, "contactscf", "contactid, cf_907, cf_923, cf_927, cf_929, cf_931")}
    whole = {i for i in details if i in header and i in custom}
    expected = {i: (i, i in whole, *((header[i] + details[i][:6] + custom[i]) if i in whole else [None] * 13)) for i in header}
    assert {r.crmid: tuple(r) for r in entities.contacts_by_id_job(spark, f"{DATA}/{scale}").collect()} == expected

    live = sorted(i for i in details if i in header and header[i][1] == 0)

    def first(ids, key):
        found = {}
        for i in ids:
            found.setdefault(key(details[i][2]), i)
        return found

    emails = {d[2] for d in details.values()} - {None, ""}
    by_email = first(live, lambda e: e)
    expected = {e: (e, i, *details[i][:2], *details[i][3:5]) if (i := by_email.get(e)) is not None else (e, *[None] * 5) for e in emails}
    assert {r.email: tuple(r) for r in entities.contact_phones_by_email_job(spark, f"{DATA}/{scale}").collect()} == expected

    by_key = first([i for i in live if i in custom], lambda e: e and e.lower())
    expected = {}
    for key in {e.lower() for e in emails}:
        values = [None] * 12
        if key in by_key:
            i = by_key[key]
            given, family, email, phone, mobile, account, salutation, title, department = details[i]
            values = [i, salutation, given, family, email, phone, mobile, title, department, account, custom[i][0],
                      custom[i][1] and custom[i][1].isoformat()]
        expected[key] = (key, *values)
    assert {r.email_key: tuple(r) for r in entities.contact_profiles_by_email_job(spark, f"{DATA}/{scale}").collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_refreshed_documents_carry_the_latest_verdict(spark, scale):
    latest = {}
    for _, doc in B.messages(f"{DATA}/{scale}", "delivery_log"):
        email, verdict, _ = B.classify(doc)
        if verdict:
            latest[email] = {"cf_907": verdict, "cf_923": B.date_of(doc)[0].isoformat()}
    found = {r.document_id: r for r in changes.refresh_contact_documents_job(spark, f"{DATA}/{scale}").collect()}
    stored = rows(scale, "contact_documents", "document_id, email, document")
    assert len(found) == len(stored) and sum(r.refreshed for r in found.values()) > 0
    for i, email, text in stored:
        try:
            document = json.loads(text)
        except (TypeError, ValueError):
            document = None
        assert found[i].refreshed == (email in latest and document is not None)
        if found[i].refreshed:
            document["custom_fields"] = {**(document.get("custom_fields") or {}), **latest[email]}
            assert json.loads(found[i].document) == document
        else:
            assert found[i].document == text


@pytest.mark.parametrize("scale", SCALES)
def test_insert_reports_hold_the_cleaned_values(spark, scale):
    folder = f"{DATA}/{scale}"
    accepted = {r.seq for r in changes.assign_entity_ids_job(spark, folder).select("seq").collect()}
    top = rows(scale, "crmentity", "max(crmid)")[0][0]

    def sections(kind, *names):
        for at, (seq, doc) in enumerate((s, d) for s, d in sorted(B.messages(folder, kind), key=lambda m: m[0]) if s in accepted):
            yield seq, top + 1 + at, [doc[n] if isinstance(doc.get(n), dict) else {} for n in names]

    cleaned = B.cleaned_accounts(folder)
    expected = {}
    for seq, i, (detail, bill, ship, other, more, custom) in sections(
            "account_insert", "account_detail", "account_billads", "account_shipad", "account_ship_address", "account_shipads", "account_custom_fields"):
        site, phone, _, employees, _, cf_889, cf_891, _, cf_925 = cleaned[seq]
        domain = B.text(custom.get("cf_869")) or ""
        expected[seq] = (seq, i, B.text(detail.get("account_no")) or f"ACC{i}", B.text(detail.get("accountname")), site, phone, employees,
                         domain if domain.strip() else "", cf_889, cf_891, cf_925, bool(bill), bool(ship or other or more))
    assert {r.seq: tuple(r) for r in changes.insert_accounts_job(spark, folder).collect()} == expected

    cleaned = B.cleaned_contacts(folder)
    expected = {}
    for seq, i, (detail, custom) in sections("contact_insert", "contact_details", "custom_fields"):
        _, phone, first, last, email = cleaned[seq]
        expected[seq] = (seq, i, B.text(detail.get("contact_no")) or f"CON{i}", first, last, email, phone, B._int_or_none(detail.get("accountid")),
                         B.text(custom.get("cf_907")), B.text(custom.get("cf_927")) or "0")
    assert {r.seq: tuple(r) for r in changes.insert_contacts_job(spark, folder).collect()} == expected


def test_inserts_store_every_declared_field(spark, tmp_path):
    """Every declared column of every section is sent once and found again in the written tables."""
    def made_up(table, skip=()):
        values = {"bigint": "5", "int": "6", "date": "2025-03-04", "decimal(25,8)": "7.5", "decimal(23,5)": "8.5"}
        return {f.name: values.get(f.dataType.simpleString(), f.name[-1]) for f in whole_schema(table).fields[1:] if f.name not in skip}

    account = {"account_detail": ("accounts", ("website",)), "account_billads": ("accountbillads", ()), "account_shipads": ("accountshipads", ()),
               "account_custom_fields": ("accountscf", ())}
    contact = {"contact_details": ("contactdetails", ()), "contact_subdetails": ("contactsubdetails", ()),
               "contact_address": ("contactaddress", ()), "custom_fields": ("contactscf", ())}
    bodies = [(kind, {"crmentity": {"source": "TEST"}, **{s: made_up(*of) for s, of in sent.items()}})
              for kind, sent in (("account_insert", account), ("contact_insert", contact))]
    feed = [(i, kind, dt.datetime(2025, 6, 1), "api", json.dumps(body)) for i, (kind, body) in enumerate(bodies)]
    spark.createDataFrame(feed, SCHEMAS["inbound_feed"]).write.parquet(f"{tmp_path}/inbound_feed.parquet")
    spark.read.parquet(f"{DATA}/sf0.001/crmentity.parquet").write.parquet(f"{tmp_path}/crmentity.parquet")
    assert changes.insert_accounts_job(spark, str(tmp_path)).count() == changes.insert_contacts_job(spark, str(tmp_path)).count() == 1
    kinds = {dt.date: dt.date.fromisoformat, int: int, decimal.Decimal: decimal.Decimal, str: str}
    for kind, sent in (("account_insert", account), ("contact_insert", contact)):
        run = latest_complete_run(spark, kind)
        for table, skip in sent.values():
            stored = spark.read.parquet(f"{run}/{table}").first().asDict()
            for name, value in made_up(table, skip).items():
                assert stored[name] is not None and stored[name] == kinds[type(stored[name])](value), (table, name)


def test_exported_values_equal_the_tables(spark):
    header = dict(rows("odd", "crmentity", "crmid, createdtime"))
    custom = {r[0]: r[1:] for r in rows("odd", "accountscf", "accountid, cf_869, cf_925, cf_933")}
    expected = {}
    for i, name, revenue, website in rows("odd", "accounts", "accountid, accountname, annualrevenue, website"):
        if i in header and i in custom:
            domain, day, active = custom[i]
            expected[i] = {"accountid": i, "accountname": name, "annualrevenue": revenue, "website": website,
                           "createdtime": header[i] and header[i].strftime("%Y-%m-%dT%H:%M:%S"), "cf_869": domain,
                           "cf_925": day and day.isoformat(), "cf_933": active}
    found = storage.export_json_records_job(spark, f"{DATA}/odd").collect()
    assert {r.accountid: json.loads(r.record, parse_float=decimal.Decimal) for r in found} == expected


def test_key_ranges_hold_equally_many_rows():
    # Made-up ids with a long gap, as a database leaves after deleting a year of records.
    duckdb.sql("CREATE OR REPLACE TABLE sparse AS SELECT CASE WHEN i < 500 THEN i ELSE i + 1000000 END AS id FROM range(1000) t(i) UNION ALL SELECT NULL")
    lows = [r[0] for r in duckdb.sql(key_bounds_query("sparse", "id", 8)).fetchall()]
    sizes = [duckdb.sql(f"SELECT count(*) FROM sparse WHERE {condition}").fetchall()[0][0] for condition in key_ranges("id", lows)]
    assert len(sizes) == 8 and sum(sizes) == 1001 and max(sizes) <= 126
    assert key_ranges("id", []) == key_ranges("id", [3]) == ["1 = 1"]
