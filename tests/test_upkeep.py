"""Merged duplicates and rebuilt documents against plain Python, and that a second run changes nothing."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import duckdb
import pytest

from crmlake.plans import upkeep
from crmlake.sources.store import read_run_table
from crmlake.sources.tables import CrmTables

DATA = os.environ["TEST_DATA_DIR"]


def table(scale, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM '{DATA}/{scale}/{name}.parquet'").fetchall()


def address(text):
    return (text or "").strip().lower() or None


def survivors(keys):
    """The lowest id that each id of ``{id: keys}`` is linked with."""
    low = {i: i for i in keys}
    changed = True
    while changed:
        changed = False
        by_key = {}
        for i, own in keys.items():
            for k in own:
                by_key[k] = min(by_key.get(k, i), low[i])
        for i, own in keys.items():
            least = min([low[i], *(by_key[k] for k in own)])
            changed |= least < low[i]
            low[i] = least
    return low


def expected_merge(scale):
    live = {i for i, in table(scale, "crmentity", "crmid") } - {i for i, d in table(scale, "crmentity", "crmid, deleted") if d != 0}
    domains, customer = {}, set()
    for i, domain, flag in table(scale, "accountscf", "accountid, cf_869, cf_933"):
        domains[i] = {address(domain)} - {None}
        customer |= {i} if flag == "1" else set()
    accounts = {i: phone for i, phone in table(scale, "accounts", "accountid, phone") if i in live}
    contacts = {r[0]: r[1:] for r in table(scale, "contactdetails", "contactid, phone, accountid, email, secondaryemail") if r[0] in live}
    active = {i for i, flag in table(scale, "contactscf", "contactid, cf_927") if flag == "1"}
    of_account = survivors({i: domains.get(i, set()) for i in accounts})
    of_contact = survivors({i: {address(r[2]), address(r[3])} - {None} for i, r in contacts.items()})

    def rows(entity, low, phones, employer, flagged):
        groups = defaultdict(list)
        for i in sorted(low):
            groups[low[i]].append(i)
        for first, members in groups.items():
            phone = next((phones[i] for i in members if (phones[i] or "").strip()), phones[first])
            account = next((employer[i] for i in members if employer.get(i) is not None), None)
            flag = "1" if flagged & set(members) else "0"
            yield from ((entity, i, first, phone, of_account.get(account, account), flag) for i in members)
    return {*rows("account", of_account, accounts, {}, customer),
            *rows("contact", of_contact, {i: r[0] for i, r in contacts.items()}, {i: r[1] for i, r in contacts.items()}, active)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_plain_python_and_is_final(spark, scale):
    tables = CrmTables(spark, f"{DATA}/{scale}", whole=True)
    run = upkeep.merge_run(spark, tables)
    report = [tuple(r) for r in read_run_table(spark, run, "report").collect()]
    expected = expected_merge(scale)
    assert len(report) == len(expected) and set(report) == expected
    merged = {r[1]: r[2] for r in report if r[1] != r[2]}
    assert merged

    after = tables.replaced({name: read_run_table(spark, run, name) for name in upkeep.MERGED})
    deleted = {r.crmid for r in after.crmentity.where("deleted = 1").select("crmid").collect()}
    assert deleted == set(merged) | {i for i, d in table(scale, "crmentity", "crmid, deleted") if d == 1}
    assert after.crmentity.count() == len(table(scale, "crmentity", "crmid"))
    assert after.freetagged_objects.count() == len(table(scale, "freetagged_objects", "tag_id"))
    for name, column in (("accounts", "parentid"), ("contactdetails", "accountid"), ("freetagged_objects", "object_id"), ("phone_enrichment_logs", "crmid")):
        assert not merged.keys() & {r[0] for r in after[name].select(column).distinct().collect()}, name
    homes = {r[0] for r in after.accountbillads.select("accountaddressid").collect()}
    assert {merged.get(i, i) for i, in table(scale, "accountbillads", "accountaddressid")} <= homes

    again = upkeep.merge_run(spark, after)
    kept = {(r[0], r[2], r[2], *r[3:]) for r in report}
    assert {tuple(r) for r in read_run_table(spark, again, "report").collect()} == kept
    for name in upkeep.MERGED:
        now = read_run_table(spark, again, name)
        assert now.exceptAll(after[name]).isEmpty() and after[name].exceptAll(now).isEmpty(), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_documents_equal_plain_python(spark, scale):
    tables = CrmTables(spark, f"{DATA}/{scale}")
    headers = {i: owner for i, owner, d in table(scale, "crmentity", "crmid, smownerid, deleted") if d == 0}
    custom = {r[0]: r[1:] for r in table(scale, "contactscf", "contactid, cf_907, cf_923")}
    contacts = {}
    for i, first, last, phone, email in sorted(table(scale, "contactdetails", "contactid, firstname, lastname, phone, email"), key=lambda r: r[0]):
        if address(email) and i in headers and i in custom:
            contacts.setdefault(address(email), (i, headers[i], first, last, phone, custom[i][0], custom[i][1] and custom[i][1].isoformat()))
    stored, readable, unreadable = set(), {}, 0
    for i, email, text in sorted(table(scale, "contact_documents", "document_id, email, document"), key=lambda r: r[0]):
        stored |= {address(email)} - {None}
        try:
            found = json.loads(text or "")
        except ValueError:
            found = None
        unreadable += not isinstance(found, dict)
        if isinstance(found, dict) and address(email):
            readable.setdefault(address(email), (i, found))
    sections = {"crmentity", "contact_details", "custom_fields"}
    expected = {}
    for key in stored | contacts.keys():
        if key in contacts:
            others = sorted(readable.get(key, (0, {}))[1].keys() - sections)
            expected[key] = ("renewed" if key in stored else "created", *contacts[key], others)
        else:
            expected[key] = ("removed", *[None] * 8)
    got = {r[0]: tuple(r[1:]) for r in upkeep.rebuild_contact_documents_job(spark, f"{DATA}/{scale}").collect()}
    assert got == expected

    run = upkeep.rebuild_documents_run(spark, tables)
    assert read_run_table(spark, run, "unreadable").count() == unreadable > 0
    store = read_run_table(spark, run, "contact_documents")
    rows = store.collect()
    assert sorted(r.email for r in rows) == sorted(contacts) and len({r.document_id for r in rows}) == len(rows)
    for r in rows:
        if r.email in readable:
            number, old = readable[r.email]
            new = json.loads(r.document)
            assert r.document_id == number and {k: new[k] for k in old if k not in sections} == {k: old[k] for k in old if k not in sections}
    again = upkeep.rebuild_documents_run(spark, tables.replaced({"contact_documents": store}))
    assert {r.change for r in read_run_table(spark, again, "changes").select("change").distinct().collect()} == {"renewed"}
