"""Lookups of a few keys return what the whole tables do, and read little of them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crmlake.operators import lookups as L
from crmlake.sources import lookup_store as S
from crmlake.sources.tables import CrmTables

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def store(spark):
    tables = CrmTables(spark, TABLES)
    return tables, S.write_lookup_store(spark, tables, row_group_bytes=64 << 10)


def some(df, column, n):
    return df.where(F.length(column) > 1).orderBy(F.xxhash64(column), column).select(column).limit(n)


def rows_read(df):
    """How many rows the only scan of ``df`` passed on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("n", [3, 40, 2000])
def test_domains_give_the_same_rows(spark, store, n):
    t, run = store
    keys = some(t.accountscf, "cf_869", n).select(F.col("cf_869").alias("domain")).union(spark.createDataFrame([("no.such.test",)], "domain string"))
    few = S.tables_for_domains(spark, run, keys)
    got = L.account_phones_by_domain(keys, few.crmentity, few.accounts, few.accountscf)
    want = L.account_phones_by_domain(keys, t.crmentity, t.accounts, t.accountscf)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    lower = keys.select(F.lower("domain").alias("domain_key"))
    got = L.account_profiles_by_domain(lower, few.crmentity, few.accounts, few.accountbillads, few.accountshipads, few.accountscf)
    want = L.account_profiles_by_domain(lower, t.crmentity, t.accounts, t.accountbillads, t.accountshipads, t.accountscf)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_addresses_give_the_same_rows(spark, store):
    t, run = store
    keys = some(t.contactdetails, "email", 30)
    few = S.tables_for_addresses(spark, run, keys)
    got = L.contact_phones_by_email(keys, few.crmentity, few.contactdetails)
    want = L.contact_phones_by_email(keys, t.crmentity, t.contactdetails)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    lower = keys.select(F.lower("email").alias("email_key"))
    got = L.contact_profiles_by_email(lower, few.crmentity, few.contactdetails, few.contactscf)
    want = L.contact_profiles_by_email(lower, t.crmentity, t.contactdetails, t.contactscf)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_few_keys_read_few_rows(spark, store):
    t, run = store
    few = S.tables_for_addresses(spark, run, some(t.contactdetails, "email", 2))
    for name in ("contactdetails", "contactscf", "crmentity"):
        assert 2 <= rows_read(few[name]) < t[name].count() / 4, name


def test_no_keys_find_nothing(spark, store):
    t, run = store
    assert S.tables_for_domains(spark, run, t.accountscf.select("cf_869").limit(0)).accounts.count() == 0
