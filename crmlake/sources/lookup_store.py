"""Accounts and contacts stored for quick lookups of a few keys.

The tables that hold domains and addresses are sorted by them, in lower case, and all carry Bloom filters for their
keys.  A lookup of a few keys then reads only the Parquet row groups that may hold them, and of the other tables only
those with the ids found.  Lookups of many keys read the tables whole, as joins do.

    run = write_lookup_store(spark, CrmTables(spark, folder))
    t = tables_for_domains(spark, run, keys)
    account_phones_by_domain(keys, t.crmentity, t.accounts, t.accountscf)
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.sources.schemas import KEYS
from crmlake.sources.store import new_run_dir, read_run_table, write_run
from crmlake.sources.tables import CrmTables, with_match_keys

ACCOUNT_TABLES = ("accounts", "accountbillads", "accountshipads")
CONTACT_TABLES = ("contactscf",)
MATCH_KEYS = {"accountscf": "domain_key", "contactdetails": "email_key"}
# Up to this many keys, or ids found for them, a lookup names them in its filters.
FEW_KEYS = 500
# Parquet readers look up each value of a list this long; of longer ones only the lowest and highest.
LIST_LENGTH = 10
ROW_GROUP_BYTES = 16 << 20


def write_lookup_store(spark: SparkSession, tables: CrmTables, *, row_group_bytes: int = ROW_GROUP_BYTES) -> str:
    """Write the store as one complete run and return its folder."""
    run = new_run_dir(spark, "lookup_store")
    for name in ("crmentity", *ACCOUNT_TABLES, *CONTACT_TABLES, *MATCH_KEYS):
        key = KEYS[name]
        # The id splits the rows of a key that many share.
        order = [MATCH_KEYS[name], key] if name in MATCH_KEYS else [key]
        writer = with_match_keys(name, tables[name]).repartitionByRange(*order).sortWithinPartitions(*order).write
        for c in order:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        writer.option("parquet.block.size", row_group_bytes).parquet(f"{run}/{name}")
    return write_run(spark, "lookup_store", {}, run_dir=run)


def one_of(column: str, values: list) -> Column:
    """``column`` is one of ``values``, as lists that the Parquet reader checks value by value."""
    lists = [values[at:at + LIST_LENGTH] for at in range(0, len(values), LIST_LENGTH)]
    return reduce(or_, [F.col(column).isin(part) for part in lists], F.lit(False))


def only(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``table`` without rows that no value of ``wanted`` (one column) matches, if there are few values; else all of it."""
    values = [row[0] for row in wanted.where(F.col(wanted.columns[0]).isNotNull()).distinct().limit(FEW_KEYS + 1).collect()]
    return table if len(values) > FEW_KEYS else table.where(one_of(column, sorted(values)))


def _tables_for(spark: SparkSession, run: str, keys: DataFrame, first: str, others: tuple[str, ...]) -> CrmTables:
    found = only(read_run_table(spark, run, first), MATCH_KEYS[first], keys.select(F.lower(keys.columns[0])))
    ids = found.select(KEYS[first])
    rest = {name: only(read_run_table(spark, run, name), KEYS[name], ids) for name in ("crmentity", *others)}
    return CrmTables(spark, run).replaced({first: found.drop(MATCH_KEYS[first]), **rest})


def tables_for_domains(spark: SparkSession, run: str, keys: DataFrame) -> CrmTables:
    """The store's account tables, for a lookup of the domains in the first column of ``keys``, whatever their case."""
    return _tables_for(spark, run, keys, "accountscf", ACCOUNT_TABLES)


def tables_for_addresses(spark: SparkSession, run: str, keys: DataFrame) -> CrmTables:
    """The store's contact tables, for a lookup of the addresses in the first column of ``keys``, whatever their case."""
    return _tables_for(spark, run, keys, "contactdetails", CONTACT_TABLES)
