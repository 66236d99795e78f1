"""Reading the CRM tables with their declared schemas.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Reading with an
explicit schema skips inference and keeps column pruning and filter pushdown working.
A JDBC source can be read with ``read_jdbc_table`` into the same schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.sources.schemas import CORE_TABLES, KEYS, REQUIRED, SCHEMAS, whole_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *, whole: bool = False) -> DataFrame:
    """One CRM table, read with its declared schema; ``whole`` adds the columns that not every copy has."""
    schema = whole_schema(name) if whole else SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def key_bounds_query(table: str, key: str, parts: int) -> str:
    """SQL for the lowest key of each of ``parts`` ranges that hold equally many rows of ``table``."""
    ranked = f"SELECT {key} AS k, NTILE({parts}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS low FROM ({ranked}) ranked GROUP BY part"


def key_ranges(key: str, lows: list[int]) -> list[str]:
    """Conditions that deal out all rows, those without a key included, by the lowest key of each range."""
    lows = sorted(set(lows))
    if len(lows) < 2:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(lows[1:], lows[2:])]
    return [f"{key} < {lows[1]} OR {key} IS NULL", *between, f"{key} >= {lows[-1]}"]


def read_jdbc_table(spark: SparkSession, url: str, name: str, *, source: str | None = None, parts: int = 64,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """One CRM table of a live database with all its declared columns.

    The source itself says which key ranges hold equally many rows, and each is read by a task of its own, so deleted or
    reserved stretches of ids leave no task with most of the table.  Columns that the source lacks are null.
    ``source`` is the table's name in the database, if it is another one.
    """
    table, key = source or name, KEYS[name]
    options = {"url": url, **(properties or {})}
    ranges = ["1 = 1"]
    if key:
        bounds = spark.read.format("jdbc").options(**options).option("query", key_bounds_query(table, key, parts)).load()
        ranges = key_ranges(key, [int(row[0]) for row in bounds.collect()])
    rows = spark.read.jdbc(url, table, predicates=ranges, properties=properties or {})
    present = {c.lower(): c for c in rows.columns}
    return rows.select(*[
        (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in whole_schema(name)])


class CrmTables:
    """Lazy accessor for the tables in one folder: ``tables.accounts``, ``tables["users"]``.

    ``whole`` as in :func:`read_table`, for jobs that write tables anew.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, *, whole: bool = False):
        self.spark, self.whole = spark, whole
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, whole=self.whole)
        return self._cache[name]

    def replaced(self, tables: dict[str, DataFrame]) -> CrmTables:
        """The same tables with some of them replaced, as a job that changed them leaves them."""
        other = CrmTables(self.spark, self.tables_dir, whole=self.whole)
        other._cache = {**self._cache, **tables}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def with_match_keys(name: str, df: DataFrame) -> DataFrame:
    """Add lower-cased natural-key columns: ``email_key`` for contacts, ``domain_key`` for accounts.

    Storing the key once lets equality filters on it reach the Parquet scan, which
    ``lower(email) = x`` cannot.
    """
    if name == "contactdetails":
        return df.withColumn("email_key", F.lower("email"))
    if name == "accountscf":
        return df.withColumn("domain_key", F.lower("cf_869"))
    return df


def _any_null(columns: tuple[str, ...]) -> Column:
    if not columns:
        return F.lit(False)
    cond = F.col(columns[0]).isNull()
    for c in columns[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """One row of load checks for a table: rows, null keys, duplicated keys, not-null breaches.

    Keyed tables are counted per key first (partially aggregated before the shuffle),
    so one pass gives every figure.
    """
    key = KEYS.get(name)
    bad = _any_null(REQUIRED.get(name, ()))
    if key:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("bad"))
        counts = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_key_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))),
                       F.lit(0)).alias("duplicate_key_rows"),
            F.coalesce(F.sum("bad"), F.lit(0)).alias("not_null_violations"),
        )
    else:
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.lit(0).alias("null_key_rows"),
            F.lit(0).alias("duplicate_key_rows"),
            F.count_if(bad).alias("not_null_violations"),
        )
    return counts.select(
        F.lit(name).alias("table_name"),
        *[F.col(c).cast("long").alias(c) for c in
          ("row_count", "null_key_rows", "duplicate_key_rows", "not_null_violations")],
    )


def load_crm_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = CORE_TABLES
) -> DataFrame:
    """Read every CRM table with its declared schema and report load checks per table.

    A missing table file fails the job.  Each table costs one scan and, for keyed
    tables, one partially aggregated shuffle of its key column.
    """
    reports = [table_quality(n, read_table(spark, tables_dir, n)) for n in names]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
