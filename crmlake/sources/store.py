"""Saving tables as complete runs, and exporting rows as JSON records.

A *run* is one folder holding a table per subfolder.  Its ``_complete`` marker is
written only after every table is, so a reader that looks for the marker sees a
run all at once or not at all.  A run never goes over its input or an earlier run:
each gets a new folder, and a failed run simply lacks its marker.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmlake.session import checkpoint_dir

COMPLETE_MARKER = "_complete"
MARKER_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("completed_at", T.StringType()),
])


def output_root(spark: SparkSession) -> str:
    """Where runs are written: ``spark.crmlake.outputDir``, else ``<spark.checkpoint.dir>/crmlake-output``."""
    root = spark.conf.get("spark.crmlake.outputDir", None)
    return root.rstrip("/") if root else f"{checkpoint_dir(spark).rstrip('/')}/crmlake-output"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing run folder of ``kind``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/{kind}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_run(spark: SparkSession, kind: str, tables: dict, *, fmt: str = "parquet",
              run_dir: str | None = None) -> str:
    """Write every table of one run, in order, then its completion marker; returns the run folder.

    A value may be a DataFrame or a function of the run folder returning one, so a
    later table can be derived from one written before it (a step that then reads
    the written table instead of recomputing its lineage).  A value may also be a
    pair ``(value, partition_columns)`` for a table written partitioned.  A function
    that returns ``None`` writes nothing (a table the run leaves unchanged); the
    marker lists the tables written.
    """
    run_dir = run_dir or new_run_dir(spark, kind)
    complete_run(spark, run_dir, kind, write_tables(run_dir, tables, fmt=fmt))
    return run_dir


def write_tables(run_dir: str, tables: dict, *, fmt: str = "parquet", mode: str = "errorifexists") -> list[str]:
    """Write tables of a run that is still open, as :func:`write_run` takes them; returns the names of those written.

    With ``mode`` "append" the rows are added to tables that the run holds already.
    """
    written = []
    for name, df in tables.items():
        partition_by = ()
        if isinstance(df, tuple):
            df, partition_by = df
        if callable(df):
            df = df(run_dir)
        if df is None:
            continue
        writer = df.write.mode(mode).format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{run_dir}/{name}")
        written.append(name)
    return written


def complete_run(spark: SparkSession, run_dir: str, kind: str, tables: list[str]) -> None:
    """Mark a run complete, after the last of its ``tables`` is written."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    marker = spark.createDataFrame([(kind, sorted(tables), stamp)], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/{COMPLETE_MARKER}")


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that later steps neither repeat it nor depend on its executors."""
    folder = new_run_dir(df.sparkSession, f"staged_{kind}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def latest_complete_run(spark: SparkSession, kind: str) -> str | None:
    """The newest run of ``kind`` that carries its completion marker, or ``None``.

    Only the small marker files are read; runs without one are invisible.
    """
    pattern = f"{output_root(spark)}/{kind}/run-*/{COMPLETE_MARKER}"
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(pattern)
        found = (markers.select(F.input_file_name().alias("f"), "completed_at")
                 .orderBy(F.col("completed_at").desc(), F.col("f").desc()).first())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if found is None:
        return None
    path = found["f"]
    return path[: path.rindex(f"/{COMPLETE_MARKER}/")]


def read_run_table(spark: SparkSession, run_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table of a written run."""
    return spark.read.format(fmt).load(f"{run_dir}/{name}")


# Content checks -----------------------------------------------------------------------

def content_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and an order-independent hash of all rows.

    Two 64-bit row hashes with different seeds are summed as exact decimals, so
    the result does not depend on row order or partitioning and needs one pass.
    """
    # A hash skips nulls, so each column is hashed with whether it is null.
    cols = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("crmlake"), *cols).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    return agg.select(
        "row_count",
        F.concat_ws(":", F.coalesce(F.col("h1").cast("string"), F.lit("0")),
                    F.coalesce(F.col("h2").cast("string"), F.lit("0")),
                    F.col("row_count").cast("string")).alias("content_hash"),
    )


def save_and_verify(spark: SparkSession, tables: dict[str, DataFrame], kind: str = "crm_tables") -> DataFrame:
    """Write ``tables`` as one run, read it back and compare, one row per table.

    ``matches`` is true when the read-back has the same schema and the same
    fingerprint (row count and two independent row-hash sums) as the input.
    """
    run_dir = write_run(spark, kind, tables)
    rows = None
    for name, df in tables.items():
        back = spark.read.schema(df.schema).parquet(f"{run_dir}/{name}")
        same_schema = [(f.name, f.dataType) for f in back.schema.fields] == \
            [(f.name, f.dataType) for f in df.schema.fields]
        both = (content_fingerprint(df).withColumn("_side", F.lit("in"))
                .unionByName(content_fingerprint(back).withColumn("_side", F.lit("back"))))

        def side(c: str, which: str):
            return F.max(F.when(F.col("_side") == which, F.col(c)))
        row = both.agg(
            side("row_count", "in").alias("in_rows"), side("content_hash", "in").alias("in_hash"),
            side("row_count", "back").alias("row_count"), side("content_hash", "back").alias("content_hash"),
        ).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long").alias("row_count"), "content_hash",
            (F.lit(same_schema) & (F.col("in_rows") == F.col("row_count"))
             & (F.col("in_hash") == F.col("content_hash"))).alias("matches"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


# JSON export -----------------------------------------------------------------------

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def to_json_record(df: DataFrame, columns: list[str], options: dict[str, str] | None = None):
    """A JSON object of ``columns`` of ``df`` in order, with nulls kept and fixed date and time text.

    Decimals are written in plain notation with their scale (``0.00000000``, never
    ``0E-8``): they are rendered as text first and unquoted in the object.
    """
    types = dict(df.dtypes)
    decimals = [c for c in columns if types[c].startswith("decimal")]
    fields = [F.col(c).cast("string").alias(c) if c in decimals else F.col(c) for c in columns]
    out = F.to_json(F.struct(*fields), {**JSON_OPTIONS, **(options or {})})
    for c in decimals:
        out = F.regexp_replace(out, f'(?<=[{{,])"{c}":"(-?[0-9]+(?:\\.[0-9]+)?)"', f'"{c}":$1')
    return out
