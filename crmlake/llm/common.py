"""What several corpus operators share: tables, staging, files and connected components."""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: every ASCII character that is neither a letter nor a digit.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    folder = new_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text):
    """``text`` with A-Z, and no other letter, in lower case."""
    return F.translate(text, UPPER, UPPER.lower())


def ascii_words(text):
    """The lower-cased words of ``text`` in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path that ``uri`` names, for reading and writing inside tasks."""
    return pafs.FileSystem.from_uri(uri)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two star rewrites until nothing changes: larger neighbours of a node link to
    its smallest neighbour, then each node and its smaller neighbours do.  The number of rounds
    grows with the logarithm of the longest chain.  Either rewrite deals the remaining edges out by
    node once, and drops repeated edges and finds the smallest neighbour where they then are.  The
    neighbours of a node are sorted and read through in one task, which can spill them to disk.
    """
    edge = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    smallest = F.min("b").over(Window.partitionBy("a"))
    before = None
    while True:
        both = edge.union(edge.select("b", "a")).repartition("a").distinct()
        large = both.withColumn("m", F.least("a", smallest)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.repartition("a").distinct().withColumn("m", smallest)
        edge = staged(small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")), "edges")
        now = edge.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edge.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edge.select("b", "b").distinct())
