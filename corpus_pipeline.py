"""From raw documents to BPE ids: the steps of a training corpus, one after another.

Each stage takes the documents that the one before it kept, works on all of them and
returns the columns of ``documents``; the last returns the encoded documents.  Columns besides ``doc_id``
and ``text`` pass through, whatever their names are; ``n_chars`` follows the text.  Documents without an id are judged by
their text alone and never go as copies.  A null text counts as empty and stays null until it is encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.bpe_words import tokenizer_file
from crmlake.llm.common import new_folder, read_table, staged
from crmlake.llm.fingerprints import near_duplicates
from crmlake.llm.line_templates import drop_recurring_lines
from crmlake.llm.phrase_index import contamination
from crmlake.llm.queries import LEAST_QUALITY, scored_documents
from crmlake.llm.word_encoding import decode_documents, encode_documents


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with columns that can't clash with those a stage adds, and how to get each one back."""
    names = {c: c if c in ("doc_id", "text") else f"own {i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), {c: F.col(f"`{own}`").alias(c) for c, own in names.items()}


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    plain, columns = set_aside(docs)
    return scored_documents(spark, plain, tables_dir).where(F.col("score") >= LEAST_QUALITY).select(*columns.values())


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one already has."""
    plain, columns = set_aside(docs)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(columns["n_chars"]).alias("n_chars")
    return drop_recurring_lines(plain).select(*columns.values())


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = near_duplicates(docs, shingle_words=4, most_bits=4)
    copies = groups.groupBy("doc_id").agg(F.max("component_id").alias("first")).where("first < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages to a notable part."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), window=13)
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids, text)``: BPE ids of every document, and the text that they decode to."""
    tokenizer = tokenizer_file()
    # Written in between, so that no core holds the workers of both steps at once.
    return decode_documents(staged(encode_documents(docs, tokenizer), "token-ids"), tokenizer)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_known_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
