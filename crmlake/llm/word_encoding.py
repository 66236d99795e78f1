"""Byte-level BPE encoding through a table of distinct words, and decoding through the id-to-piece table.

The corpus is split into words and counted once.  The words that recur most make up the
word table: each is encoded once, and the tasks put its ids back at every position where the
word stands.  The table has a fixed upper size, so it can be sent to every task.  Words outside
it (most occur once or twice) are encoded where they stand, once per batch of documents.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.bpe_words import WordEncoder, row_blocks, split_words, worker_encoder
from crmlake.llm.common import staged


def word_table(docs: DataFrame, tokenizer_json: str, most_words: int = 1 << 17, longest: int = 40) -> DataFrame:
    """``(word, ids)``, ids as little-endian 32-bit integers: recurring words of at most ``longest`` characters, the most frequent first.

    Only as many frequencies are taken, from the highest down, as fit into ``most_words`` rows.
    """
    words = docs.select(F.explode(split_words(F.col("text"), tokenizer_json)).alias("word")).groupBy("word").count()
    words = staged(words.where((F.col("count") > 1) & (F.length("word") <= longest)), "words")
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).selectExpr("count", "sum(n) over (order by count desc) as n")
    least = sizes.where(F.col("n") <= most_words).agg(F.min("count")).first()[0]
    table = words.where(F.col("count") >= (F.lit(least) if least else F.lit(None))).select("word")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        encoder = WordEncoder(sent.value)
        for batch in batches:
            column = batch.column("word")
            yield pa.RecordBatch.from_arrays(
                [column, pa.array(encoder.encode_words(column.to_pylist()), pa.binary())], ["word", "ids"])

    return table.mapInArrow(encode, "word string, ids binary")


def encode_documents(docs: DataFrame, tokenizer_json: str, most_words: int = 1 << 17) -> DataFrame:
    """``(doc_id, ids)`` of ``docs(doc_id, text)``, as the tokenizer encodes each whole text.

    No special tokens are added, but one whose string stands in a text gets its id.  A null
    text has no ids.  Repeated rows stay apart; other columns are ignored.
    """
    table = word_table(docs, tokenizer_json, most_words).toArrow()
    context = docs.sparkSession.sparkContext
    known = context.broadcast(dict(zip(table["word"].to_pylist(), table["ids"].to_pylist())))
    sent = context.broadcast(tokenizer_json)

    def encode(batches):
        encoder = worker_encoder(sent.value)
        encoder.known = known.value
        for whole in batches:
            for batch in row_blocks(whole, "size"):
                offsets, ids = encoder.encode(batch.column("words"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], ["doc_id", "ids"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).alias("size"),
                       split_words(text, tokenizer_json).alias("words")).mapInArrow(encode, "doc_id long, ids array<int>")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level piece stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, use the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id; ids without a piece have none."""
    model = json.loads(tokenizer_json)
    special = {t["id"]: t["content"] for t in model["added_tokens"]}
    of_id = {i: piece for piece, i in model["model"]["vocab"].items()} | special
    byte = byte_of_character()
    text = [of_id.get(i, "") for i in range(max(of_id) + 1)]
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in text]


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, text)`` of ``encoded(doc_id, ids)``, special tokens included.

    Each id is joined with its piece by position.  Bytes that are no UTF-8 become U+FFFD, and
    null ids an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_json))

    def decode(batches):
        table = pa.array(sent.value, pa.binary())
        for whole in batches:
            for batch in row_blocks(whole, "size"):
                ids = batch.column("ids")
                joined = table.take(ids.flatten())
                at = joined.offsets.to_numpy() if hasattr(joined, "offsets") else np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)
                cuts = at[ids.offsets.to_numpy() - ids.offsets[0].as_py()].astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), joined.buffers()[2]])
                try:
                    text = text.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, text], ["doc_id", "ids", "text"])

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", ids).withColumn("size", 4 * F.size("ids")).mapInArrow(
        decode, "doc_id long, ids array<int>, text string")
