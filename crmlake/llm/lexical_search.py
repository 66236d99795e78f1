"""The best documents for each of a set of texts, by the words they share.

A document's score adds up its impacts, one for each term of the item it holds.  Before the search, every term
gets its largest impact in any document, and pairs of an item's terms get the largest joint
impact among the documents that hold both.  Rare terms seldom meet, so a pair's
bound is mostly far below the sum of its terms' bounds.  The search leaves out an item's weakest pairs
while their bounds together can't lift a document into the best ones: only the other terms are added up for every document, and
the few documents that may still get there are then scored in full.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.common import ascii_words, staged

#: Bytes of words, A-Z in lower case; every other ASCII character becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for a missing document id inside tasks; such documents come first among equals.
NO_ID = -(1 << 63)
CELLS = 1 << 21


def index_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(row, doc_id, n, terms, times)``: how many words each document has, and which of ``terms`` how often."""
    number = {term.encode(): i for i, term in enumerate(terms)}

    def run(batches):
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").translate(WORD_BYTES).split()
                held = Counter(filter(number.__contains__, words))
                sizes.append(len(words))
                found.append([number[w] for w in held])
                times.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["row", "doc_id", "n", "terms", "times"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    return staged(texts.mapInArrow(run, "row long, doc_id long, n long, terms array<int>, times array<int>"), "terms")


class Impacts:
    """What each term adds to a document's score, given the statistics of all documents."""

    def __init__(self, index: DataFrame, n_terms: int):
        self.documents, self.words = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.spread = np.zeros(n_terms, np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            self.spread[row["term"]] = row["count"]
        self.weight = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.spread], np.int64)

    def blocks(self, batches):
        """``(rows, ids, impacts)`` of a few documents at a time; ``impacts`` has a row per term and a column per document."""
        size = max(1, CELLS // len(self.weight))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                row, doc_id, n = (part.column(c).to_numpy() for c in ("row", "doc_id", "n"))
                doc = np.repeat(np.arange(len(n)), np.diff(part.column("terms").offsets.to_numpy()))
                term, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * n * self.documents // max(1, self.words)
                impacts = np.zeros((len(self.weight), len(n)), np.int64)
                impacts[term, doc] = self.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                yield row, doc_id, impacts


def joint_maxima(index: DataFrame, impacts: Impacts, pairs: np.ndarray) -> DataFrame:
    """``(pair, most, row)``: the largest joint impact among the documents that hold both terms, and one that has it.

    A pair of a term with itself stands for the term alone.  Pairs that no document holds are missing.
    """
    def run(batches):
        most, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        one, other = pairs.T
        for row, _, found in impacts.blocks(batches):
            for at in range(0, len(pairs), 512):
                part = slice(at, at + 512)
                a, b = found[one[part]], found[other[part]]
                joint = np.where((a > 0) & (b > 0), np.where((one == other)[part, None], a, a + b), 0)
                top = joint.max(axis=1)
                better = top > most[part]
                best[part] = np.where(better, row[joint.argmax(axis=1)], best[part])
                most[part] = np.maximum(top, most[part])
        held = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, most[held], best[held])], ["pair", "most", "row"])

    return index.mapInArrow(run, "pair long, most long, row long").groupBy("pair").agg(F.max("most").alias("most"), F.max_by("row", "most").alias("row"))


class Item:
    """An item's terms, the weakest pairs first, and what they can add at most up to each pair."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray):
        order = np.argsort(bounds, kind="stable")
        self.terms = terms[order].ravel()
        self.reach = np.concatenate([[0], np.cumsum(bounds[order])])

    def search(self, impacts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with a score of at least ``least``, and their scores."""
        skipped = max(0, int(np.searchsorted(self.reach, least)) - 1)
        weak, strong = self.terms[:2 * skipped], self.terms[2 * skipped:]
        score = impacts[strong[strong >= 0]].sum(axis=0)
        found = np.flatnonzero((score > 0) & (score + self.reach[skipped] >= least))
        score = score[found] + impacts[np.ix_(weak[weak >= 0], found)].sum(axis=0)
        return found[score >= least], score[score >= least]


def best_of(index: DataFrame, impacts: Impacts, items: list[Item], least: np.ndarray, k: int) -> DataFrame:
    """``(item, doc_id, score, rank)``: the ``k`` best documents of each item, if they reach its ``least`` score."""
    def run(batches):
        bar = least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for _, ids, found in impacts.blocks(batches):
            for i, item in enumerate(items):
                doc, score = item.search(found, bar[i])
                if len(doc):
                    doc, score = np.concatenate([best[i][0], ids[doc]]), np.concatenate([best[i][1], score])
                    order = np.lexsort((doc, -score))[:k]
                    best[i] = doc[order], score[order]
                    if len(order) == k:
                        bar[i] = max(bar[i], score[order[-1]])
        for i, (doc, score) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), i)), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return index.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)


def term_pairs(terms: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The terms in pairs of similar weight; an odd one out is paired with -1."""
    terms = terms[np.argsort(weight[terms], kind="stable")]
    return np.append(terms, np.full(len(terms) % 2, -1)).reshape(-1, 2)


def search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """``(item, doc_id, score, rank)`` for ``rows`` with the terms of each item."""
    terms = sorted({term for row in rows for term in row.terms})
    number = {term: i for i, term in enumerate(terms)}
    index = index_terms(docs, terms)
    impacts = Impacts(index, len(terms))
    paired = [term_pairs(np.array([number[t] for t in row.terms]), impacts.weight) for row in rows]
    alone = np.arange(len(terms))
    pairs = np.unique(np.concatenate([np.stack([alone, alone], axis=1)] + [p[p[:, 1] >= 0] for p in paired]), axis=0)
    maxima = joint_maxima(index, impacts, pairs).collect()
    most = {tuple(pairs[row.pair].tolist()): row.most for row in maxima}

    def bound(a, b):
        return max(most.get(pair, 0) for pair in ((a, b), (a, a), (b, b)))

    items = [Item(p, np.array([bound(a, b) for a, b in p.tolist()], np.int64)) for p in paired]
    # The documents with the largest impacts give each item a first idea of what its best ones reach.
    strongest = docs.sparkSession.createDataFrame([(row,) for row in {row.row for row in maxima}], "row long")
    least = np.ones(len(items), np.int64)
    for row in best_of(index.join(F.broadcast(strongest), "row", "left_semi"), impacts, items, least, k).where(F.col("rank") == k).collect():
        least[row["item"]] = row.score
    return best_of(index, impacts, items, least, k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = 1_000) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII, A-Z in lower
    case; a null text has none.  Items are searched in blocks of about ``items_at_once``, each over all documents.
    Documents without any of an item's terms aren't listed, equal scores go by ascending ``doc_id`` (a null id first).
    Every row of ``docs`` counts as a document; rows of ``items`` with the same id are one item.
    """
    spark = docs.sparkSession
    words = staged(items.select("item_id", F.explode(ascii_words(F.col("text"))).alias("term")).groupBy("item_id").agg(
        F.sort_array(F.collect_set("term")).alias("terms")), "items")
    blocks = max(1, math.ceil(words.count() / items_at_once))
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {found.schema['item_id'].dataType.simpleString()}")
            ranked = search_block(docs, rows, k).join(F.broadcast(names), "item")
            found = found.union(ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return found
