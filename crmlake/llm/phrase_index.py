"""Benchmark passages in training text, found through a positional inverted index.

The index lists every place of the benchmark's terms in the training documents.  For each
window of consecutive benchmark words the rarest terms are looked up first: their places,
each less the term's offset, are intersected to the places where the passage could start.
Only there are the other words compared, place by place.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import small_side
from crmlake.llm.common import ascii_words, staged

#: Stands behind the last word of each document, so that the index also knows its length.
END = ""


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term_id, doc_id, place)``: where the documents hold one of ``terms(term, term_id)``.

    Each task writes the places it finds as a segment of its own, sorted by term, so nothing is
    shuffled.  The end of each document is stored as the place of the term ``END``.
    """
    words = docs.select("doc_id", F.posexplode(F.concat(ascii_words(F.col("text")), F.array(F.lit(END)))).alias("place", "term"))
    found = words.join(small_side(terms), "term").select("term_id", "doc_id", "place")
    return staged(found.sortWithinPartitions("term_id", "doc_id", "place"), "postings")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(item, at, size, first, last)``: the item's words and how its windows lie.

    ``first`` and ``last`` are the first and last start of a window; an item shorter than
    ``window`` is one window.
    """
    return items.withColumn("size", F.least(F.lit(window), F.size("words"))).withColumn("last", F.size("words") - F.col("size"))


def passage_runs(postings: DataFrame, items: DataFrame, terms: DataFrame, window: int, rarest: int = 2) -> DataFrame:
    """``(item, doc_id, start, end)``: stretches of a document that repeat a whole window of an item.

    ``items(item, words)`` are the phrases looked for.  ``start`` and ``end`` are word places, the
    end included.  Of each window its ``rarest`` rarest terms are intersected first.
    """
    spread = postings.groupBy("term_id").agg(F.count("*").alias("places"))
    words = items.select("item", F.posexplode("words").alias("at", "term")).join(terms, "term").join(spread, "term_id", "left")
    words = staged(words.select("item", "at", "term_id", F.coalesce("places", F.lit(0)).alias("places")), "terms")
    lengths = item_windows(items, window).select("item", "size", "last")
    within = words.join(lengths, "item").withColumn("window", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("at") - F.col("size") + 1), F.least("at", "last"))))
    rank = F.row_number().over(Window.partitionBy("item", "window").orderBy("places", "at"))
    chosen = within.withColumn("rank", rank).where(F.col("rank") <= rarest)
    anchors = chosen.groupBy("item", "window").agg(F.sort_array(F.collect_list("at")).alias("anchor"))
    # Neighbouring windows mostly share their rarest terms and are looked up together.
    anchors = anchors.select("item", "anchor").distinct().withColumn("at", F.explode("anchor"))
    anchors = staged(anchors.join(words, ["item", "at"]).select("item", "anchor", "at", "term_id"), "anchors")
    shifted = postings.join(small_side(anchors), "term_id").select("item", "anchor", "doc_id", (F.col("place") - F.col("at")).alias("shift"))
    hits = shifted.groupBy("item", "anchor", "doc_id", "shift").agg(F.count("*").alias("n")).where(F.col("n") == F.size("anchor"))
    starts = staged(hits.select("item", "doc_id", "shift").distinct(), "starts")
    # Compare the items' other words where they would stand.
    expected = starts.join(small_side(words.select("item", "at", "term_id")), "item").withColumn("place", F.col("shift") + F.col("at"))
    near = postings.join(small_side(starts.select("doc_id").distinct()), "doc_id", "left_semi")
    matched = expected.join(near, ["doc_id", "place", "term_id"]).select("item", "doc_id", "shift", "at")
    # Consecutive matches keep the difference between word and rank.
    order = Window.partitionBy("item", "doc_id", "shift").orderBy("at")
    runs = matched.withColumn("run", F.col("at") - F.row_number().over(order)).groupBy("item", "doc_id", "shift", "run").agg(
        F.min("at").alias("low"), F.max("at").alias("high"))
    whole = runs.join(small_side(lengths), "item").where(F.col("high") - F.col("low") + 1 >= F.col("size"))
    return whole.select("item", "doc_id", (F.col("shift") + F.col("low")).alias("start"), (F.col("shift") + F.col("high")).alias("end"))


def word_items(items: DataFrame) -> DataFrame:
    """``(item, words, ids)`` of ``items(item_id, text)``: one row per different word sequence, with all its item ids."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), ascii_words(F.col("text")).alias("words"))
    same = words.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("ids"))
    return staged(same.select(F.sha2(F.concat_ws(" ", "words"), 256).alias("item"), "words", "ids"), "items")


def item_terms(items: DataFrame) -> DataFrame:
    """``(term, term_id)`` of the items' words, with ``END`` as term -1."""
    terms = items.select(F.explode("words").alias("term")).distinct()
    numbered = terms.select("term", F.xxhash64("term").alias("hash"))
    ranked = numbered.withColumn("term_id", F.row_number().over(Window.orderBy("hash", "term")))
    end = terms.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(-1).alias("term_id"))
    return staged(ranked.select("term", "term_id").union(end), "terms")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: int = 20) -> DataFrame:
    """How much of each document repeats benchmark passages of ``window`` words.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``.  Returns per document ``n_words``,
    ``n_hit`` (words inside a repeated window), ``n_items`` and ``items`` (the sorted ids of items
    with a repeated window), ``contaminated`` (some word is hit, and at least one in ``least_share``)
    and ``n_near`` (different items matched exactly or by proximity).
    Items shorter than ``window`` count as a whole, those without words match nothing.  A null
    text has no words.  Documents must have different ids; a null id is not looked at.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    phrases = word_items(items)
    terms = item_terms(phrases)
    postings = index_terms(docs, terms)
    runs = staged(passage_runs(postings, phrases, terms, window), "runs")
    hit = runs.select("doc_id", F.explode(F.sequence("start", "end")).alias("place")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = runs.select("doc_id", "item").distinct().join(small_side(phrases.select("item", F.explode("ids").alias("item_id"))), "item")
    ids = ids.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    close = proximity_matches(postings, phrases, terms).select("doc_id", "item").union(runs.select("doc_id", "item"))
    close = close.distinct().groupBy("doc_id").agg(F.count("*").alias("n_near"))
    lengths = postings.where("term_id = -1").select("doc_id", F.col("place").cast("long").alias("n_words"))
    found = lengths.join(hit.join(ids, "doc_id"), "doc_id", "left").join(close, "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
    found = found.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                        ((F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
                        F.coalesce("n_near", F.lit(0)).alias("n_near"))


def proximity_matches(postings: DataFrame, items: DataFrame, terms: DataFrame, slop: int = 3, rarest: int = 4) -> DataFrame:
    """``(item, doc_id)``: documents that hold an item's rarest words about where the item has them.

    The ``rarest`` rarest words have to stand at their distance from the rarest of all, give or
    take ``slop`` words, so passages with some other words changed, put in or left out are found
    too.  One that lacks any of the rarest words isn't.
    """
    spread = postings.groupBy("term_id").agg(F.count("*").alias("places"))
    words = items.select("item", F.posexplode("words").alias("at", "term")).join(terms, "term").join(spread, "term_id")
    rank = F.row_number().over(Window.partitionBy("item").orderBy("places", "at"))
    chosen = words.withColumn("rank", rank).where(F.col("rank") <= rarest)
    chosen = staged(chosen.withColumn("wanted", F.count("*").over(Window.partitionBy("item"))).select(
        "item", "at", "term_id", "rank", "wanted"), "anchors")
    shifted = postings.join(small_side(chosen), "term_id").withColumn("shift", F.col("place") - F.col("at"))
    rare = shifted.where("rank = 1").select("item", "doc_id", F.col("shift").alias("around"))
    near = rare.join(shifted.select("item", "doc_id", "shift", "at", "wanted"), ["item", "doc_id"]).where(
        F.abs(F.col("shift") - F.col("around")) <= slop)
    counted = near.groupBy("item", "doc_id", "around", "wanted").agg(F.count_distinct("at").alias("n"))
    return counted.where("n = wanted").select("item", "doc_id").distinct()
