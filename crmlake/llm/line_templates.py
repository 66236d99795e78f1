"""Recurring lines, found through a fixed-depth tree of line templates.

A line walks down the tree by its number of words and its first words; words that hold a
digit count as a variable field, if most others are words with a letter.  The first line that reaches a node is
a template.  A later line belongs to it if it differs in at most one word in ``WORDS_A_CHANGE``, and
the places where such lines differ are the template's variable fields.  A line unlike all earlier templates
of its node is one more template.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import staged

FIELD = "<*>"
#: A word with a letter and no digit.
CONSTANT = r"(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])"
WORDS_A_CHANGE = 5
#: Nodes of more lines than this are parted before their lines are compared with each other.
LINES_TO_COMPARE = 100


def line_templates(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, line, long, key_1, key_2, words)``: two hashes of every line that has a letter or enough words.

    ``words`` has a hash of 16 bits for each word.  It is null for lines that only count as recurring if they
    are equal: those of fewer than ``least_words`` words, and those where less than two in three words are
    constant, such as rows of figures.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.select("doc_id", "line", F.trim("words").alias("template")).withColumn("n", F.size(F.split("template", " ")))
    lines = lines.withColumn("long", F.col("n") >= least_words)
    lines = lines.withColumn("general", F.col("long") & (F.regexp_count("template", F.lit(CONSTANT)) * 3 >= F.col("n") * 2))
    masked = F.when(F.col("general") & F.col("template").rlike("[0-9]"), F.regexp_replace("template", "[^ ]*[0-9][^ ]*", FIELD))
    lines = lines.withColumn("template", F.coalesce(masked, "template")).withColumn("words", F.when(F.col("general"), F.split("template", " ")))
    # Short lines without a letter, such as blank or dashed ones and closing brackets, are part of a text's layout.
    return lines.where(F.col("long") | F.col("template").rlike(r"\p{L}")).select(
        "doc_id", "line", "long", F.xxhash64("template").alias("key_1"), F.xxhash64(F.lit("second"), "template").alias("key_2"),
        F.transform("words", lambda w: F.shiftright(F.hash(w), 16).cast("short")).alias("words"))


def unlike_words(one: str, other: str) -> Column:
    """Whether too many words differ for one line to belong to the other's template."""
    differ = F.size(F.filter(F.zip_with(one, other, lambda a, b: a != b), lambda d: d))
    return differ * WORDS_A_CHANGE > F.size(one)


def similar_pairs(lines: DataFrame, leading_words: int) -> DataFrame:
    """``(early, late)``: all lines of a node that are alike, the first from an earlier document.

    ``lines`` has the number ``n`` of lines in its node.  Those of a large node only meet if they share a part: the words after
    the leading ones are cut into one part more than words may differ, so lines that are alike have an equal part.
    """
    parts = F.floor(F.size("words") / WORDS_A_CHANGE).cast("int") + 1
    after = F.greatest(F.size("words") - leading_words, F.lit(0))

    def start(part):
        return F.floor(after * part / parts).cast("int") + leading_words + 1

    def part_key(part):
        return F.xxhash64("node", part, F.slice("words", start(part), start(part + 1) - start(part)))

    keys = F.when(F.col("n") <= LINES_TO_COMPARE, F.array("node")).otherwise(F.transform(F.sequence(F.lit(0), parts - 1), part_key))
    late = lines.select(F.col("key_1").alias("late"), "first", "words", F.explode(keys).alias("key"))
    early = late.toDF("early", "early_first", "early_words", "key")
    return late.join(early.hint("merge"), "key").where("first > early_first").where(~unlike_words("words", "early_words")).select("early", "late").distinct()


def similar_lines(lines: DataFrame, leading_words: int) -> DataFrame:
    """``key_1`` of the different lines that belong to the template of a line from an earlier document.

    A template takes no further part, so it always stays.  While many lines of a large node belong to its first
    line, they are taken out together and the node's next line is tried.  The lines left are compared with each other.  They
    are settled in rounds, whose number grows with the longest chain of lines that are each like the one before.
    """
    node = F.xxhash64(F.size("words"), F.slice("words", 1, leading_words))
    texts = staged(lines.select("key_1", "doc_id", node.alias("node")).groupBy("key_1", "node").agg(F.min("doc_id").alias("first")), "texts")
    shared = texts.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    texts = texts.join(shared, "node").select("key_1", F.col("first").alias("doc_id"))
    # A line's words are taken from its first document, however many have it.
    words = lines.select("key_1", "doc_id", "words").join(texts, ["key_1", "doc_id"]).dropDuplicates(["key_1"])
    open_lines = staged(words.withColumnRenamed("doc_id", "first").withColumn("node", node), "open-lines")
    found, left = [], []
    while not found or not open_lines.isEmpty():
        templates = open_lines.groupBy("node").agg(F.min(F.struct("first", "key_1", "words")).alias("template"))
        belongs = (F.col("first") > F.col("template.first")) & ~unlike_words("words", "template.words")
        judged = staged(open_lines.join(templates, "node").where(F.col("key_1") != F.col("template.key_1")).select(
            "key_1", "words", "first", "node", belongs.alias("belongs")), "judged-lines")
        found.append(judged.where("belongs").select("key_1"))
        nodes = judged.groupBy("node").agg(F.count_if(~F.col("belongs")).alias("n"), F.count_if("belongs").alias("own"))
        others = judged.where("not belongs").drop("belongs").join(nodes.where("n > 0"), "node")
        again = (F.col("n") > LINES_TO_COMPARE) & (F.col("own") * 10 >= F.col("n"))
        left.append(others.where(~again).drop("own"))
        open_lines = others.where(again).drop("n", "own")
    pairs = staged(similar_pairs(reduce(DataFrame.unionByName, left), leading_words), "similar-lines")
    while not pairs.isEmpty():
        # A line without an earlier one like it is a template, and those like it belong to it.
        later = pairs.select(F.col("late").alias("early")).distinct()
        own = staged(pairs.join(later, "early", "left_anti").select("late").distinct(), "judged-lines")
        found.append(own.toDF("key_1"))
        pairs = staged(pairs.join(own, "late", "left_anti").join(own.toDF("early"), "early", "left_anti").select("early", "late"), "similar-lines")
    return reduce(DataFrame.union, found)


def drop_recurring_lines(docs: DataFrame, least_words: int = 5, leading_words: int = 2, short_documents: int = 10) -> DataFrame:
    """``docs`` without the lines whose template stands in a document with a smaller ``doc_id``.

    The line that a template comes from stays in its first document, so every dropped line has one like it left.
    Only lines of as many words and with the same ``leading_words`` first words are alike.  Lines of fewer than
    ``least_words`` words have to be equal and to stand in at least ``short_documents`` documents, as
    a few documents may share a short line by chance.  All columns are kept, but for ``n_lines`` and ``n_dropped``, which are
    added or replaced.  A null text stays null.  Rows with equal ids count as one document, and rows without an id stay as they are.
    """
    lines = staged(line_templates(docs.where("doc_id is not null"), least_words), "lines")
    long, short = lines.where("long"), lines.where("not long").select("doc_id", "key_1", "key_2").distinct()
    shared = long.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    common = short.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= short_documents).drop("n")
    # A line like an earlier one goes from every document, an equal one from all but the first.
    known = shared.union(common).withColumnRenamed("key_2", "equal").unionByName(similar_lines(lines.where("words is not null"), leading_words), allowMissingColumns=True)
    again = lines.join(known, "key_1").where("equal is null or equal = key_2 and doc_id > first")
    dropped = again.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    columns = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    lines, gone = F.split(docs["text"], "\n"), dropped["lines"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.when(gone.isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left").select(
        *columns, text.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).alias("n_dropped"))
