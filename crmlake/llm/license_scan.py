"""License notices in files, found through a positional index of rare license words.

Every license has mandatory key phrases at known word offsets of its notice.  The license words
of each file that the fewest files have are looked up in the phrases; where several agree on
where a phrase would start, the whole phrase is compared.  A license is named when its phrases
are all there, in their places.  Everything is a DataFrame operation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.functions.expressions import small_side
from crmlake.llm.common import ascii_words, staged
from crmlake.llm.phrase_index import index_terms, item_terms

#: Short references that name a license by themselves.
REFERENCES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Notices of public licenses: the label, and each key phrase with its word offset in the notice.
NOTICES = [
    ("mit", [(0, "permission is hereby granted free of charge to any person obtaining a copy"),
             (18, 'associated documentation files the "software" to deal in the software without restriction')]),
    ("isc", [(0, "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted")]),
    ("apache-2", [(0, "licensed under the apache license version 2 0"),
                  (10, "you may not use this file except in compliance with the license")]),
    ("bsd", [(0, "redistribution and use in source and binary forms"),
             (8, "with or without modification are permitted provided that the following conditions are met")]),
    ("gpl", [(0, "this program is free software"),
             (15, "under the terms of the gnu general public license")]),
    ("lgpl", [(0, "under the terms of the gnu lesser general public license")]),
    ("agpl", [(0, "under the terms of the gnu affero general public license")]),
    ("mpl-2", [(0, "this source code form is subject to the terms of the mozilla public license v 2 0")]),
    ("epl-2", [(0, "under the terms of the eclipse public license 2 0")]),
    ("epl-2", [(0, "under the terms of the eclipse public license v 2 0")]),
    ("bsl-1", [(0, "distributed under the boost software license version 1 0")]),
    ("unlicense", [(0, "this is free and unencumbered software released into the public domain")]),
    ("cc-by", [(0, "licensed under a creative commons attribution 4 0 international license")]),
    ("cc-by-sa", [(0, "licensed under a creative commons attribution sharealike 4 0 international license")]),
    ("all-rights-reserved", [(0, "all rights reserved")]),
]
#: What a source file may name behind SPDX-License-Identifier, and the label of it.
SPDX = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "GPL-2.0": "gpl", "GPL-3.0": "gpl",
    "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl", "MPL-2.0": "mpl-2", "EPL-2.0": "epl-2", "BSL-1.0": "bsl-1",
    "Unlicense": "unlicense", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa",
}


def license_phrases(spark: SparkSession) -> DataFrame:
    """``(notice, label, reference, at, phrase)``: a row for each mandatory phrase, or for each way to write it."""
    rows = [(i, label, True, 0, text) for i, (label, text) in enumerate(REFERENCES)]
    notices = NOTICES + [(label, [(0, f"SPDX-License-Identifier: {name}")]) for name, label in SPDX.items()]
    # Straight quotes part words, others are letters of the word that they stand around.
    quotes = ('""', "\u201c\u201d", "\u201e\u201c", "\u00ab\u00bb", "\u2018\u2019")
    rows += [(len(REFERENCES) + i, label, False, at, re.sub('"(.*?)"', f"{pair[0]}\\1{pair[1]}", text))
             for i, (label, parts) in enumerate(notices) for at, text in parts for pair in (quotes if '"' in text else quotes[:1])]
    return spark.createDataFrame(rows, "notice int, label string, reference boolean, at int, phrase string")


def phrase_places(postings: DataFrame, items: DataFrame, terms: DataFrame) -> DataFrame:
    """``(item, doc_id, start)``: every place of a document where one of the phrases ``items(item, words)`` stands.

    Of any ``width`` license words in a row, the one with the highest inverse document frequency is
    looked up; ``width`` is the length of the shortest phrase.  A phrase of n words thus holds at
    least ``n // width`` words that are looked up and agree on its start, so none is missed.
    """
    words = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("at", "term"))
    words = staged(words.join(terms, "term").select("item", "size", "at", "term_id"), "phrase-words")
    width = words.agg(F.min("size")).first()[0] or 1
    places = postings.where("term_id >= 0")
    files = staged(places.groupBy("term_id").agg(F.count_distinct("doc_id").alias("files")), "document-frequencies")
    row = Window.partitionBy("doc_id").orderBy("place").rowsBetween(0, width - 1)
    rarest = places.join(small_side(files), "term_id").select(
        "doc_id", (F.max("place").over(row) - F.col("place")).alias("spread"), F.min(F.struct("files", "place", "term_id")).over(row).alias("word"))
    rarest = rarest.where(F.col("spread") == width - 1).select("doc_id", "word.place", "word.term_id").distinct()
    agreed = rarest.join(small_side(words), "term_id").groupBy("item", "size", "doc_id", (F.col("place") - F.col("at")).alias("start")).agg(
        F.count("*").alias("n")).where(F.col("n") >= F.floor(F.col("size") / width))
    starts = staged(agreed.select("item", "doc_id", "start"), "starts")
    expected = starts.join(small_side(words), "item").withColumn("place", F.col("start") + F.col("at"))
    return places.join(small_side(expected), ["doc_id", "place", "term_id"]).groupBy("item", "size", "doc_id", "start").agg(
        F.count("*").alias("n")).where("n = size").select("item", "doc_id", "start")


def scan_licenses(docs: DataFrame, phrases: DataFrame | None = None, drift: int = 5) -> DataFrame:
    """Licenses named in each of ``docs(doc_id, text)``.

    Returns ``n_words``; ``n_references``, ``first_word`` and ``last_word``, the number of places
    of short references and their smallest and largest start (null if none); ``reference_labels``;
    ``labels``, which adds the licenses whose notices are there; both are sorted.  ``score`` is
    the largest share of a notice's key phrases found together, which may stand up to ``drift``
    words off their offsets.  A null text has no words.  Ids must differ; a null id is not looked at.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    phrases = staged((phrases or license_phrases(spark)).withColumn("words", ascii_words(F.col("phrase")))
                     .withColumn("item", F.array_join("words", " ")), "phrases")
    items = phrases.select("item", "words").distinct()
    terms = item_terms(items)
    postings = index_terms(docs, terms)
    found = staged(phrase_places(postings, items, terms), "places")
    found = found.join(small_side(phrases.drop("words", "phrase")), "item")
    references = found.where("reference").groupBy("doc_id").agg(
        F.count("*").alias("n_references"), F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"), F.sort_array(F.collect_set("label")).alias("reference_labels"))
    # Phrases of one notice belong together if they imply nearly the same start of the notice.
    wanted = phrases.groupBy("notice").agg(F.count_distinct("at").alias("wanted"))
    start = F.col("start") - F.col("at")
    band = F.explode(F.array(F.floor(start / (2 * drift)) * 2, F.floor((start + drift) / (2 * drift)) * 2 + 1))
    shares = found.withColumn("band", band).groupBy("doc_id", "notice", "label", "band").agg(F.count_distinct("at").alias("n"))
    shares = shares.join(small_side(wanted), "notice").groupBy("doc_id", "label").agg(F.max(F.col("n") / F.col("wanted")).alias("share"))
    labels = shares.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("share") == 1, F.col("label")))).alias("labels"), F.max("share").alias("score"))
    none = F.array().cast("array<string>")
    lengths = postings.where("term_id = -1").select("doc_id", F.col("place").cast("long").alias("n_words"))
    return lengths.join(references, "doc_id", "left").join(labels, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_references", F.lit(0)).alias("n_references"), "first_word", "last_word",
        F.coalesce("reference_labels", none).alias("reference_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
