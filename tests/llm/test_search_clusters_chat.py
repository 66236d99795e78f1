"""Ranked search, centroid clusters and chat formatting against plain Python, on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from crmlake.llm import chat_format, lexical_search
from crmlake.llm.centroid_clusters import LARGEST, cluster_vectors, nearest
from crmlake.llm.queries import conversation_texts


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, text, k):
    """The ``k`` best of ``docs`` for ``text``, by scoring every document."""
    counted = [(doc_id, Counter(words(t))) for doc_id, t in docs]
    filled, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    found = []
    for doc_id, own in counted:
        score = 0
        for term in set(words(text)) & own.keys():
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in c for _, c in counted) + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (10 + 90 * own.total() * filled // total)))
        if score:
            found.append((-score, -math.inf if doc_id is None else doc_id, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(found, key=lambda x: x[:2])[:k]]


def test_best_documents_equal_scoring_every_one(spark, monkeypatch):
    random = np.random.default_rng(4)
    common = [f"w{int(x)}" for x in random.zipf(1.4, 9_000) if x < 3_000]
    texts = [" ".join(common[i * 12:i * 12 + int(random.integers(1, 60))]) for i in range(500)]
    texts += [None, "", " .,", "Été ÉTÉ w1", texts[3], texts[3], texts[3].upper(), "w1 " * 5_000]
    docs = list(enumerate(texts)) + [(7, texts[7]), (None, texts[9])]
    items = [(i, texts[i * 7] + " " + texts[i * 3]) for i in range(40)] + [(50, None), (51, "?"), (52, "unseen"), (53, "w1"), (54, "été"), (55, texts[3])]
    monkeypatch.setattr(lexical_search, "CELLS", 40_000)  # many blocks of documents, so that scores skip terms
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(3)
    wanted = spark.createDataFrame(items + [(55, texts[3])], "item_id long, text string")
    expected = {(i, at + 1, *found) for i, text in items for at, found in enumerate(ranking(docs, text, 10))}
    for at_once in (1_000, 20):
        rows = [tuple(r) for r in lexical_search.best_documents(table, wanted, 10, at_once).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
    assert lexical_search.best_documents(table.where("false"), wanted).count() == 0
    assert lexical_search.best_documents(table, wanted.where("false")).count() == 0


def test_pairs_bound_what_documents_reach():
    random = np.random.default_rng(8)
    for _ in range(200):
        impacts = random.integers(1, 100, (7, 40)) * (random.random((7, 40)) < 0.3)
        pairs = np.array([[0, 1], [2, 3], [4, 5], [6, -1]])
        bounds = np.array([impacts[p[p >= 0]].sum(axis=0).max() for p in pairs])
        least = int(random.integers(1, 300))
        doc, score = lexical_search.Item(pairs, bounds).search(impacts, least)
        whole = impacts.sum(axis=0)
        assert doc.tolist() == np.flatnonzero(whole >= least).tolist() and score.tolist() == whole[doc].tolist()


def test_nearest_centroid_equals_comparing_in_full():
    random = np.random.default_rng(2)
    for scale in (2, 60, LARGEST):
        rows, centroids = random.integers(-scale, scale, (700, 64)), random.integers(-scale, scale, (40, 64))
        centroids[9] = centroids[4]
        rows[:40] = centroids
        distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        found = nearest(rows, centroids)
        assert (found[0] == distances.argmin(axis=1)).all() and (found[1] == distances.min(axis=1)).all()


def test_clusters_follow_the_rounds(spark):
    random = np.random.default_rng(6)
    rows = (random.normal(size=(6, 64)).repeat(30, axis=0) + random.normal(size=(180, 64)) * 0.3).tolist()
    # Made-up vectors that can't be clustered, a repeated one and one of huge components.
    odd = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("-inf")] * 64]
    vectors = spark.createDataFrame(list(enumerate(rows + [rows[0], [1e300] * 64] + odd)), "vec_id long, embedding array<double>").repartition(3)
    values = np.array([[min(LARGEST, math.floor(256 * x)) for x in row] for row in rows + [rows[0], [1e300] * 64]])
    centroids = values[[5, 4, 3, 2, 1, 0]]
    for _ in range(3):
        own = ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([values[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(6)])
    distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
    assigned, found = cluster_vectors(vectors, 6, 3, lambda vec_id: F.abs(vec_id - 5) + F.when(vec_id > 5, 1000).otherwise(0))
    assert (found == centroids).all()
    assert {tuple(r) for r in assigned.collect()} == {(i, int(d.argmin()), int(d.min())) for i, d in enumerate(distances)}
    assert cluster_vectors(vectors.where("false"))[0].count() == 0
    assert {r.distance for r in cluster_vectors(vectors.where("vec_id < 9"))[0].collect()} == {0}


PIECES = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "/s>", "INST]", "/INST]", "ROLE]", "TEXT]", "IMAGE]", "a", "\n", "é"]), max_size=12).map("".join)


def test_any_text_comes_back_from_its_turn(spark):
    # Made-up turns whose texts and roles look like the control strings of the template.
    chats = []

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "[/ROLE]", "", None]), st.none() | PIECES), min_size=1, max_size=4))
    def collect(turns):
        chats.append(turns)

    collect()
    rows = [(i, at, role, text) for i, turns in enumerate(chats) for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat_format.text_parts(F.col("text")))
    found = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert len(found) == len(chats)
    for row in found:
        assert [tuple(t) for t in row.turns] == [(role or "", text or "") for role, text in chats[row.conv_id]]
        assert row.loss == "".join(text or "" for role, text in chats[row.conv_id] if role == "assistant")


def test_attachments_leave_placeholders(spark):
    # A made-up chat with every kind of part.
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, ref, width, height, seconds, pages

    rows = [(1, 0, "user", [part("text", "See <"), part("text", "/s>"), part("image", ref="a.png", width=29, height=14), part("document", ref="b.pdf", pages=2)]),
            (1, 1, "assistant", [part("text", "It is"), part("audio", ref="c.wav", seconds=1.5), part("text", "this: [IMAGE]")]),
            (1, 2, "user", None), (1, 3, "user", [part("image")]), (1, 4, "user", [part(None, "odd")])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(turns, patch=14, second=25, page=600).select(
        "*", chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert row.formatted == ("<s>[INST]See <[TEXT]/s>[IMAGE][DOCUMENT]</s>[/INST]It is[AUDIO]this: [\\IMAGE]</s>"
                             "[INST]</s>[INST][IMAGE]</s>[INST]odd</s>")
    assert row.learned == "It isthis: [IMAGE]"
    assert [(a.turn, a.kind, a.ref, a.n_tokens) for a in row.attachments] == [
        (0, "image", "a.png", 3), (0, "document", "b.pdf", 1200), (1, "audio", "c.wav", 38), (3, "image", None, 1)]
    contents = row.formatted.removeprefix("<s>").split("</s>")
    assert all(contents[a.turn][a.at:].startswith(f"[{a.kind.upper()}]") for a in row.attachments)
    assert chat_format.format_conversations(turns.where("false")).count() == 0


def test_conversation_report_keeps_repeated_and_unnamed_rows(spark):
    rows = [(None, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "x" * 100_000)]
    found = {r.conv_id: r for r in conversation_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[None].n_turns == 1 and found[None].loss_chars == 0
    assert found[1].n_turns == 3 and found[1].loss_chars == 100_000
