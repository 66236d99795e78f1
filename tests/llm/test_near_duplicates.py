"""SimHash groups, near vectors and connected components against brute force."""

from __future__ import annotations

import numpy as np

from crmlake.llm.common import connected_components
from crmlake.llm.fingerprints import GolayCode, candidate_keys, near_duplicates, text_fingerprint
from crmlake.llm.vector_forest import near_vectors


def groups(links, nodes):
    part = {n: n for n in nodes}

    def root(n):
        while part[n] != n:
            n = part[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        part[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links.remove((300, 300))  # a node that links with itself only is in no component
    assert found == groups(links, {n for link in links for n in link})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_deal_edges_out_twice_a_round(spark):
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    edges = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "a long, b long")
    context.setJobGroup("components", "two stars")
    try:
        found = connected_components(edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("components")]
    stages = {s for job in jobs for s in job.stageIds if (info := tracker.getStageInfo(s)) and info.numCompletedTasks}
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    # Two rounds of two shuffles, a written file and a digest each, after the edges are written once.
    assert len(stages) <= 12


def test_keys_meet_for_every_spread_of_four_bits():
    random, code = np.random.default_rng(3), GolayCode()
    one = random.integers(0, 1 << 63, 5_000, dtype="u8")
    other = one.copy()
    for _ in range(4):
        other ^= np.uint64(1) << random.integers(0, 64, len(one)).astype("u8")
    stored, probing = ({*zip(*(x.tolist() for x in candidate_keys(p, code, side)))} for p, side in ((one, False), (other, True)))
    assert {row for row, _ in stored & probing} == set(range(len(one)))


def test_near_documents_are_grouped(spark):
    random = np.random.default_rng(5)
    base = [str(w) for w in random.integers(0, 10_000, 400)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:200] + ["new"] + base[200:]), " ".join(map(str, range(300))), None, "", " \t", "two words", "TWO words"]
    texts += [" ".join(base[:i] + base[i + 1:]) for i in range(0, 400, 20)]
    prints = [text_fingerprint((t or "").encode(), 4) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups(links, range(len(texts)))
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert near_duplicates(docs.where("false")).count() == 0


def test_near_documents_are_grouped_without_sending_a_table_to_every_task(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(20)], "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = {r.doc_id: r.component_id for r in near_duplicates(docs, most_bits=0).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {i: i // 2 * 2 for i in range(20)}


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(9)
    centres = random.normal(size=(60, 16))
    rows = [(c + random.normal(size=16) * 0.05).tolist() for c in centres for _ in range(8)] + random.normal(size=(200, 16)).tolist()
    rows += [rows[0], rows[0], [2 * x for x in rows[1]]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    # Made-up vectors that link with nothing.
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors, leaf_rows=100).collect()}
    parts = groups(zip(*(x.tolist() for x in np.nonzero(near))), range(len(rows)))
    expected = {i: (int(near[i].sum()) - 1, parts[i]) for i in range(len(rows))} | {len(rows) + i: (0, len(rows) + i) for i in range(len(odd))}
    assert len(found) == len(expected)
    assert sum(found[i] == expected[i] for i in expected) >= 0.98 * len(expected)
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert near_vectors(vectors.where("false")).count() == 0


def test_near_vectors_in_single_precision(spark):
    # Made-up vectors: equal ones, one of them with a negative zero, an id that comes twice and a vector without an id.
    rows = [(1, [0.0, 1.0, 2.0]), (2, [-0.0, 1.0, 2.0]), (2, [0.0, 1.0, 2.0]), (3, [0.0, 1.0, 2.1]), (4, [5.0, 0.0, 0.0]),
            (None, [0.0, 1.0, 2.0]), (5, None)]
    single, double = (spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>") for kind in ("float", "double"))
    found = near_vectors(single)
    expected = sorted([(1, 4, 1), (2, 4, 1), (2, 4, 1), (None, 4, 1), (3, 4, 1), (4, 0, 4), (5, 0, 5)], key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert sorted(map(tuple, near_vectors(double).collect()), key=str) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "array<double>" not in plan and "xxhash64(vector" in plan
