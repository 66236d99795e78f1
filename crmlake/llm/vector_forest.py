"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.  A vector
close to a split goes to both sides, so near vectors seldom part, and several trees make
up for those that do.  Vectors are compared within leaves, exactly and in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import connected_components, staged


class Forest:
    """Random-projection trees fitted on a sample of unit vectors.

    ``margin`` is how far from a split, in projected length, a vector still goes to both sides.
    A node is split while it holds over ``leaf_share`` of the sample and splitting helps.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaf_share: float, margin: float, seed: int = 7):
        self.margin, self.nodes, self.roots = margin, [], []
        random = np.random.default_rng(seed)
        least = max(20, int(leaf_share * len(sample)))
        for _ in range(trees):
            self.roots.append(self.grow(sample, least, random))
        self.leaves = sum(plane is None for plane, *_ in self.nodes)

    def grow(self, rows: np.ndarray, least: int, random) -> int:
        at = len(self.nodes)
        self.nodes.append((None, 0.0, 0, 0))
        for _ in range(3 if len(rows) > least else 0):
            plane = random.normal(size=rows.shape[1])
            plane /= np.linalg.norm(plane)
            along = rows @ plane
            cut = float(np.median(along))
            left, right = along < cut + self.margin, along >= cut - self.margin
            if max(left.sum(), right.sum()) < 0.9 * len(rows):
                self.nodes[at] = (plane, cut, self.grow(rows[left], least, random), self.grow(rows[right], least, random))
                break
        return at

    def route(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf that each row belongs to."""
        found, open_nodes = [], [(root, np.arange(len(rows))) for root in self.roots]
        while open_nodes:
            at, own = open_nodes.pop()
            plane, cut, left, right = self.nodes[at]
            if plane is None:
                found.append((own, np.full(len(own), at)))
            elif len(own):
                along = rows[own] @ plane
                open_nodes += [(left, own[along < cut + self.margin]), (right, own[along >= cut - self.margin])]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as unit rows in double precision, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    sizes = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    scale = np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    rows /= scale
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_leaf(table: pa.Table, least_cosine: float) -> pa.Table:
    """Links within one leaf, or between two blocks of a large one.

    For every vector: how many vectors it links with here and in no leaf before this one, and
    the smallest id reachable by links here.
    """
    table = table.combine_chunks()
    column = {n: table.column(n).combine_chunks() for n in table.column_names}
    ids, weight, block = (column[n].to_numpy() for n in ("id", "weight", "block"))
    leaf, pair = column["leaf"][0].as_py(), column["pair"][0].as_py()
    sizes = np.diff(column["vector"].offsets.to_numpy())
    rows = unit_rows(column["vector"], int(sizes.max()))
    earlier = column["leaves"].flatten().to_numpy()
    of = np.repeat(np.arange(len(ids)), np.diff(column["leaves"].offsets.to_numpy()))
    names, place = np.unique(earlier[earlier < leaf], return_inverse=True)
    member = np.zeros((len(ids), max(1, len(names))), np.float32)
    member[of[earlier < leaf], place] = 1
    links, low = np.zeros(len(ids), np.int64), ids.copy()
    near = np.zeros((len(ids), len(ids)), bool)
    for at in range(0, len(ids), 512):
        part = slice(at, at + 512)
        found = (rows[part] @ rows.T >= least_cosine) & (sizes[part, None] == sizes)
        if pair[0] != pair[1]:
            found &= block[part, None] != block
        found[np.arange(found.shape[0]), np.arange(at, at + found.shape[0])] = False
        near[part] = found
        # Most vectors are near no other, and only pairs that are near need a look at the leaves before this one.
        own, others = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        first_met = member[at + own] @ member[others].T == 0
        links[at + own] = (found[np.ix_(own, others)] & first_met) @ weight[others]
    linked = np.flatnonzero(near.any(axis=1))
    while len(linked):
        before = low[linked].copy()
        for at in range(0, len(linked), 512):
            part = linked[at:at + 512]
            low[part] = np.minimum(low[part], np.where(near[part], low, np.iinfo(np.int64).max).min(axis=1))
        if (low[linked] == before).all():
            break
    return pa.table({"id": ids[linked], "links": links[linked], "low": low[linked]})


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, trees: int = 4, leaf_rows: int = 2_000,
                 margin: float = 0.03, sample_rows: int = 20_000) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors(vec_id, embedding)``.

    Two vectors link if their cosine is at least ``least_cosine``.  Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, and neither do
    vectors of different lengths.  ``component_id`` is the smallest id reachable by links.

    The trees are fitted on at most ``sample_rows`` vectors; all vectors are indexed.  Equal
    vectors are compared once.  A leaf of over ``leaf_rows`` vectors, such as a dense group that
    no split may part, is compared block by block in many tasks.
    """
    spark = vectors.sparkSession
    # Single precision stays as it is until vectors are compared: each is sent to many leaves.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = staged(vectors.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                      .where("id is not null"), "vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    forest = spark.sparkContext.broadcast(Forest(unit_rows(sample, width), trees, leaf_rows / count, margin))

    def route(batches):
        for batch in batches:
            row, leaf = forest.value.route(unit_rows(batch.column("vector"), width))
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            leaves = pa.ListArray.from_arrays(cuts, leaf.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    routed = distinct.mapInArrow(route, f"vector {kind}, id long, weight long, leaves array<int>")
    routed = routed.withColumn("leaf", F.explode("leaves"))
    sizes = distinct.mapInArrow(route, f"vector {kind}, id long, weight long, leaves array<int>").select(
        F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / leaf_rows).cast("int").alias("blocks"))
    blocks = routed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = blocks.withColumn("other", other).withColumn("pair", F.array(F.least("block", "other"), F.greatest("block", "other")))
    compared = staged(paired.drop("other", "blocks").groupBy("leaf", "pair").applyInArrow(
        lambda table: compare_leaf(table, least_cosine), "id long, links long, low long"), "links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(compared.select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = distinct.join(links, "id", "left").join(component, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    # Sorted by hash first: comparing two arrays of numbers costs far more than comparing two hashes.
    code = F.xxhash64("vector")
    linked = vectors.where(usable).withColumn("hash", code).join(classes.withColumn("hash", code), ["hash", "vector"]).select(
        "vec_id", "n_links", "component_id")
    return linked.union(vectors.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))
