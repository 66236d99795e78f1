"""SimHash near-duplicates: 64-bit fingerprints of texts, linked through Golay-code keys.

The binary Golay code maps each 23-bit word to the one codeword within three bits.  Two
words that differ in one bit share a codeword if one of them also looks up the codewords of
its neighbours; words that differ in two bits share one if both do.  A fingerprint is cut
into three segments, and a bound on the differing bits of the whole says how they can be
spread over the segments (see ``candidate_keys``), so near fingerprints always meet in a key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import connected_components, staged

SEED = 42
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if more than half of its shingles' hashes have it set."""
    raw = LOWER[np.frombuffer(text, np.uint8)]
    space = SPACES[raw]
    edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return 0
    # Join the words by single spaces, so that every shingle is a slice.
    keep = ~space
    keep[ends[:-1]] = True
    joined = np.where(space, 32, raw).astype(np.uint8)[keep].tobytes()
    lengths = ends - starts
    starts = np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
    n = max(1, len(starts) - shingle_words + 1)
    ends = (starts + lengths)[min(shingle_words, len(starts)) - 1:]
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.array([digest(view[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of ``docs(doc_id, text)``.

    A-Z are lower-cased, words are what ASCII white space separates, and repeated shingles
    count again.  A text of fewer words is one shingle; one without words, or null, has
    fingerprint 0.  Other columns are ignored.
    """
    def sign(batches):
        for batch in batches:
            text = batch.column("text").cast(pa.binary())
            prints = np.array([text_fingerprint(t.as_py() or b"", shingle_words) for t in text], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


# The binary Golay code of length 23, by its generator polynomial.
GENERATOR, LENGTH, CHECK_BITS = 0b101011100011, 23, 11
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4


class GolayCode:
    """Looks up the index of the codeword nearest to 23-bit words."""

    def __init__(self):
        bit_rest = np.zeros(LENGTH, np.int64)
        rest = 1
        for i in range(LENGTH):
            bit_rest[i] = rest
            rest = rest << 1 ^ (GENERATOR if rest >> (CHECK_BITS - 1) & 1 else 0)
        self.low, self.high = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
        for table, first in ((self.low, 0), (self.high, 12)):
            for i in range(LENGTH - 12 if first else 12):
                table ^= np.where(np.arange(len(table)) >> i & 1, bit_rest[first + i], 0)
        # Every pattern of at most three errors has a syndrome of its own.
        self.error = np.zeros(1 << CHECK_BITS, np.int64)
        bits = [0, *(1 << i for i in range(LENGTH))]
        pattern = np.unique([a | b | c for a in bits for b in bits for c in bits])
        self.error[self.syndrome(pattern)] = pattern

    def syndrome(self, words: np.ndarray) -> np.ndarray:
        return self.low[words & 0xFFF] ^ self.high[words >> 12]

    def index(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.error[self.syndrome(words)]) >> CHECK_BITS

    def near_indices(self, words: np.ndarray, width: int) -> np.ndarray:
        """The distinct indices of each word and of those one bit away: six columns, -1 where fewer."""
        flips = np.array([0, *(1 << i for i in range(width))])
        found = np.sort(self.index(words[:, None] ^ flips), axis=1)
        again = np.concatenate([np.zeros((len(words), 1), bool), found[:, 1:] == found[:, :-1]], axis=1)
        found[again] = -1
        return -np.sort(-found, axis=1)[:, :6]


def candidate_keys(prints: np.ndarray, code: GolayCode, probing: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs; fingerprints within four bits share a key of a stored and a probing one.

    With at most four errors over three segments, either two segments have at most one error
    each, or one has none and the others two each.  In the first case the stored side gives the
    codewords of both segments, and the probing side looks up its neighbours' codewords.  In the
    second both sides give the exact segment with the neighbours' codewords of the next.
    """
    prints = prints.view("<u8")
    words = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [code.near_indices(w, width) for w, (_, width) in zip(words, SEGMENTS)]
    own = near if probing else [code.index(w)[:, None] for w in words]
    keys = []
    for i in range(3):
        j = (i + 1) % 3
        a, b = own[i][:, :, None], own[j][:, None, :]
        keys.append(np.where((a < 0) | (b < 0), -1, i << 40 | a << 12 | b).reshape(len(prints), -1))
        keys.append(np.where(near[j] < 0, -1, (3 + i) << 40 | words[i][:, None] << 12 | near[j]))
    keys = np.concatenate(keys, axis=1)
    row, column = np.nonzero(keys >= 0)
    return row, keys[row, column]


def keyed(prints: DataFrame, probing: bool) -> DataFrame:
    """``prints`` with a row for each candidate key."""
    names = prints.columns

    def key(batches):
        code = GolayCode()
        for whole in batches:
            for at in range(0, whole.num_rows, 5_000):
                batch = whole.slice(at, 5_000)
                row, keys = candidate_keys(batch.column("fingerprint").to_numpy(), code, probing)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(keys)], [*names, "key"])

    return prints.mapInArrow(key, ", ".join(f"{n} {t}" for n, t in prints.dtypes) + ", key long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents linked by at most ``most_bits`` (up to 4) differing bits.

    ``component_id`` is the smallest ``doc_id`` reachable by links.  Equal fingerprints count as one
    from the start.  Within a key, all first link to the most frequent fingerprint; afterwards
    only pairs that aren't yet connected are returned by the join, so a large group of near
    copies never becomes all its pairs.  Rows without a ``doc_id`` take part, but name no component.
    Joins are by sorting: a fingerprint has dozens of keys, which the estimated size of a table doesn't count, so
    a table that looks small enough to send to every task may be far too large for it.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find pairs that differ in at most {MOST_BITS} bits")
    signed = staged(fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct = staged(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "fingerprints")

    def near(a, b):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= most_bits

    stored = keyed(distinct.select("fingerprint", "n"), probing=False)
    leaders = stored.groupBy("key").agg(F.max_by("fingerprint", F.struct("n", "fingerprint")).alias("leader"), F.count("*").alias("size"))
    to_leader = stored.join(leaders.where("size > 1").hint("merge"), "key").where(F.col("fingerprint") != F.col("leader")).where(near("fingerprint", "leader"))
    to_leader = staged(to_leader.select(F.col("fingerprint").alias("a"), F.col("leader").alias("b")).distinct(), "links")
    group = connected_components(to_leader)
    grouped = staged(distinct.join(group.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")), "fingerprints")
    parts = grouped.select("fingerprint", "part")
    left = keyed(parts, probing=False).toDF("a", "part_a", "key")
    right = keyed(parts, probing=True).toDF("b", "part_b", "key")
    across = left.join(right.hint("merge"), (left["key"] == right["key"]) & (F.col("part_a") != F.col("part_b")) & near("a", "b"))
    # What the first links connect counts as one node from here on.
    joined = connected_components(across.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    whole = grouped.join(joined.hint("merge"), F.col("part") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "part").alias("part"))
    smallest = whole.groupBy("part").agg(F.min("first").alias("component_id"))
    named = whole.join(smallest.hint("merge"), "part").select("fingerprint", "component_id")
    return signed.join(named.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
