"""Token-id files: independent zstandard frames that can be read one at a time.

A file follows the seekable zstandard layout.  Each frame holds the ids of a run of
documents and carries its own checksum.  Behind the frames come two skippable frames: a
directory with the documents of every frame, and the seek table with every frame's
sizes and checksum.  A reader fetches the end of the file, looks up the frames that hold
the documents it wants, and decompresses only those.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.bpe_words import row_blocks, split_words, worker_encoder
from crmlake.llm.common import file_system

# Numbers of the seekable zstandard format.
DIRECTORY_MAGIC, SEEK_TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Words whose ids a Python worker keeps, and bytes of text that it encodes at once.
REMEMBERED_WORDS, BLOCK_BYTES = 300_000, 12_000_000
FILES = "file string, n_docs long, n_tokens long, first_doc long, last_doc long"


class TokenFileWriter:
    """Writes documents, in the order given, to one open binary stream."""

    def __init__(self, out, width: int, frame_tokens: int):
        self.out, self.width, self.frame_tokens = out, width, frame_tokens
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.seek, self.frames, self.docs, self.ids, self.held = [], [], [], [], 0
        self.first = self.last = None
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.first = doc_id if self.first is None else self.first
        self.last = doc_id
        self.docs.append((doc_id, len(ids)))
        self.ids.append(ids)
        self.held += len(ids)
        if self.held >= self.frame_tokens:
            self.flush()

    def flush(self) -> None:
        if not self.docs:
            return
        raw = np.concatenate(self.ids).astype(f"<u{self.width}").tobytes()
        frame = self.pack.compress(raw)
        self.out.write(frame)
        self.seek.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.frames.append(np.array(self.docs, "<i8"))
        self.n_docs += len(self.docs)
        self.n_tokens += self.held
        self.docs, self.ids, self.held = [], [], 0

    def close(self) -> None:
        self.flush()
        counts = np.array([len(f) for f in self.frames], "<i8")
        body = struct.pack("<II", self.width, len(counts)) + counts.tobytes() + b"".join(f.tobytes() for f in self.frames)
        body = self.pack.compress(body)
        self.out.write(struct.pack("<II", DIRECTORY_MAGIC, len(body)) + body)
        table = b"".join(struct.pack("<III", *entry) for entry in self.seek)
        footer = struct.pack("<IBI", len(self.seek), HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_token_file(file, wanted: set[int] | None = None):
    """``(doc_id, tokens before it in the file, ids)`` of the wanted documents, all by default.

    Only frames that hold a wanted document are read and decompressed; each is checked
    against the checksum in the seek table.
    """
    size = file.size()
    frames, flags, end = struct.unpack("<IBI", file.read_at(9, size - 9))
    if (flags, end) != (HAS_CHECKSUMS, FOOTER_MAGIC):
        raise ValueError("not a token-id file, or its end is missing")
    table_at = size - 9 - 12 * frames
    seek = np.frombuffer(file.read_at(12 * frames, table_at), "<u4").reshape(-1, 3)
    # The directory starts where the frames end; both it and the seek table have a head of 8 bytes.
    directory_at = int(seek[:, 0].sum(dtype=np.int64)) + 8
    body = zstandard.ZstdDecompressor().decompress(file.read_at(table_at - 8 - directory_at, directory_at))
    width, _ = struct.unpack("<II", body[:8])
    counts = np.frombuffer(body, "<i8", frames, 8)
    docs = np.frombuffer(body, "<i8", 2 * int(counts.sum()), 8 + 8 * frames).reshape(-1, 2)
    at = row = before = 0
    for (packed, raw_size, checksum), n in zip(seek.tolist(), counts.tolist()):
        own = docs[row:row + n]
        if wanted is None or not wanted.isdisjoint(own[:, 0].tolist()):
            raw = zstandard.ZstdDecompressor().decompress(file.read_at(packed, at), max_output_size=raw_size)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise ValueError("a frame's checksum doesn't match")
            ids, start = np.frombuffer(raw, f"<u{width}"), 0
            for doc_id, length in own.tolist():
                if wanted is None or doc_id in wanted:
                    yield doc_id, before + start, ids[start:start + length]
                start += length
        at, row, before = at + packed, row + n, before + raw_size // width


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      frame_tokens: int = 1 << 16) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write them in ascending ``doc_id`` order below ``folder``.

    ``end_id`` closes every document.  Returns the table of files.  A task that runs again
    writes a new file; only files in that table, written last, count.  A null text is an
    empty document, equal ids keep one document each, rows without an id are left out
    because nothing could ask for them; other columns are ignored.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches):
        writer, name = None, f"{folder}/data/part-{uuid.uuid4().hex}.tokens.zst"
        encoder = None
        for whole in batches:
            for batch in row_blocks(whole, "size", BLOCK_BYTES):
                if encoder is None:
                    encoder = worker_encoder(sent.value, REMEMBERED_WORDS)
                    system, path = file_system(name)
                    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
                    writer = TokenFileWriter(system.open_output_stream(path, compression=None), width, frame_tokens)
                offsets, ids = encoder.encode(batch.column("words"))
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    writer.add(doc_id, np.append(ids[offsets[i]:offsets[i + 1]], end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "file": [name], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens],
                "first_doc": [writer.first], "last_doc": [writer.last]})

    text = F.coalesce("text", F.lit(""))
    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = ordered.select("doc_id", F.octet_length("text").alias("size"),
                           split_words(F.col("text"), tokenizer_json).alias("words")).mapInArrow(write, FILES)
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of the documents below ``folder``, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned 32-bit
    little-endian integers.  Asked for some documents, it opens only files whose range holds
    one, and decompresses only their frames.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # One row per file, so a single task can sum them up.
    bases = files.selectExpr("*", "sum(n_tokens) over (order by first_doc, last_doc, file) - n_tokens as base")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        asked = F.array(*[F.lit(i).cast("long") for i in sorted(wanted)])
        bases = bases.where(F.exists(asked, lambda i: (i >= F.col("first_doc")) & (i <= F.col("last_doc"))))

    def read(batches):
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                system, path = file_system(name)
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for doc_id, before, ids in read_token_file(file, wanted):
                        rows.append((doc_id, base + before, len(ids), ids.astype("<u4").tobytes()))
                        held += len(rows[-1][3])
                        if held > 16_000_000:
                            yield columns(rows)
                            rows, held = [], 0
                if rows:
                    yield columns(rows)

    def columns(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "start", "n_tokens", "ids"])

    return bases.repartition(max(1, files.count())).select("file", "base").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
