"""Byte-level BPE word by word.

A byte-level BPE never merges across the words its split pattern finds, so a word has the
same ids wherever it stands.  Spark splits the texts; tasks encode each distinct word
once and put the ids back by position.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: The usual split pattern of byte-level BPE, with white space spelled out for Java and the commonest words first.
WORD_PATTERN = (r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^" + SPACE + r"\p{L}\p{N}]+"
                r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
#: The character that stands for a space in the pieces of a byte-level BPE.
SPACE_PIECE = "\u0120"


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def split_words(text, tokenizer_json: str):
    """The words of ``text`` in order, whose concatenation is ``text``; none for null.

    A text that holds a special token's string, or a character that this JVM's Unicode tables
    don't know, stays one word: the tokenizer then splits it by its own rules.
    """
    text = F.coalesce(text, F.lit(""))
    odd = text.rlike(r"\p{Cn}")
    for token in json.loads(tokenizer_json)["added_tokens"]:
        odd = odd | text.contains(token["content"])
    return F.when(odd, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)))


class WordEncoder:
    """Ids of words, as little-endian 32-bit integers; each word is encoded once while it is remembered.

    ``known`` maps words to their ids from the start.  When more than ``remembered`` others
    have come up, those of the latest batch are kept, which bounds memory and changes no result.
    """

    def __init__(self, tokenizer_json: str, known: dict[str, bytes] | None = None, remembered: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Letters and digits alone can't be split further, unless a special token consists of them.
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = None if any(t.strip().isalnum() for t in special) else self.tokenizer.model.tokenize
        self.known, self.remembered, self.seen = known or {}, remembered, {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; a plain ASCII word goes straight to the merges, others through the whole tokenizer."""
        ids, rest = [], []
        for i, word in enumerate(words):
            bare = word[1:] if word[:1] == " " else word
            if self.merge and bare.isascii() and (bare.isalpha() or bare.isdigit()):
                ids.append([t.id for t in self.merge(SPACE_PIECE + bare if bare is not word else word)])
            else:
                ids.append(None)
                rest.append(i)
        found = self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        for i, encoded in zip(rest, found):
            ids[i] = encoded.ids
        return [struct.pack(f"<{len(own)}i", *own) for own in ids]

    def encode(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: the ids of row i are ``ids[offsets[i]:offsets[i + 1]]``."""
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.seen) > self.remembered:
            self.seen = {w: self.seen[w] for w in distinct if w in self.seen}
        new = [w for w in distinct if w not in self.seen and w not in self.known]
        for at in range(0, len(new), 10_000):  # the encoder's own objects are large
            part = new[at:at + 10_000]
            self.seen.update(zip(part, self.encode_words(part)))
        of_word = [self.seen[w] if w in self.seen else self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
        ids = np.frombuffer(b"".join(of_word), "<i4")
        each = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids)
        at = coded.indices.to_numpy()
        tokens_before = np.concatenate([[0], np.cumsum(sizes[at])])
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        return tokens_before[starts], each.take(coded.indices).flatten().to_numpy()


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str, remembered: int = 200_000) -> WordEncoder:
    """The encoder of this Python worker, which remembers words from one task to the next."""
    return WordEncoder(tokenizer_json, remembered=remembered)


def row_blocks(batch: pa.RecordBatch, size: str, most: int = 8_000_000):
    """``batch`` in slices whose ``size`` column sums to about ``most``, so memory stays bounded."""
    block = np.cumsum(batch.column(size).to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in itertools.pairwise(cuts):
        if b > a:
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()
