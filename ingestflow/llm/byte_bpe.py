"""Token ids of byte-level BPE tokenizers, read from a tokenizer's JSON file.

A vocabulary numbered in the order of its merges segments a word alike whether
the merges or the ranks of their results decide, so the ids come from an engine
that works by rank, several times as fast as one that follows the merge list.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# The split pattern of byte-level tokenizers.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PART_BYTES = 1 << 20


def _alphabet() -> dict[str, int]:
    """The byte behind each character of a vocabulary entry: printable bytes stand for themselves, others follow U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Encodes whole texts; special tokens' strings inside a text are plain text."""

    def __init__(self, spec: bytes):
        doc = json.loads(spec)
        pre, model = doc["pre_tokenizer"] or {}, doc["model"]
        if doc["normalizer"] or model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        alphabet, special = _alphabet(), {t["content"] for t in doc["added_tokens"] if t["special"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if any(model["vocab"][a + b] != len(ranks) - len(merged) + i for i, (a, b) in enumerate(merged)):
            raise ValueError("the vocabulary is not numbered in the order of its merges")
        self.size = max(ranks.values()) + 1
        self.entries = [b""] * self.size
        for entry, i in ranks.items():
            self.entries[i] = entry
        self._engine = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._engine.encode_ordinary(text)

    def widths(self) -> np.ndarray:
        """Bytes of every entry, by id."""
        return np.array([len(e) for e in self.entries], np.int64)


@lru_cache(maxsize=1)
def byte_tokenizer(spec: bytes) -> ByteTokenizer:
    """The tokenizer of a JSON file's content, built once per Python process."""
    return ByteTokenizer(spec)


def read_spec(path: str | None = None) -> bytes:
    """A tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def parts(batch: pa.RecordBatch, column: int, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` hold about ``limit`` bytes; a longer text is a slice of its own."""
    total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
