"""Token alignment against a version that compares all tokens of a text.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ingestflow.llm.byte_bpe import read_spec
from ingestflow.llm.sentencepiece_codec import read_model
from ingestflow.llm.token_alignment import align_tokenizers, merged


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True))


def brute_force(rows):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each text, from every pair of its tokens."""
    a_side = Tokenizer.from_str(read_spec().decode())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    alphabet = {_letter(b): bytes([b]) for b in range(256)}
    told, links = [], []
    for text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_parts = [b"".join(alphabet[c] for c in a_side.id_to_token(i)) for i in a]
        pieces = [b_side.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or {b"".join(a_parts), b"".join(b_parts)} != {(" " + text).encode()}:
            told.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links.append([(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e])
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, start = [], 0
        for end in ends:
            inside = [",".join(str(i) for i, (s, e) in zip(x, y, strict=True) if start <= s and e <= end) for x, y in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(inside))
            start = end
        told.append((len(a), len(b), len(ends), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for found in links for link in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (*t[:4], sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found), t[4])
        for t, found in zip(told, links, strict=True)
    ]


def _letter(byte: int) -> str:
    """The character that stands for a byte in the byte-level vocabulary, from the library's own alphabet order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return chr(byte) if byte in shown else chr(0x100 + [b for b in range(256) if b not in shown].index(byte))


@pytest.mark.parametrize("run_links", [1 << 21, 0])
def test_alignment_matches_brute_force(spark, run_links):
    pick = random.Random(3)
    words = ["the", "understanding", "naïve", "don't", "1234567", "漢字", "<s>", "<|endoftext|>", "é", "🙂", "\n", "", "A-b", "Straße"]
    rows = [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(80)]
    rows += [None, "", " ", "   two", "a ▁ b", "end ", "\x00", rows[0], rows[0], "the " * 3000]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(rows)], "doc_id long, text string, run int, radix string")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r["doc_id"]: tuple(r[c] for c in names) for r in align_tokenizers(docs, read_spec(), read_model(), run_links=run_links).collect()}
    expected = brute_force(rows)
    assert [found[i] for i in range(len(rows))] == expected


def test_merge_adds_up_many_runs():
    pick = np.random.default_rng(4)
    runs = [(np.unique(pick.integers(0, 500, n)), n) for n in range(1, 200)]
    keys, totals = merged((k, np.full(len(k), n)) for k, n in runs)
    expected = Counter()
    for k, n in runs:
        expected.update({int(x): n for x in k})
    assert dict(zip(keys.tolist(), totals.tolist(), strict=True)) == expected and (np.diff(keys) > 0).all()


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), read_spec(), read_model()).count() == 0
