"""Window packing against the tokenizer library and its own rules.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestflow.llm.byte_bpe import ByteTokenizer, read_spec
from ingestflow.llm.window_packing import fullest, joined_sequences, pack_texts, plan_windows


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_spec().decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


def texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["the", "naïve", "don't", "12345", "…", "\n\n", "  ", "漢字", "<|endoftext|>", "\t", "é", "🙂", "\x1c", "A-b"]
    made = [" ".join(pick.choices(words, k=pick.randrange(1, 400))) for _ in range(120)]
    return [*made, None, "", " ", "x " * 9000, *[made[0]] * 40]


def test_ids_are_the_librarys(library):
    tokenizer = ByteTokenizer(read_spec())
    for text in texts():
        assert tokenizer.encode(text or "") == library.encode(text or "", add_special_tokens=False).ids


def test_fullest_is_the_best_of_all_subsets():
    pick = random.Random(1)
    for _ in range(60):
        counts = Counter(pick.choices(range(1, 30), k=6))
        capacity = pick.randrange(1, 64)
        used = fullest(counts, capacity)
        every = (Counter(s) for n in range(7) for s in combinations_with_replacement(counts, n))
        best = max(sum(s.elements()) for s in every if s <= counts and sum(s.elements()) <= capacity)
        assert sum(used.elements()) == best and used <= counts


@pytest.mark.parametrize("counts", [{}, {1500: 1000}, {1: 5000}, {2047: 3, 1: 1}, dict(Counter(random.Random(2).choices(range(1, 2048), k=3000)))])
def test_plan_fills_every_window(counts):
    """Every remainder is placed whole, and only the last few windows are short, by a power of two."""
    filled, pieces = defaultdict(list), defaultdict(list)
    for rest, first, last, start, length, sequence, offset in plan_windows(counts, 2048):
        for i in range(last - first + 1):
            filled[sequence + i].append((offset, length))
            pieces[rest, first + i].append((start, length))
    for runs, ends in ((filled, None), (pieces, 0)):
        for key, spans in runs.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at
                at += length
            assert at == key[0] if ends == 0 else at & at - 1 == 0
    assert len(pieces) == sum(counts.values())
    assert len(filled) - sum(length * n for length, n in counts.items()) // 2048 <= 11


def test_pieces_hold_every_id_once(spark, library):
    rows = [(None if i == 7 else i % 150, t, "t", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, rest int").repartition(3)
    pieces = pack_texts(docs, read_spec()).cache()
    expected = Counter()
    for i, t, *_ in rows:
        expected[i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()] += 1
    found, lengths = defaultdict(list), defaultdict(int)
    for r in pieces.collect():
        assert len(r["tokens"]) == 4 * r["length"]
        found[r["doc_id"], r["doc_tokens"]].append((r["start"], bytes(r["tokens"])))
        lengths[r["sequence_id"]] += r["length"]
    # Documents that share an id and a length cannot be told apart by these columns, so compare all their ids at once.
    for (doc, n), parts in found.items():
        same = [ids * times for (i, ids), times in expected.items() if i == doc and len(ids) == 4 * n]
        assert sorted(b"".join(p for _, p in sorted(parts))) == sorted(b"".join(same))
    assert sum(lengths.values()) * 4 == sum(len(ids) * times for (_, ids), times in expected.items())
    assert all(n & n - 1 == 0 for n in lengths.values()) and sum(n < 2048 for n in lengths.values()) <= 11
    joined = joined_sequences(pieces).select("sequence_id", (F.length("tokens") / 4).cast("long")).collect()
    assert dict(map(tuple, joined)) == lengths


def test_no_documents(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string"), read_spec()).count() == 0
