"""A small corpus, made up for the test, through all five stages."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    pick = random.Random(7)
    good, bad = ([f"{mark}{''.join(pick.choices('abcdefgh', k=5))}" for _ in range(400)] for mark in ("", "!!"))
    rows = []
    for i in range(600):
        text = " ".join(pick.choices(bad if i % 3 == 0 else good, k=80))
        rows.append([i, f"Read our terms before you go on\n{text}" if i % 5 == 1 else text, "en", f"s{i % 7}", 0])
    copied = rows[100][1]
    for i in (205, 310, 415):
        rows[i + i % 3 // 2][1] = copied
    copies = {r[0] for r in rows if r[1] == copied}
    docs = spark.createDataFrame([tuple(r) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 != 0), 0) for i in range(500) if i not in copies]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r["doc_id"] for r in tokens)
    clean = {r[0] for r in rows if r[0] % 3 and r[0] not in copies}
    assert all(r["decodes_to_text"] and r["n_tokens"] == len(r["token_ids"]) for r in tokens)
    assert max(times.values()) <= 2 and sum(i in times for i in copies) == 1
    assert sum(i in times for i in clean) >= 0.95 * len(clean)
    assert sum(i % 3 == 0 and i not in copies for i in times) <= 0.05 * 200


def test_one_row_of_each_group_stays(spark, tmp_path):
    """Repeated rows, and ids that stand for a copied and a clean text, made up for the test."""
    first, second, third = (" ".join(f"{mark}{i}" for i in range(60)) for mark in "abc")
    near = first + " more"
    texts = [(1, first), (2, near), (2, second), (3, third), (3, third), (4, None), (4, None), (5, ""), (6, ""), (None, first), (None, "x y")]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()]
    assert sum(t in (first, near) for _, t in kept) == 1
    rest = Counter((i, t) for i, t in kept if t not in (first, near))
    assert rest == Counter([(2, second), (3, third), (4, None), (5, ""), (6, ""), (None, "x y")])
