"""Operators against plain versions that look at all rows at once.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from ingestflow.llm import graph_search, near_duplicates
from ingestflow.llm.balanced_shards import shard_by_bytes
from ingestflow.llm.line_spread import drop_spread_lines
from ingestflow.llm.sentencepiece_codec import Codec, read_model
from ingestflow.llm.source_mixing import draw_texts, mix_sources, word_count
from ingestflow.llm.url_rules import DEFAULT_RULES, judge_urls


def targets(sizes: dict, weights: list[int]) -> dict:
    """Share 150 % of all sizes by weight, hold each source at twice its size, and share what is over again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        each = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            found[s] += each * weight[s]
            if found[s] > 2 * sizes[s]:
                left += found[s] - 2 * sizes[s]
                found[s] = 2.0 * sizes[s]
                open_.discard(s)
    return found


def test_mixing_targets_and_shards(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randrange(40), pick.choice(["a", "b", "b", "c", "é", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", word_count("text")).withColumn("_copy", F.lit(1))
    mixed = mix_sources(df, [5, 2, 1]).checkpoint()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected, shards = targets(sizes, [5, 2, 1]), defaultdict(int)
    for r in mixed.collect():
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert sum(c["words"] for c in r["copies"]) == r["taken"] <= 2 * r["size"]
        for c in r["copies"]:
            shards[c["shard"]] += 1
    assert len(shards) == 16 and max(shards.values()) < 2 * min(shards.values())
    assert set(draw_texts(mixed).columns) == {"doc_id", "source", "_copy", "text", "shard"}


def test_url_verdicts(spark):
    pick = random.Random(3)
    hosts = ["net", "a.net", "example.net", "x.example.net", "xexample.net", "example.com", "EXAMPLE.com", "org", "b.org", "net.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/1", "/de/x", "/fr/", "/fr", "//", "/en/fr/"]
    urls = [f"http://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?a=/en/', '#/fr/'])}" for _ in range(400)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string"))
    for r in found.collect():
        fits = []
        for rule, verdict in DEFAULT_RULES:
            host, slash, path = rule.partition("/")
            if f".{r['host']}".endswith(f".{host}") and r["path"].startswith(slash + path):
                fits.append((len(rule), rule, verdict))
        assert (r["rule"], r["verdict"]) == (max(fits)[1:] if fits else (None, "allow"))


def test_shards_are_as_equal_as_groups_allow(spark):
    pick = random.Random(4)
    texts = ["x" * pick.randrange(200) + str(i) for i in range(3000)] + ["copied " * 30] * 50
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sums, shard_of = defaultdict(int), defaultdict(set)
    for r in shard_by_bytes(df, 6).collect():
        assert r["size"] == len(texts[r["doc_id"]]) + 16
        sums[r["shard"]] += r["size"]
        shard_of[texts[r["doc_id"]]].add(r["shard"])
    assert len(sums) == 6 and max(sums.values()) - min(sums.values()) <= 50
    assert all(len(shards) == 1 for shards in shard_of.values())


@pytest.mark.parametrize("copies", [False, True])
def test_shared_lines_leave_all_but_their_first_place(spark, copies):
    """Texts of nothing but shared lines lose them too if no part of a text must be its own."""
    pick = random.Random(5)
    shared = [f"shared line {i}" for i in range(30)]
    rows = []
    for i in range(120):
        lines = [*pick.sample(shared, pick.randrange(6)), "", f"own text of page {i} " * 20]
        if copies and i % 4 == 1:
            lines = shared[i % 7 :]
        pick.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site {pick.randrange(4)}" if i % 3 else "site 0"))
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for at, line in enumerate(text.split("\n")):
            sites[line].add(site)
            first.setdefault(line, (i, at))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = drop_spread_lines(df, least_own=0.0) if copies else drop_spread_lines(df)
    for r in found.collect():
        lines = rows[r["doc_id"]][1].split("\n")
        left = [x for at, x in enumerate(lines) if not x or len(sites[x]) < 3 or first[x] == (r["doc_id"], at)]
        assert (r["text"], r["n_lines"], r["n_removed"]) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_recall_over_several_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 1000)
    pick = np.random.default_rng(6)
    x = pick.normal(size=(6000, 24)) * pick.uniform(0.5, 2, size=(6000, 1))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in graph_search.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = 0
    for q in range(0, 6000, 100):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * 60


def test_shards_grow_with_the_table():
    counts = [graph_search.shard_count(n) for n in (0, 1, 8193, 1_000_000, 100_000_000)]
    assert counts == [1, 1, 2, 123, 1221]


@pytest.mark.parametrize("text", ["ﬁne ① Å\tx", "  two  spaces ", "ｆｕｌｌ　ｗｉｄｔｈ", "é combined", "", "한글 ㈱ ½", "a​b", "plain"])
def test_encoding_with_a_character_map(text):
    """The model's own vocabulary under a normalisation that replaces characters and trims white space."""
    rule = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto = model_pb2.ModelProto.FromString(read_model())
    proto.normalizer_spec.precompiled_charsmap = model_pb2.ModelProto.FromString(rule).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    model = proto.SerializeToString()
    ids, starts, ends = Codec(model).encode(text)
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and (not len(ends) or ends[-1] <= len(text.encode()))


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Groups equal those of all pairs, with far fewer comparisons once most members are near a centre."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    pick = random.Random(8)
    base = [f"w{pick.randrange(10**6)}" for _ in range(200)]
    texts = []
    for i in range(400):
        text = list(base)
        # Two in three differ from the base in a few words, the others in so many that they may be far from all.
        for _ in range(pick.randrange(1, 6) if i % 3 else pick.randrange(6, 14)):
            text[pick.randrange(len(text))] = f"x{pick.randrange(10**6)}"
        texts.append(" ".join(text))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.split() for t in texts)]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(df, width=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))

    members = spark.range(4000).select("id", F.lit(1).cast("long").alias("family"), (F.col("id") >= 40).alias("linked"))
    meetings = near_duplicates.block_pairs_left(members, 16)
    # Every member meets the 40 unlinked ones, and linked ones meet in no block of their own.
    assert meetings.count() < 4000 * 10
    pairs = meetings.groupBy("left", "right").agg(F.collect_set("id").alias("ids")).collect()
    met = {(a, b) for r in pairs for a in r.ids if a < 40 for b in r.ids}
    assert len(met) == 40 * 4000
