"""Alignment of two tokenizers over a corpus, with corpus-wide counts of every linked pair of ids.

Two tokens are linked where their byte ranges overlap.  Tasks sort the links of
their documents by pair and spill them as zstd runs, divided by the id of the
second tokenizer (the radix).  A run holds each of its pairs once, with the
documents behind it, so a very common pair brings one record a run to the merge
and never gathers its documents in one task.  The merge joins the shortest runs first, taken
from a heap, and counts each pair.  Its order puts all pairs of a second id side
by side, which yields their highest count, and the totals stream back to the
runs, whose records add up to each document's figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.byte_bpe import byte_tokenizer, parts, read_spec
from ingestflow.llm.sentencepiece_codec import SPACE, read_model
from ingestflow.session import work_path
from ingestflow.tables import read_table

RADIX = 512
RUN_LINKS = 1 << 21
RUN_DOCUMENTS = 1 << 16
FAN_IN = 64
_RUN_BITS = 32


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as zstd-compressed 32-bit or 64-bit values, the first byte telling which."""
    wide = len(values) > 0 and int(values.max()) >> 32 > 0
    kind = np.uint64 if wide else np.uint32
    return bytes([wide]) + zstandard.ZstdCompressor(level=1).compress(values.astype(kind).tobytes())


def unpacked(blob: bytes) -> np.ndarray:
    """The numbers of :func:`packed`."""
    data = zstandard.ZstdDecompressor().decompress(blob[1:])
    return np.frombuffer(data, np.uint64 if blob[0] else np.uint32).astype(np.int64)


def steps(values: np.ndarray) -> np.ndarray:
    """Differences of ascending numbers, the first one kept."""
    return np.diff(values, prepend=0)


class Aligner:
    """Links and groups of the tokens that two tokenizers give for the same texts."""

    def __init__(self, spec: bytes, model: bytes):
        self._a = byte_tokenizer(spec)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._b.get_piece_size()
        self._b_bytes = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i) else self._b.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(size)
        ]
        self._a_width, self._b_width = self._a.widths(), np.array([len(e) for e in self._b_bytes], np.int64)
        # What follows an id in the text form of groups: a comma within a side, | after the first side, ; after the second.
        ids = range(self._a.size), range(size)
        self._signs = [f"{i}{end}" for side, ends in zip(ids, (",|", ",;"), strict=True) for end in ends for i in side]
        self._per_radix = -(-size // RADIX)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a pair of ids; ordered by radix, then second id, then first id."""
        return ((b % RADIX) * self._per_radix + b // RADIX) * self._a.size + a

    def second(self, pairs: np.ndarray) -> np.ndarray:
        """A number for the second id of each pair, equal for equal ids."""
        return pairs // self._a.size

    def radix(self, pairs: np.ndarray) -> np.ndarray:
        return pairs // (self._a.size * self._per_radix)

    def align(self, texts: list[str | None]) -> tuple[list[tuple[int, int, int, int, str]], np.ndarray, np.ndarray]:
        """(n_a, n_b, n_groups, n_links, groups_sha256) of each text, and the pair and text number of every link."""
        told = [(0, 0, 0, 0, "")] * len(texts)
        full = [i for i, t in enumerate(texts) if t]
        kept, a_ids, b_ids = [], [], []
        for i, b in zip(full, self._b.encode([texts[i] for i in full], num_threads=1), strict=True):
            spaced = " " + texts[i]
            a, data = self._a.encode(spaced), spaced.encode()
            if b"".join(map(self._b_bytes.__getitem__, b)) == data and b"".join(map(self._a.entries.__getitem__, a)) == data:
                kept.append(i)
                a_ids.append(a)
                b_ids.append(b)
        if not kept:
            return told, np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
        a, b = np.concatenate([np.array(x, np.int64) for x in a_ids]), np.concatenate([np.array(x, np.int64) for x in b_ids])
        # Both sides of a text have the same bytes, so one running offset holds for all texts in a row.
        a_end, b_end = np.cumsum(self._a_width[a]), np.cumsum(self._b_width[b])
        over_a = np.searchsorted(b_end, a_end)
        a_closes = b_end[over_a] == a_end
        b_closes = np.zeros(len(b), bool)
        b_closes[over_a[a_closes]] = True
        # Each stretch between neighbouring ends lies in one token of either side: one link.
        inner = np.flatnonzero(~b_closes)
        text_a = np.repeat(np.array(kept), n_a)
        over_b = np.searchsorted(a_end, b_end[inner])
        pairs = np.concatenate((self.pair(a, b[over_a]), self.pair(a[over_b], b[inner])))
        texts_of = np.concatenate((text_a, text_a[over_b]))
        signs = self._ordered(a, b, a_closes, b_closes)
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        groups = np.diff(np.cumsum(a_closes)[last_a - 1], prepend=0)
        start = 0
        for k, i in enumerate(kept):
            end = int(last_a[k] + last_b[k])
            text = "".join(map(self._signs.__getitem__, signs[start:end].tolist()))
            n = int(groups[k])
            told[i] = (int(n_a[k]), int(n_b[k]), n, int(n_a[k] + n_b[k]) - n, hashlib.sha256(text[:-1].encode()).hexdigest())
            start = end
        return told, pairs, texts_of

    def _ordered(self, a: np.ndarray, b: np.ndarray, a_closes: np.ndarray, b_closes: np.ndarray) -> np.ndarray:
        """Places in the list of signs of all tokens, group by group, first side before second."""
        group_a, group_b = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        upto_a = np.cumsum(np.bincount(group_a))
        before_b = np.concatenate(([0], np.cumsum(np.bincount(group_b))))
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + before_b[group_a]] = a + a_closes * self._a.size
        signs[np.arange(len(b)) + upto_a[group_b]] = b + b_closes * len(self._b_bytes) + 2 * self._a.size
        return signs


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def merged(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted runs with their total counts; a heap gives the shortest runs to merge next."""
    heap, turn = [], count()

    def merge(k: int) -> tuple[np.ndarray, np.ndarray]:
        shortest = [heappop(heap) for _ in range(k)]
        return summed(np.concatenate([r[2] for r in shortest]), np.concatenate([r[3] for r in shortest]))

    for keys, values in runs:
        heappush(heap, (len(keys), next(turn), keys, values))
        if len(heap) == FAN_IN:
            keys, values = merge(FAN_IN // 2)
            heappush(heap, (len(keys), next(turn), keys, values))
    return merge(len(heap))


_RUN_COLUMNS = ["pairs", "links", "sizes", "places", "repeats"]
_TOLD = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _run_rows(aligner: Aligner, run: int, pairs: np.ndarray, places: np.ndarray) -> Iterator[dict]:
    """A run's records by radix: its pairs with their links, and each pair's documents with theirs."""
    codes, repeats = np.unique(pairs * RUN_DOCUMENTS + places, return_counts=True)
    pairs, places = codes // RUN_DOCUMENTS, codes % RUN_DOCUMENTS
    radix = aligner.radix(pairs)
    bounds = np.flatnonzero(np.diff(radix, prepend=-1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        first = np.flatnonzero(np.diff(pairs[start:end], prepend=-1))
        part = slice(start, end)
        yield {
            "run": run,
            "radix": int(radix[start]),
            "pairs": packed(steps(pairs[part][first])),
            "links": packed(np.add.reduceat(repeats[part], first)),
            "sizes": packed(np.diff(first, append=end - start)),
            "places": packed(places[part]),
            "repeats": packed(repeats[part]),
        }


def spill_links(df: DataFrame, spec: bytes, model: bytes, id_col: str, text_col: str, run_links: int) -> DataFrame:
    """One row per document (radix is NULL) and the rows of the runs that hold the documents' links."""
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    told_type = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    blobs = ", ".join(f"{c} binary" for c in _RUN_COLUMNS)
    told_fields = [pa.field(c, pa.string() if c == _TOLD[-1] else pa.int64()) for c in _TOLD]
    run_fields = [pa.field("radix", pa.int64()), *[pa.field(c, pa.binary()) for c in _RUN_COLUMNS]]

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(spec, model)
        run, documents, links, held = TaskContext.get().partitionId() << _RUN_BITS, 0, 0, []
        schema = None

        def flush() -> Iterator[pa.RecordBatch]:
            if links:
                pairs, places = (np.concatenate([h[k] for h in held]) for k in (0, 1))
                yield pa.RecordBatch.from_pylist(list(_run_rows(aligner, run, pairs, places)), schema=schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field(0), *[pa.field(c, pa.int64()) for c in ("run", "place")], *told_fields, *run_fields])
            for part in parts(batch, 1):
                # A run numbers its documents below RUN_DOCUMENTS; a batch has fewer rows than that.
                for at in range(0, part.num_rows, RUN_DOCUMENTS):
                    piece = part.slice(at, RUN_DOCUMENTS)
                    if links >= run_links or documents + piece.num_rows > RUN_DOCUMENTS:
                        yield from flush()
                        run, documents, links, held = run + 1, 0, 0, []
                    told, pairs, places = aligner.align(piece.column(1).to_pylist())
                    numbers = pa.array(range(documents, documents + len(told)), pa.int64())
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*told, strict=True), told_fields, strict=True)]
                    empty = [pa.nulls(len(told), f.type) for f in run_fields]
                    runs = pa.array([run] * len(told), pa.int64())
                    yield pa.RecordBatch.from_arrays([piece.column(0), runs, numbers, *columns, *empty], schema=schema)
                    held.append((pairs, places + documents))
                    documents += len(told)
                    links += len(pairs)
        yield from flush()

    return rows.mapInArrow(spill, f"id {kind}, run long, place long, {told_type}, radix long, {blobs}")


def count_pairs(runs: DataFrame, spec: bytes, model: bytes) -> DataFrame:
    """run, radix and totals: for each pair of a run, twice its links in the whole corpus, plus 1 if none of its second id has more.

    Every radix is read twice in a row: first to merge its runs, then to answer each of them.
    """
    passes = runs.select("radix", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"), "run", "pairs", "links")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(spec, model)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (radix, second), part in groupby(rows, key=lambda row: row[:2]):
            if not second:
                pairs, totals = merged((np.cumsum(unpacked(r[3])), unpacked(r[4])) for r in part)
                first = np.flatnonzero(np.diff(aligner.second(pairs), prepend=-1))
                highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(pairs)))
                answers = totals * 2 + (totals == highest)
                continue
            for _, _, run, blob, _ in part:
                found = answers[np.searchsorted(pairs, np.cumsum(unpacked(blob)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.array([radix]), pa.array([packed(found)], pa.binary())], names=["run", "radix", "totals"]
                )

    ordered = passes.repartition("radix").sortWithinPartitions("radix", "pass", "run")
    return ordered.mapInArrow(counted, "run long, radix long, totals binary")


def document_sums(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """run, place, n_best and count_sum: what the links of each document add up to."""
    records = runs.select("run", "radix", "sizes", "places", "repeats", F.lit(None).cast("binary").alias("totals"))
    answers = totals.select("run", "radix", *[F.lit(None).cast("binary").alias(c) for c in ("sizes", "places", "repeats")], "totals")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for run, part in groupby(rows, key=lambda row: row[0]):
            sums, best = np.zeros(RUN_DOCUMENTS, np.int64), np.zeros(RUN_DOCUMENTS, np.int64)
            for _, _, sizes, places, repeats, answer in part:
                if answer is not None:
                    found = unpacked(answer)
                    continue
                at, n = unpacked(places), unpacked(repeats)
                total = np.repeat(found, unpacked(sizes))
                np.add.at(sums, at, n * (total >> 1))
                np.add.at(best, at, n * (total & 1))
            at = np.flatnonzero(sums)
            arrays = [np.full(len(at), run), at, best[at], sums[at]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays], names=["run", "place", "n_best", "count_sum"])

    # An answer comes before its records: its other columns are NULL, and NULLs sort first.
    ordered = records.unionByName(answers).repartition("run").sortWithinPartitions("run", "radix", F.col("places").isNotNull())
    return ordered.mapInArrow(add_up, "run long, place long, n_best long, count_sum long")


def align_tokenizers(
    df: DataFrame, spec: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", run_links: int = RUN_LINKS
) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) align in every row of ``df``.

    Returns ``id_col``, n_a, n_b, n_groups (stretches between places where
    tokens of both sides end), n_links, n_best (links whose pair is the most frequent one
    of its b id in the corpus, ties included), count_sum (corpus-wide links of each link's pair,
    added up) and groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2``).

    NULL and empty texts, and texts that the tokens do not spell byte by byte,
    have no tokens: zeros and an empty digest.  Repeated rows count as often as
    they occur; other columns are not read.  A run holds about ``run_links`` links.
    """
    path = work_path(df.sparkSession, "token-links")
    spill_links(df, spec, model, id_col, text_col, run_links).write.parquet(path)
    spilled = df.sparkSession.read.parquet(path)
    runs = spilled.where("radix is not null")
    sums = document_sums(runs, count_pairs(runs, spec, model))
    zero = F.lit(0).cast("long")
    return spilled.where("radix is null").join(sums, ["run", "place"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's alignment between the two tokenizers of TOKENIZER_DIR."""
    return align_tokenizers(read_table(spark, root, "documents"), read_spec(), read_model())
