"""Packing tokenised documents into training windows without padding.

Whole windows of a document stand alone.  What remains of it is shorter than a
window, so all remainders form a multiset of few distinct lengths, whatever the
size of the corpus.  A subset-sum over bitsets finds the lengths that fill a
window closest to its capacity, the counts of each length are traced back, and
the pattern is repeated while they last.  A gap that no remainder fits is closed
by cutting one; its rest goes back to the multiset.  The last tokens take
windows whose lengths are powers of two, which need no padding either.

The plan has one row per run of equal remainders.  Documents find their place
in it by their number among those with an equal remainder.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ingestflow.llm.byte_bpe import byte_tokenizer, parts, read_spec
from ingestflow.operators.lookup import fits_broadcast
from ingestflow.session import work_path
from ingestflow.tables import read_table

WINDOW = 2048
END_ID = 1
# Whole windows are numbered per task above this bit, planned ones below it.
_TASK_BIT = 36


def fullest(counts: dict[int, int], capacity: int) -> Counter[int]:
    """The multiset of lengths from ``counts`` with the largest sum up to ``capacity``, long ones preferred.

    Bit i of ``reach`` tells whether a sum of i can be made.  Equal lengths join
    in steps of 1, 2, 4 and so on, so every count takes few steps.
    """
    mask, reach, steps = (2 << capacity) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, step = min(counts[length], capacity // length), 1
        while left:
            step = min(step, left)
            steps.append((length, step, reach))
            reach |= reach << length * step & mask
            left -= step
            step *= 2
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            used[length] += step
            total -= length * step
    return used


def plan_windows(remainders: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where every remainder goes: rows of (rest, first, last, start, length, sequence, offset).

    ``remainders`` counts the documents by remaining length.  The documents
    numbered ``first`` to ``last`` among those with remainder ``rest`` give
    ``length`` tokens from ``start`` of their remainder to places from
    ``offset`` of the sequences from ``sequence`` on, one each.
    """
    counts = Counter({length: n for length, n in remainders.items() if n})
    # Runs of documents whose unplaced rest has a given length: (rest, first, documents, start).
    queues: dict[int, deque] = defaultdict(deque)
    for length, n in counts.items():
        queues[length].append((length, 0, n, 0))
    total, sequence, rows = sum(length * n for length, n in counts.items()), 0, []

    def place(length: int, times: int, part: int, offset: int) -> None:
        """Give the first ``part`` tokens of ``times`` rests of ``length`` to consecutive sequences."""
        counts[length] -= times
        if not counts[length]:
            del counts[length]
        done = 0
        while done < times:
            rest, first, n, start = queues[length].popleft()
            took = min(n, times - done)
            if took < n:
                queues[length].appendleft((rest, first + took, n - took, start))
            rows.append((rest, first, first + took - 1, start, part, sequence + done, offset))
            if part < length:
                queues[length - part].append((rest, first, took, start + part))
                counts[length - part] += took
            done += took

    while total:
        capacity = min(window, 1 << total.bit_length() - 1) if total < window else window
        used = fullest(counts, capacity)
        gap = capacity - sum(length * n for length, n in used.items())
        # Whatever is left over is longer than the gap, or it would have been taken.
        cut = max(length for length, n in counts.items() if n > used[length]) if gap else 0
        needed = used + Counter([cut] if gap else [])
        times = min(counts[length] // n for length, n in needed.items())
        offset = 0
        for length, n in used.items():
            for _ in range(n):
                place(length, times, length, offset)
                offset += length
        if gap:
            place(cut, times, gap, offset)
        sequence += times
        total -= capacity * times
    return rows


def encode_with_end(df: DataFrame, spec: bytes, window: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, tokens (little-endian 32-bit ids), task, and the numbers by which the plan finds the row.

    ``windows_before`` counts the whole windows of earlier rows of the task,
    ``nth`` the earlier rows with an equal remainder.
    """
    added = ["tokens", "doc_tokens", "task", "windows_before", "nth"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = byte_tokenizer(spec), TaskContext.get().partitionId()
        windows, seen = 0, Counter()
        for batch in batches:
            for part in parts(batch, 1):
                columns = [[] for _ in added]
                for text in part.column(1).to_pylist():
                    ids = array("I", tokenizer.encode(text or ""))
                    ids.append(end_id)
                    whole, rest = divmod(len(ids), window)
                    for column, value in zip(columns, (ids.tobytes(), len(ids), task, windows, seen[rest]), strict=True):
                        column.append(value)
                    windows += whole
                    seen[rest] += 1
                arrays = [pa.array(c, pa.binary() if i == 0 else pa.int64()) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["id", *added])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = [StructField(c, BinaryType() if c == "tokens" else LongType()) for c in added]
    return rows.mapInArrow(encode, StructType([rows.schema["id"], *fields]))


def pack_texts(
    df: DataFrame, spec: bytes, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens and an end mark, cut into pieces that fill sequences of ``window`` tokens.

    Returns ``id_col``, start, length, tokens (the piece as little-endian 32-bit
    ids), doc_tokens, sequence_id and offset.  All sequences are full but the
    last few, whose lengths are powers of two; ``window`` must be one as well.  A NULL or
    empty text has only its end mark.  Rows with equal or NULL ids are
    documents of their own; other columns are not read.
    """
    if window & window - 1:
        raise ValueError("the window must be a power of two")
    spark = df.sparkSession
    path = work_path(spark, "packed-tokens")
    encoded = encode_with_end(df, spec, window, end_id, id_col, text_col)
    encoded.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).withColumn("rest", F.col("doc_tokens") % window)
    counts = rows.where("rest > 0").groupBy("rest", "task").agg(F.count("*").alias("n")).checkpoint()
    # At most window - 1 rows, whatever the size of the corpus.
    remainders = {r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_windows(remainders, window),
        "rest long, first long, last long, start long, length long, sequence long, offset long",
    )
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select("rest", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    if fits_broadcast(shift):
        shift = F.broadcast(shift)
    whole = F.col("doc_tokens") - F.col("rest")
    number = F.col("shift") + F.col("nth")
    remaining = (
        rows.where("rest > 0")
        .join(shift, ["rest", "task"])
        .join(F.broadcast(plan), "rest")
        .where(number.between(F.col("first"), F.col("last")))
        .select(
            "id", "tokens", "doc_tokens", (whole + F.col("start")).alias("start"), "length",
            (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset",
        )
    )
    places = F.sequence(F.lit(0).cast("long"), F.floor(F.col("doc_tokens") / window) - 1)
    alone = rows.where(F.col("doc_tokens") >= window).select("*", F.explode(places).alias("i")).select(
        "id", "tokens", "doc_tokens", (F.col("i") * window).alias("start"), F.lit(window).cast("long").alias("length"),
        (F.shiftleft(F.col("task") + 1, _TASK_BIT) + F.col("windows_before") + F.col("i")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    piece = F.substring(F.col("tokens"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return remaining.unionByName(alone).select(
        F.col("id").alias(id_col), "start", "length", piece.alias("tokens"), "doc_tokens", "sequence_id", "offset"
    )


def joined_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and the tokens of each sequence in order, from the result of :func:`pack_texts`."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    tokens = F.aggregate(ordered, F.lit(b""), lambda all_, piece: F.concat(all_, piece["tokens"]))
    return pieces.groupBy("sequence_id").agg(tokens.alias("tokens"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return pack_texts(read_table(spark, root, "documents"), read_spec()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
