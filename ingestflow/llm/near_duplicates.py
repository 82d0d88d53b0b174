"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

Documents with the same shingle set are one node from the start, so exact
copies cost one row each.  Signatures are cut into bands; nodes that share a
band are candidates.  A family is the smallest node of a shared band and all
nodes that share a band with it as their smallest, so every candidate pair
meets in a family, while chains of weakly similar texts do not grow into one.
Every member of a large family is first compared with its centre, the member
that shares most bands with the others; two that are linked with it need no
comparison with each other.  What is left is compared on full sets in blocks of bounded size,
and only the links of a spanning forest leave a task, however many pairs a family holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.blocks import blocked, forest
from ingestflow.llm.components import connected_components
from ingestflow.llm.shingles import mixed, shingle_sets, text_chunks
from ingestflow.tables import read_table

BANDS = 25
BAND_ROWS = 5
BLOCK_SETS = 768
# Members are five numbers each, so this many take 40 MB; more of them are shuffled.
BROADCAST_MEMBERS = 1_000_000
_COLUMNS = 8192


def super_min_hash(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set of 64-bit hashes; rows of empty sets are infinite.

    Element by element the method walks a random permutation of the registers
    and offers the value ``step + random`` to the next one.  Here all elements
    take a step together, and a set stops as soon as all its registers hold
    values that later steps cannot undercut.
    """
    out = np.full((len(sets), registers), np.inf)
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    if not lengths.sum():
        return out
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), lengths)
    elements = np.concatenate(sets)
    order = None
    for step in range(registers):
        draw = mixed(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (((draw >> np.uint64(32)) * np.uint64(registers - step)) >> np.uint64(32)).astype(np.int64)
        value = step + (draw & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2**32
        if step == 0:
            register = pick
        else:
            rows = np.arange(len(elements))
            register = order[rows, pick]
            order[rows, pick] = order[:, step]
        np.minimum.at(flat, owner * registers + register, value)
        active = (out.max(axis=1) > step + 1)[owner]
        if not active.any():
            break
        elements, owner = elements[active], owner[active]
        if step == 0:
            order = np.tile(np.arange(registers, dtype=np.uint8 if registers <= 256 else np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), pick[active]] = 0
        else:
            order = order[active]
    return out


def _signed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text the size of its shingle set, the set's digest and its band keys, which differ from band to band."""
    salt = np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64).reshape(BANDS, BAND_ROWS) * np.uint64(0xA24BAED4963EE407)
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1), 1 << 18):
            sets = shingle_sets(data, offsets, width)
            signature = super_min_hash(sets, BANDS * BAND_ROWS).reshape(len(sets), BANDS, BAND_ROWS)
            keys = mixed(signature.view(np.uint64) + salt).sum(axis=2, dtype=np.uint64).astype(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[start:end],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.reshape(-1))),
                ],
                names=["id", "n_shingles", "digest", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(0)):
            sets = [s.tobytes() for s in shingle_sets(data, offsets, width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.binary()), *[c[start:end] for c in batch.columns[1:]]],
                names=["shingles", *batch.schema.names[1:]],
            )


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: 100 * intersection size >= percent * union size."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, index, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), sizes)
    # A shingle of a single set adds to no intersection.
    shared = seen > 1
    column = np.cumsum(shared) - 1
    keep = shared[index]
    rows, index = rows[keep], column[index[keep]]
    order = np.argsort(index, kind="stable")
    rows, index = rows[order], index[order]
    common = np.zeros((n, n), dtype=np.float64)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(index, (first, first + _COLUMNS))
        present = np.zeros((n, _COLUMNS), dtype=np.float32)
        present[rows[a:b], index[a:b] - first] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common >= percent * union


def _verified(percent: int):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in pdf["shingles"]]
        a, b = forest(pdf["id"].to_numpy(), linked_pairs(sets, percent))
        return pd.DataFrame({"a": a, "b": b})

    return links


def _near_centre(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each set is linked with that of its family's centre."""
    for batch in batches:
        linked = []
        for own, other in zip(batch.column(0), batch.column(1), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (own, other))
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(linked, pa.bool_())], names=[*batch.schema.names[2:], "linked"])


def linked_with_centre(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """id, family, centre and linked for all ``members`` (id, family, weight, block, blocks) of large families.

    The centre's set is sent to every block of its family, so no task gets a whole family.
    """
    centres = members.groupBy("family", "blocks").agg(F.max(F.struct("weight", "id")).getField("id").alias("id"))
    if members.count() <= BROADCAST_MEMBERS:
        members, centres = F.broadcast(members), F.broadcast(centres)
    central = texts.join(centres, "id").select("text", F.col("id").alias("centre"), "family", "blocks")
    central = central.mapInArrow(lambda batches: _sets(batches, width), "shingles binary, centre long, family long, blocks int")
    central = central.select(F.col("shingles").alias("central"), "centre", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own = texts.join(members, "id").select("text", "id", "family", "block").mapInArrow(
        lambda batches: _sets(batches, width), "shingles binary, id long, family long, block int"
    )
    compared = own.join(central, ["family", "block"]).select("shingles", "central", "id", "family", "centre").mapInArrow(
        lambda batches: _near_centre(batches, percent), "id long, family long, centre long, linked boolean"
    )
    # An id may stand for several texts: it is done with only if all of them are linked.
    return compared.groupBy("id", "family", "centre").agg(F.min("linked").alias("linked"), F.max("linked").alias("any"))


def block_pairs_left(members: DataFrame, rows: int) -> DataFrame:
    """``members`` (id, family, linked) once for every pair of blocks (left <= right) they must be compared in.

    Blocks hold about ``rows`` members, linked or not.  No two blocks of linked members meet.
    """
    open_ = F.count_if(~F.col("linked"))
    counts = members.groupBy("family").agg(
        F.ceil(open_ / rows).cast("int").alias("open"), F.ceil(F.count_if("linked") / rows).cast("int").alias("done")
    ).where("open > 0")
    number = F.xxhash64("id")
    block = F.when(F.col("linked"), F.col("open") + F.pmod(number, F.greatest("done", F.lit(1)))).otherwise(F.pmod(number, F.col("open"))).cast("int")
    last = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1
    return members.join(counts, "family").select("id", "family", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "id", "family", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )


def near_duplicate_groups(
    df: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, n_shingles, component_id and kept for every row of ``df``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.  Two
    rows are linked if 100 * intersection >= ``percent`` * union of their sets
    of ``width``-word shingles; a component is named by its smallest id, whose
    row is kept.  A text with fewer words is one shingle.  NULL texts and texts without words have
    size 0 and are linked with nothing.  Repeated rows share their component; a
    row with a NULL id names no component unless it stands alone.  Other
    columns of ``df`` are not read.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(
        lambda batches: _signed(batches, width), "id long, n_shingles long, digest binary, bands array<long>"
    ).checkpoint()
    nodes = signed.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("bands").alias("bands")
    )
    keyed = nodes.select("node", F.explode("bands").alias("key")).checkpoint()
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    families = keyed.join(hubs, "key").groupBy(F.col("hub").alias("family"), F.col("node").alias("id")).agg(F.sum("n").alias("weight")).checkpoint()
    members = blocked(families, ["family"], "id", BLOCK_SETS)
    central = linked_with_centre(texts, members.where("blocks > 1").checkpoint(), width, percent).checkpoint()
    left = members.where("blocks = 1").select("id", "family", F.lit(False).alias("linked")).union(central.select("id", "family", "linked"))
    # Blocks are dealt before the texts join, and texts are cut into shingles once per family.
    meetings = block_pairs_left(left, BLOCK_SETS).groupBy("id", "family").agg(F.collect_list(F.struct("left", "right")).alias("pairs"))
    found = texts.join(meetings, "id").select("text", "id", "family", "pairs").mapInArrow(
        lambda batches: _sets(batches, width), "shingles binary, id long, family long, pairs array<struct<left:int,right:int>>"
    )
    pairs = found.select("shingles", "id", "family", F.inline("pairs")).groupBy("family", "left", "right").applyInPandas(_verified(percent), "a long, b long")
    pairs = pairs.union(central.where("any").select("id", "centre"))
    groups = connected_components(pairs)
    named = nodes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return signed.join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=85)
