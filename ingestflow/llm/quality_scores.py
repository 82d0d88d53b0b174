"""Quality scores from how well a text compresses with good and with bad examples.

Two Zstandard dictionaries are built from labelled texts, one per label.  A
text is compressed in short windows with each; the difference of the two sizes,
normalised by the text's length, is calibrated to a probability by logistic
regression on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ingestflow.tables import read_table

WINDOW = 256
DICTIONARY_BYTES = 32_768
SOFTENING = 32


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the weights of the features of :class:`_Measure`."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]


def _windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + WINDOW] for i in range(0, len(data), WINDOW)]


class _Measure:
    """Features of a text under a pair of dictionaries.

    A constant, the normalised size difference (held to +-0.05, where it already
    says all it can), how short the text is, and how small it gets: text that
    repeats itself shrinks under any dictionary, so its difference says little.
    """

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self._compress = []
        for content in dictionaries:
            known = zstandard.ZstdCompressionDict(content) if content else None
            if known:
                known.precompute_compress(level=3)
            self._compress.append(
                zstandard.ZstdCompressor(
                    level=3, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
                ).compress
            )

    def __call__(self, text: str) -> tuple[float, ...]:
        bad, good = self._compress
        windows = _windows(text)
        size = sum(map(len, windows)) + SOFTENING
        small = sum(map(len, map(good, windows)))
        difference = (sum(map(len, map(bad, windows))) - small) / size
        return 1.0, max(-0.05, min(0.05, difference)), SOFTENING / size, min(0.3, small / size)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the joined samples where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _spread_windows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Per text (quality, text) up to ``most`` windows, evenly spread over its whole length."""
    for batch in batches:
        found = [_windows(text.as_py()) for text in batch.column(1)]
        found = [w if len(w) <= most else [w[i * len(w) // most] for i in range(most)] for w in found]
        at = pa.array(np.repeat(np.arange(len(found)), [len(w) for w in found]), pa.int32())
        windows = pa.array([w for text in found for w in text], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(at), windows], names=["quality", "window"])


def _measured(batches: Iterator[pa.RecordBatch], dictionaries: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Per text (quality, text) its features."""
    measure = _Measure(dictionaries)
    for batch in batches:
        features = pa.array([measure(text.as_py()) for text in batch.column(1)], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), features], names=["quality", "features"])


def calibrate(features: np.ndarray, labels: np.ndarray, share_good: float) -> tuple[float, ...]:
    """Weights of a logistic regression; ``share_good`` is the share of label 1 where scores will be used."""
    prior = min(max(share_good, 0.001), 0.999)
    good = int(labels.sum())
    if good in (0, len(labels)):
        return (float(np.log(prior / (1 - prior))), 0.0, 0.0, 0.0)
    cost = np.where(labels == 1, prior / good, (1 - prior) / (len(labels) - good)) * len(labels)
    scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
    x = features / scale
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (cost * (labels - p)) - ridge @ w
        w = w + np.linalg.solve((x * (cost * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return tuple((w / scale).tolist())


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000, per_text: int = 32) -> QualityModel:
    """Fit a model on up to ``per_label`` labelled documents of each label, picked by a hash of their id.

    Every other one gives up to ``per_text`` windows to its label's dictionary;
    the rest are measured whole, in the tasks that read them, to calibrate the
    scores.  ``labels`` has doc_id and quality; rows with a NULL in either, or
    another quality than 0 and 1, are not used.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = []
    for label in (0, 1):
        some = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked += [(*row, i % 2) for i, row in enumerate(some.collect())]
    # At most 2 * per_label ids are broadcast.
    parts = docs.sparkSession.createDataFrame(picked, StructType([*known.schema.fields, StructField("part", IntegerType())]))
    texts = docs.where("text is not null").join(F.broadcast(parts), "doc_id").select("quality", "text", "part").checkpoint()
    to_learn, to_measure = (texts.where(F.col("part") == part).select("quality", "text") for part in (0, 1))
    windows = to_learn.mapInArrow(lambda batches: _spread_windows(batches, per_text), "quality int, window binary").collect()
    windows.sort(key=lambda r: (zlib.crc32(r["window"]), r["window"]))
    dictionaries = tuple(_dictionary([bytes(r["window"]) for r in windows if r["quality"] == label]) for label in (0, 1))
    measured = to_measure.mapInArrow(lambda batches: _measured(batches, dictionaries), "quality int, features array<double>").collect()
    measured.sort()
    features = np.array([r["features"] for r in measured])
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    return QualityModel(dictionaries, calibrate(features, np.array([r["quality"] for r in measured]), share))


def score_texts(df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``score``, from 0 to 1, higher for texts more like the good examples.

    Whole texts are scored; a NULL text scores as an empty one.  A column named
    ``score`` is replaced; every row gives one row.
    """
    kept = [c for c in df.columns if c != "score"]
    at = kept.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _Measure(model.dictionaries)
        weights = np.array(model.weights)
        for batch in batches:
            raw = np.array([measure(t.as_py() or "") for t in batch.column(at)]).reshape(-1, len(weights)) @ weights
            scores = pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    rows = df.select(*[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str, accept: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out())
    return score_texts(docs, learn_quality(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= accept).cast("int").alias("predicted"),
    )
