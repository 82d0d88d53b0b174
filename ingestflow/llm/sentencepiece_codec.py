"""SentencePiece encoding that keeps the place of every piece in the original text.

The model's compiled character map is applied here, by its longest prefix at
each position, and every normalised byte keeps the place of its source.  The
normalised text is then cut before spaces if no piece of the vocabulary can
cross there, words are segmented once per task, and the pieces are projected back to
byte spans of the original text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from ingestflow.tables import read_table

SPACE = "▁"
CHUNK_BYTES = 1 << 18
REMEMBERED = 200_000
_SPACE_BYTES = SPACE.encode()


class CharacterMap:
    """A compiled character map: a double-array trie of source strings and a pool of their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob[4 : 4 + size], dtype="<u4").tolist()
        self._pool = blob[4 + size :]

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source string that ``data`` holds at ``at``."""
        if not self._units:
            return None
        found = None
        node = self._jump(self._units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self._units[node] if node < len(self._units) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._jump(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self._units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self._pool[start : self._pool.index(b"\0", start)]


class Normalizer:
    """A model's text normalisation, with the source of every normalised byte."""

    def __init__(self, spec, symbols: list[str]):
        self._map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self._prefix = spec.add_dummy_prefix
        self._trim = spec.remove_extra_whitespaces
        self._space = _SPACE_BYTES if spec.escape_whitespaces else b" "
        self._symbols = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(symbols, key=len, reverse=True))) if symbols else None
        self._plain = not (self._map or self._trim or symbols)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the byte of ``text`` it comes from."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int32)
        lead = self._space if self._prefix else b""
        if self._plain:
            widths = np.where(np.frombuffer(data, np.uint8) == 0x20, len(self._space), 1)
            source = np.repeat(np.arange(len(data), dtype=np.int32), widths)
            return (
                (lead + data.replace(b" ", self._space)).decode(),
                np.concatenate((np.zeros(len(lead), np.int32), source, np.array([len(data)], np.int32))),
            )
        out, source, end = bytearray(), [], 0
        for at, width, piece in self._pieces(data):
            if self._trim:
                if not out or out.endswith(self._space):
                    piece = piece.lstrip(b" ")
                if not piece:
                    continue
            if not out:
                out += lead
                source += [at] * len(lead)
            piece = piece.replace(b" ", self._space)
            out += piece
            source += [at] * len(piece)
            end = at + width
        while self._trim and out.endswith(self._space):
            del out[-len(self._space) :], source[-len(self._space) :]
            end = source[-1] if source else 0
        return out.decode(), np.array([*source, end if self._trim else len(data)], np.int32)

    def _pieces(self, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """(place, width, replacement) from left to right; what nothing replaces goes character by character."""
        at = 0
        while at < len(data):
            symbol = self._symbols.match(data, at) if self._symbols else None
            if symbol:
                width, piece = len(symbol[0]), symbol[0]
            elif self._map and (found := self._map.longest(data, at)):
                width, piece = found
            else:
                first = data[at]
                width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                piece = data[at : at + width]
            yield at, width, piece
            at += width


class Codec:
    """Encodes with byte spans, and decodes, as the model's own processor does."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        kinds = model_pb2.ModelProto.SentencePiece
        self.normalize = Normalizer(proto.normalizer_spec, [p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED])
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same vocabulary over text that is normalised already.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self._segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._width = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self._unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), -1)
        whole = [p.piece for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        bytewise = any(p.type == kinds.BYTE for p in proto.pieces)
        crossing = any(SPACE in p.lstrip(SPACE) for p in whole)
        merges = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        self._divides = merges and bytewise and not crossing
        self._known: dict[str, bytes] = {}

    def _segment(self, text: str) -> np.ndarray:
        if not self._divides or not text.startswith(SPACE) or SPACE * 2 in text or text.endswith(SPACE):
            return np.array(self._segmenter.encode(text), dtype=np.int32)
        words = text[1:].split(SPACE)
        fresh = set(words).difference(self._known)
        if fresh:
            if len(self._known) + len(fresh) > REMEMBERED:
                self._known.clear()
                fresh = set(words)
            fresh = list(fresh)
            for word, ids in zip(fresh, self._segmenter.encode([SPACE + w for w in fresh], num_threads=1), strict=True):
                self._known[word] = array("i", ids).tobytes()
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype=np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of the original text of each piece."""
        normal, source = self.normalize(text)
        ids = self._segment(normal)
        widths = self._width[ids]
        if self._unknown >= 0 and (ids == self._unknown).any():
            # Unknown pieces are as long as the text they stand for.
            widths = np.array([len(p.encode()) for p in self._segmenter.encode(normal, out_type=str)], np.int64)
        ends = np.cumsum(widths)
        return ids, source[ends - widths], source[ends]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._decoder.decode(ids, num_threads=1)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def _runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``limit``."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + limit, side="right")))
        yield start, end
        start = end


def encode_texts(df: DataFrame, model: bytes, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``df`` with token_ids, token_starts and token_ends, and with ``decode`` also the text ``decoded`` from the ids.

    The ids are those of the SentencePiece library without begin or end marks;
    starts and ends are byte offsets in the UTF-8 text.  A mark that the model
    puts before the text has an empty span.  A NULL text encodes as the empty text, to
    no tokens.  Every row gives one row; columns named like the new ones are replaced.
    """
    lists = ["token_ids", "token_starts", "token_ends"]
    added = [*lists, "decoded"] if decode else lists
    kept = [c for c in df.columns if c not in added]
    at = kept.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for start, end in _runs(pc.binary_length(batch.column(at)).fill_null(0).to_numpy(), CHUNK_BYTES):
                part = batch.slice(start, end - start)
                found = [codec.encode(t or "") for t in part.column(at).to_pylist()]
                columns = [_lists([f[k] for f in found]) for k in range(3)]
                if decode:
                    columns.append(pa.array(codec.decode([f[0].tolist() for f in found]), pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*batch.schema.names, *added])

    rows = df.select(*[F.col(f"`{c}`") for c in kept])
    fields = [StructField(c, ArrayType(IntegerType()) if c in lists else StringType()) for c in added]
    return rows.mapInArrow(encode, StructType([*rows.schema.fields, *fields]))


def decode_ids(df: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``, the text that the library decodes from the ids; NULL ids decode to the empty text.

    A column named ``decoded`` is replaced.
    """
    kept = [c for c in df.columns if c != "decoded"]
    at = kept.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [processor.decode(ids.as_py() or []) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    rows = df.select(*[F.col(f"`{c}`") for c in kept])
    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, number of tokens, SHA-256 of the ids joined by commas and of the decoded text, and bytes under the spans."""
    first, last = F.get("token_starts", F.lit(0)), F.get("token_ends", F.size("token_ends") - 1)
    return encode_texts(docs.select("doc_id", "text"), model, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(last - first, F.lit(0)).alias("spanned_bytes"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return token_digests(read_table(spark, root, "documents"), read_model())
