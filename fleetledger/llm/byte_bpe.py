"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The model is serialised straight from the vocabulary, without training:
each byte string becomes a piece of printable characters (one per byte),
scored by its negative rank, under identity normalisation.  Sentencepiece
then merges the best-ranked neighbours first, exactly as byte-level BPE
does.  A text is cut into pre-tokens by the split pattern; decoding maps
ids back to byte strings.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII characters only, where it runs much faster.
ASCII_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t\n\r\f\vA-Za-z0-9]+"
                 r"|[ \t\n\r\f\v]+(?![^ \t\n\r\f\v])|[ \t\n\r\f\v]+")
#: Private characters stand for the 256 bytes; none is changed or split by sentencepiece.
FIRST_CHARACTER = 0x4E00
TO_CHARACTERS = {chr(b): chr(FIRST_CHARACTER + b) for b in range(256)}
_TABLE = str.maketrans(TO_CHARACTERS)
#: Pre-tokens in each half of a worker's memory, and characters of those that are remembered.
CACHED_PRE_TOKENS, CACHED_LENGTH = 100_000, 64
RETURNED_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a ``.tiktoken`` file, whose size the vocabulary bounds."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float or length-delimited bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _piece(text: str, score: float, kind: int) -> bytes:
    return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))


def as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TABLE)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks, followed by the unknown piece.

    Ranks must run from 0 without gaps.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must be 0, 1, 2, ... without gaps")
    normal, unknown, bpe = 1, 2, 2
    pieces = b"".join(_piece(as_characters(t), -float(rank), normal) for rank, t in enumerate(tokens))
    trainer = (_field(3, bpe) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
               + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43)))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return pieces + _piece("<unk>", 0.0, unknown) + _field(2, trainer) + _field(3, normalizer)


class _Known(dict):
    """Packed token ids by pre-token.  When it is full, what was not used since the last time goes."""

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part) or self.encode(part)
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_PRE_TOKENS:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary; safe to ship to executors."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._start()

    def _start(self):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.ranks))
        self.split = regex.compile(self.pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall if self.pattern == SPLIT_PATTERN else self.split
        self.known = _Known(self._encode_part)
        self.tokens = np.array(sorted(self.ranks, key=self.ranks.__getitem__), object)

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    def _encode_part(self, part: str) -> bytes:
        """Packed ids of a pre-token; one that is a vocabulary entry itself is one token."""
        token = part.encode()
        whole = self.ranks.get(token)
        ids = self.model.encode(as_characters(token)) if whole is None else [whole]
        return struct.pack(f"{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.split_ascii(text) if text.isascii() else self.split(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


_LOADED: dict[int, ByteBpe] = {}


def _coder(shared) -> ByteBpe:
    """One coder per Python worker and vocabulary, as building it takes a moment."""
    if shared.id not in _LOADED:
        _LOADED[shared.id] = ByteBpe(*shared.value)
    return _LOADED[shared.id]


class _Shared:
    """A broadcast vocabulary with an identity that survives shipping."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str):
        self.broadcast = spark.sparkContext.broadcast((ranks, pattern))
        self.id = hash((pattern, len(ranks), frozenset(ranks.items())))

    @property
    def value(self):
        return self.broadcast.value


def coders(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """(encode, decode): column functions from text to ids and from ids to bytes.

    A null text encodes to no ids and null ids decode to no bytes; every
    other text is encoded whole, without special tokens, and decodes to
    its own UTF-8 bytes.
    """
    shared = _Shared(spark, ranks, pattern)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, ids, ends = _coder(shared), bytearray(), [0]
        for text in texts:
            ids += coder.encode(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(shared)
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([coder.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary())

    return encode, decode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns ``keep`` of every row with the text's ``token_ids`` and the bytes ``decoded`` from them.

    Encodes and decodes in one pass and returns few rows at a time.  Null
    texts count as empty.
    """
    shared = _Shared(docs.sparkSession, ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for at in range(0, len(batch), RETURNED_ROWS):
                part = batch.slice(at, RETURNED_ROWS)
                ids = [np.frombuffer(coder.encode(text.as_py() or ""), np.int32) for text in part["_text"]]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], tokens, pa.array(map(coder.decode, ids), pa.binary())],
                                                 names=[*keep, "token_ids", "decoded"])

    schema = T.StructType([*(docs.schema[name] for name in keep), T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return docs.select(F.col("text").alias("_text"), *keep).mapInArrow(run, schema)


def id_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one blank."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)
