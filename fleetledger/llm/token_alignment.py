"""Align the tokens of two tokenizers on the same texts and count which of them go together.

Every text is encoded twice.  Token lists are flattened, each token keeps its
document (parent index), and sums of byte lengths within a document give the
place where it ends.  A hash join on (document, end) finds the places where
both tokenizers end a token; these cut the text into groups.  All pairs of a
first and a second token of one group are linked.  Each slice of texts counts
its pairs with Arrow, and Spark merges the partial counts.  Then each chunk of
documents gets the merged counts of its own pairs back, so that no task and no
broadcast ever holds the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.byte_bpe import SPLIT_PATTERN
from fleetledger.sources.storage import cut_lineage

#: Groups with more links than this count equal tokens first.
LARGE_GROUP = 64
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_entries(tokenizer: dict) -> list[bytes]:
    """Bytes of each id of a byte-level BPE file, without special tokens.

    Such a file writes visible Latin-1 characters as they are and gives the
    other bytes the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    vocabulary = sorted((i, token) for token, i in tokenizer["model"]["vocab"].items() if token not in special)
    if [i for i, _ in vocabulary] != list(range(len(vocabulary))):
        raise ValueError("ids must be 0, 1, 2, ... without gaps")
    return [bytes(map(byte.__getitem__, token)) for _, token in vocabulary]


def piece_bytes(piece: str) -> bytes:
    """A piece in UTF-8, with U+2581 as a blank and <0xHH> as that byte."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class TokenizerPair:
    """A byte-level BPE and a sentencepiece model; the second puts a blank before each text by itself."""

    def __init__(self, byte_level: list[bytes], pieces: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, special_tokens={},
                                       mergeable_ranks={token: i for i, token in enumerate(byte_level)})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.entries = [pa.array(byte_level, pa.binary()), pa.array(map(piece_bytes, names), pa.binary())]
        self.size_a, self.size_b = map(len, self.entries)
        a, b = range(self.size_a), range(self.size_b)
        # Ids in decimal, behind the sign that stands before them in a written alignment.
        self.written = pa.array([f",{i}" for i in a] + [f";{i}" for i in a] + [f",{i}" for i in b] + [f"|{i}" for i in b])

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Token ids of both; none for texts that either of them doesn't spell out byte by byte."""
        lists = [[self.first.encode_ordinary(" " + t) for t in texts], self.second.encode(texts, num_threads=1)]
        tokens = [pa.array(ids, pa.list_(pa.int32())) for ids in lists]
        spelled = [_joined(ids, entries) for ids, entries in zip(tokens, self.entries)]
        exact = [bool(t) and a == b == b" " + t.encode() for t, a, b in zip(texts, *spelled)]
        if all(exact):
            return tokens
        return [pa.array([x if keep else [] for x, keep in zip(ids, exact)], pa.list_(pa.int32())) for ids in lists]


def _joined(tokens: pa.ListArray, entries: pa.BinaryArray) -> list[bytes]:
    """The bytes that each token list spells."""
    values = entries.take(tokens.flatten())
    if not len(values):
        return [b""] * len(tokens)
    _, ends, data = values.buffers()
    at = np.frombuffer(ends, np.int32)[tokens.offsets.to_numpy()].tolist()
    data = data.to_pybytes()
    return [data[a:b] for a, b in zip(at, at[1:])]


@dataclass
class Alignment:
    """Tokens of a slice of documents and the groups they form.

    Group i has the tokens ``a_start[i]`` to ``a_start[i + 1]`` of the first
    tokenizer and likewise for the second; ``doc`` is its document.
    """

    a: np.ndarray
    b: np.ndarray
    a_start: np.ndarray
    b_start: np.ndarray
    doc: np.ndarray


def _ends(tokens: pa.ListArray, entries: pa.BinaryArray) -> pa.Table:
    """Each token's place and the key (document, byte where it ends)."""
    ids, doc = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
    ends = np.cumsum(pc.binary_length(entries).take(ids).to_numpy().astype(np.int64))
    before = np.concatenate([[0], ends])[tokens.offsets.to_numpy()[:-1]]
    return pa.table({"end": (doc.astype(np.int64) << 40) + ends - before[doc], "at": np.arange(len(ids))})


def align(tokens: list[pa.ListArray], entries: list[pa.BinaryArray]) -> Alignment:
    """Cut both token sequences wherever both end a token."""
    a, b = (_ends(*side) for side in zip(tokens, entries))
    met = a.join(b.rename_columns(["end", "at_b"]), "end", join_type="inner", use_threads=False)
    a_last, b_last = (np.sort(met[name].to_numpy()) for name in ("at", "at_b"))
    return Alignment(*(ids.flatten().to_numpy() for ids in tokens),
                     *(np.concatenate([[0], last + 1]).astype(np.int64) for last in (a_last, b_last)),
                     pc.list_parent_indices(tokens[0]).to_numpy()[a_last])


def _summed(table: pa.Table, keys: list[str]) -> pa.Table:
    return table.group_by(keys, use_threads=False).aggregate([("links", "sum")]).rename_columns([*keys, "links"])


def links(found: Alignment, size_b: int) -> pa.Table:
    """(doc, pair, links): how often two ids are linked in a document; pair = a * size_b + b."""
    n_a, n_b = np.diff(found.a_start), np.diff(found.b_start)
    small = n_a * n_b <= LARGE_GROUP
    group = np.repeat(np.flatnonzero(small), (n_a * n_b)[small])
    step = np.arange(len(group)) - np.repeat(np.cumsum((n_a * n_b)[small]) - (n_a * n_b)[small], (n_a * n_b)[small])
    a = found.a[found.a_start[group] + step // n_b[group]].astype(np.int64)
    rows = [pa.table({"doc": found.doc[group], "pair": a * size_b + found.b[found.b_start[group] + step % n_b[group]],
                      "links": np.ones(len(group), np.int64)})]
    if not small.all():
        sides = []
        for ids, start, n in ((found.a, found.a_start, n_a), (found.b, found.b_start, n_b)):
            inside = np.repeat(~small, n)
            sides.append(_summed(pa.table({"group": np.repeat(np.arange(len(n)), n)[inside], "id": ids[inside].astype(np.int64),
                                           "links": np.ones(inside.sum(), np.int64)}), ["group", "id"]))
        both = sides[0].join(sides[1].rename_columns(["group", "id_b", "links_b"]), "group", join_type="inner", use_threads=False)
        group, a, b, x, y = (both[name].to_numpy() for name in ("group", "id", "id_b", "links", "links_b"))
        rows.append(pa.table({"doc": found.doc[group], "pair": a * size_b + b, "links": x * y}))
    return _summed(pa.concat_tables(rows), ["doc", "pair"])


def written_groups(found: Alignment, pair: TokenizerPair, documents: int) -> list[str]:
    """The alignment of each document as text: ``a1,a2|b1;a3|b2,b3``."""
    n_a, n_b = np.diff(found.a_start), np.diff(found.b_start)
    signs = np.zeros(len(found.a) + len(found.b), np.int64)
    at_a = np.arange(len(found.a)) + np.repeat(found.b_start[:-1], n_a)
    at_b = np.arange(len(found.b)) + np.repeat(found.a_start[1:], n_b)
    signs[at_a] = found.a
    signs[at_b] = found.b + 2 * pair.size_a
    signs[at_a[found.a_start[:-1]]] += pair.size_a
    signs[at_b[found.b_start[:-1]]] += pair.size_b
    first = np.searchsorted(found.doc, np.arange(documents + 1))
    tokens = pa.ListArray.from_arrays(pa.array((found.a_start + found.b_start)[first].astype(np.int32)), pa.array(signs))
    return [text[1:].decode() for text in _joined(tokens, pair.written.cast(pa.binary()))]


@lru_cache(maxsize=2)
def _loaded(shared: _Files) -> TokenizerPair:
    """One pair per Python worker."""
    return TokenizerPair(*shared.broadcast.value)


class _Files:
    """Broadcast vocabularies, told apart by their content."""

    def __init__(self, spark, byte_level: list[bytes], pieces: bytes):
        self.broadcast = spark.sparkContext.broadcast((byte_level, pieces))
        self.id = hashlib.sha256(b"\0".join([*byte_level, pieces])).digest()

    def __hash__(self):
        return hash(self.id)

    def __eq__(self, other):
        return self.id == other.id


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def _slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[tuple[pa.Array, list[str], int]]:
    """(ids, texts, size) of consecutive documents of about ``slice_bytes``."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        row = 0
        while row < len(sizes):
            done = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, done + slice_bytes, "right")))
            yield batch["doc_id"][row:end], [t or "" for t in batch["text"][row:end].to_pylist()], sizes[end - 1] - done
            row = end


def _align_chunks(shared: _Files, slice_bytes: int, chunk_bytes: int):
    """One row per chunk: its documents with their counts, and its links as one packed table."""
    def chunk(number: int, docs: list[pa.Table], found: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(docs).combine_chunks().to_struct_array().combine_chunks()
        order = pa.concat_tables(found).sort_by([("doc", "ascending"), ("pair", "ascending")])
        return pa.record_batch({"chunk": pa.array([(TaskContext.get().partitionId() << 32) + number]),
                                "docs": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                                "links": pa.array([_packed(order)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number, size, docs, found = _loaded(shared), 0, 0, [], []
        for ids, texts, length in _slices(batches, slice_bytes):
            tokens = pair.encode(texts)
            groups = align(tokens, pair.entries)
            linked = links(groups, pair.size_b)
            n_links = np.bincount(groups.doc, np.diff(groups.a_start) * np.diff(groups.b_start), len(texts))
            counts = [*(pc.list_value_length(t).cast(pa.int64()) for t in tokens),
                      pa.array(np.bincount(groups.doc, minlength=len(texts))), pa.array(n_links.astype(np.int64))]
            digests = [text and hashlib.sha256(text.encode()).hexdigest() for text in written_groups(groups, pair, len(texts))]
            before = sum(map(len, docs))
            docs.append(pa.table([ids, *counts, pa.array(digests)], names=["doc_id", *_COUNTS, "groups_sha256"]))
            found.append(linked.set_column(0, "doc", pa.array((linked["doc"].to_numpy() + before).astype(np.int32))))
            size += length
            if size >= chunk_bytes:
                yield chunk(number, docs, found)
                number, size, docs, found = number + 1, 0, [], []
        if docs:
            yield chunk(number, docs, found)

    return run


def _pair_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each chunk that hold a pair."""
    for batch in batches:
        for chunk, packed in zip(batch["chunk"], batch["links"]):
            counts = _unpacked(packed).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield pa.record_batch({"chunk": pa.repeat(chunk, len(counts)), "pair": counts["pair"].combine_chunks(),
                                   "held": counts["count_all"].combine_chunks()})


def _add_counts(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of a chunk with the corpus-wide counts of their links."""
    docs = pa.Table.from_struct_array(chunk["docs"].combine_chunks().flatten())
    found = _unpacked(chunk["links"][0]).join(counts.select(["pair", "held", "best"]), "pair", join_type="inner", use_threads=False)
    sums = pa.table({"doc": found["doc"], "n_best": pc.multiply(found["links"], found["best"].cast(pa.int64())),
                     "count_sum": pc.multiply(found["links"], found["held"])}).group_by("doc", use_threads=False).aggregate(
        [("n_best", "sum"), ("count_sum", "sum")])
    for name in ("n_best", "count_sum"):
        values = np.zeros(len(docs), np.int64)
        values[sums["doc"].to_numpy()] = sums[f"{name}_sum"].to_numpy()
        docs = docs.append_column(name, pa.array(values))
    return docs


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, slice_bytes: int = 1 << 21,
                     chunk_bytes: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs) of two tokenizers, given as the paths of their files.

    ``byte_level`` is a byte-level BPE in JSON, ``pieces`` a sentencepiece
    model.  Documents: doc_id, the number of tokens of both (n_a, n_b), of
    groups and of links, the links whose pair is the most frequent of its
    first id (n_best, ties included), the sum of the links' counts (count_sum)
    and the digest of the written alignment (groups_sha256), one row per input
    row.  Pairs: a, b, held (documents that hold them linked) and best.

    About ``slice_bytes`` of text are aligned at once; the documents of about
    ``chunk_bytes`` share one chunk.  Neither changes the result.
    A text that is null, empty or not spelled out byte by byte by both has no
    tokens, zeros and an empty digest.  Texts of special tokens are plain
    text.  Repeated rows count each; an empty table gives empty results.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        entries, model = byte_level_entries(json.load(first)), second.read()
    shared = _Files(docs.sparkSession, entries, model)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    key = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name}: bigint" for name in _COUNTS)
    chunks = cut_lineage(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _align_chunks(shared, slice_bytes, chunk_bytes), f"chunk long, docs array<struct<doc_id: {key}, {counts}, groups_sha256: string>>, links binary"))

    partial = chunks.select("chunk", "links").mapInArrow(_pair_documents, "chunk long, pair long, held long")
    merged = partial.groupBy("pair").agg(F.sum("held").alias("held"))
    first_id = F.floor(F.col("pair") / size_b)
    merged = cut_lineage(merged.withColumn("a", first_id))
    most = merged.groupBy("a").agg(F.max("held").alias("most"))
    pairs = merged.join(most, "a").select("pair", "a", F.pmod("pair", F.lit(size_b)).alias("b"), "held",
                                          (F.col("held") == F.col("most")).alias("best"))
    returned = partial.select("chunk", "pair").join(pairs.select("pair", "held", "best"), "pair")
    aligned = chunks.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInArrow(
        _add_counts, f"doc_id {key}, {counts.replace(':', '')}, groups_sha256 string, n_best long, count_sum long")
    return aligned, pairs.drop("pair")
