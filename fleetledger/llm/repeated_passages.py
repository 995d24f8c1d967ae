"""Remove passages that an earlier document already has, with suffix arrays.

Every window of WINDOW bytes is represented by the smallest hashed n-gram in
it.  Equal windows pick equal n-grams at equal places, so texts are cut into
short strings at these anchors, and only strings whose anchor occurs in
several documents go on.  Where all strings of an anchor are equal, the first
document keeps its string.  The others meet in a suffix array over the distinct
strings of a group of anchors, which puts equal windows side by side and tells
which of them an earlier document has.  Between the steps, only anchors, spans
and differing strings are stored, never a value for each window.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.suffix_groups import suffix_array
from fleetledger.llm.textbytes import RangeHash, byte_slices, owners
from fleetledger.sources.storage import cut_lineage_and_shuffles

WINDOW = 50
ANCHOR = 24
#: Bits of an anchor's key.  Anchors that share one by chance are told apart by their strings.
KEY_BITS = 40
#: Bytes of distinct strings that share one suffix array.
GROUP_BYTES = 1 << 19
_SPANS = "array<struct<first: int, count: int>>"


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: document, first window, number of windows, key, hash of the string."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(data) - ANCHOR + 1)
    hashed = RangeHash(data)
    grams = hashed(at, at + ANCHOR)
    # Hash and place in one number: the least of them in each window, by doubling spans.
    bits = np.uint64(int(len(data)).bit_length())
    least = (grams >> bits << bits) | at.astype(np.uint64)
    span, size = WINDOW - ANCHOR + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[:size - span], least[span - size:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    windows = np.arange(len(anchor))
    document = owners(offsets, windows)
    windows = windows[windows + WINDOW <= offsets[document + 1]]
    document, anchor = document[windows], anchor[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    count, start = np.diff(first, append=len(windows)), windows[first]
    keys = (grams[anchor[first]] >> np.uint64(64 - KEY_BITS)).view(np.int64)
    return document[first], start, count, keys, hashed(start, start + count + WINDOW - 1).view(np.int64)


def _lists(sizes: list[np.ndarray], values: pa.Array) -> pa.Array:
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes]))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _columns(parts: list[tuple[np.ndarray, ...]], names: list[str], types: list[pa.DataType]) -> pa.Array:
    """A struct array from the columns of all parts."""
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.StructArray.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], names=names)


def _anchors(texts: pa.Array) -> pa.Array:
    """Distinct anchored strings of each text as their hash (mark) and their anchor's key."""
    sizes, parts = [], []
    for _, data, offsets in byte_slices(texts):
        document, _, _, keys, marks = _runs(data, offsets)
        order = np.lexsort((marks, document))
        document, keys, marks = document[order], keys[order], marks[order]
        new = np.ones(len(order), bool)
        new[1:] = (marks[1:] != marks[:-1]) | (document[1:] != document[:-1])
        sizes.append(np.bincount(document[new], minlength=len(offsets) - 1))
        parts.append((marks[new], keys[new]))
    return _lists(sizes, _columns(parts, ["mark", "key"], [pa.int64(), pa.int64()]))


def _joined(document: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite runs of windows that follow each other in one document."""
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1] + count[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    return document[at], first[at], np.add.reduceat(count, at) if len(at) else count


def _strings(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of all ranges, one after another."""
    return data[np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)]


def _pieces(texts: pa.Array, repeated: pa.Array, unclear: pa.Array) -> pa.Array:
    """Windows below ``repeated`` anchors as spans, and the strings at ``unclear`` ones."""
    def chosen(wanted: pa.Array, row: int, document: np.ndarray, keys: np.ndarray, documents: int) -> np.ndarray:
        lists = wanted.slice(row, documents)
        owner = np.repeat(np.arange(documents), lists.value_lengths().to_numpy(zero_copy_only=False))
        return np.flatnonzero(np.isin(document << KEY_BITS | keys, owner << KEY_BITS | lists.flatten().to_numpy()))

    span_sizes, spans, string_sizes, strings, lengths, found = [], [], [], [], [], []
    for row, data, offsets in byte_slices(texts):
        documents = len(offsets) - 1
        document, first, count, keys, marks = _runs(data, offsets)
        gone = chosen(repeated, row, document, keys, documents)
        of, start, length = _joined(document[gone], first[gone], count[gone])
        span_sizes.append(np.bincount(of, minlength=documents))
        spans.append((start - offsets[of], length))
        rest = chosen(unclear, row, document, keys, documents)
        of, start, length = document[rest], first[rest], count[rest] + WINDOW - 1
        string_sizes.append(np.bincount(of, minlength=documents))
        strings.append((marks[rest], keys[rest], start - offsets[of]))
        lengths.append(length)
        found.append(_strings(data, start, length))
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *lengths])).astype(np.int32)
    text = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate([np.zeros(0, np.uint8), *found]))])
    known = _columns(strings, ["mark", "key", "first"], [pa.int64(), pa.int64(), pa.int32()])
    return pa.StructArray.from_arrays(
        [_lists(span_sizes, _columns(spans, ["first", "count"], [pa.int32(), pa.int32()])),
         _lists(string_sizes, pa.StructArray.from_arrays([*known.flatten(), text], names=["mark", "key", "first", "string"]))],
        names=["spans", "strings"])


def earlier_windows(strings: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a string with a smaller owner has too: string, first window, number of windows."""
    size = np.array([len(s) for s in strings], np.int64)
    starts = np.cumsum(size + 1) - size - 1
    # Letters are bytes plus one; a zero ends each string.
    letters = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int16) + 1
    letters[starts + size] = 0
    order = suffix_array(letters, WINDOW)
    string = owners(np.append(starts, len(letters)), order)
    whole = order + WINDOW <= starts[string] + size[string]
    order, string = order[whole], string[whole]
    windows = np.lib.stride_tricks.sliding_window_view(letters, WINDOW)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        part = order[at - 1:at + (1 << 16)]
        new[at:at + (1 << 16)] = (windows[part[1:]] != windows[part[:-1]]).any(1)
    least = np.minimum.reduceat(owner[string], np.flatnonzero(new))[np.cumsum(new) - 1]
    at = np.sort(order[least < owner[string]])
    string = owners(np.append(starts, len(letters)), at)
    return _joined(string, at - starts[string], np.ones(len(at), np.int64))


def _group_spans(rows: pd.DataFrame) -> pd.DataFrame:
    string, first, count = earlier_windows(rows["string"].tolist(), rows["owner"].to_numpy())
    ends = np.searchsorted(string, np.arange(len(rows) + 1))
    spans = [[{"first": int(f), "count": int(c)} for f, c in zip(first[a:b], count[a:b])] for a, b in zip(ends, ends[1:])]
    return rows[["mark", "key", "owner"]].assign(spans=spans)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for text, found in zip(texts, spans):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        edge = np.zeros(len(data) + 1, np.int64)
        if found.is_valid:
            first, count = (x.to_numpy().astype(np.int64) for x in found.values.flatten())
            np.add.at(edge, first, 1)
            np.add.at(edge, first + count + WINDOW - 1, -1)
        gone = np.cumsum(edge[:-1]) > 0
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        runs.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      names=["kept", "n_removed", "n_spans"])


def _repeated_anchors(rows: DataFrame) -> DataFrame:
    """Per place and part: keys whose string an earlier document has, and keys with different strings.

    What holds for a key depends on the place alone.
    """
    anchors = F.arrow_udf(_anchors, "array<struct<mark: long, key: long>>")
    found = rows.select("place", "part", F.explode(anchors("text")).alias("a")).select("place", "part", "a.mark", "a.key")
    beside = Window.partitionBy("key")
    known = found.select("place", "part", "key", F.min("place").over(beside).alias("owner"), F.max("place").over(beside).alias("last"),
                         (F.min("mark").over(beside) == F.max("mark").over(beside)).alias("alike"))
    return known.where("owner < last and (not alike or owner < place)").groupBy("place", "part").agg(
        F.collect_list(F.when(F.col("alike"), F.col("key"))).alias("repeated"),
        F.collect_list(F.when(~F.col("alike"), F.col("key"))).alias("unclear"))


def _spans_of_strings(strings: DataFrame) -> DataFrame:
    """Spans of windows (place, text_key, spans) that an earlier document has, for strings whose anchor has several."""
    size = strings.agg(F.sum(F.length("string"))).first()[0] or 0
    distinct = strings.groupBy("mark", "key", "string").agg(F.min("place").alias("owner"))
    owned = distinct.groupBy(F.pmod("key", F.lit(1 + size // GROUP_BYTES))).applyInPandas(
        _group_spans, f"mark long, key long, owner long, spans {_SPANS}")
    places = strings.select("place", "text_key", "mark", "key", F.col("first").alias("start"),
                            (F.length("string") - (WINDOW - 1)).alias("windows"))
    whole = F.array(F.struct(F.col("start").alias("first"), F.col("windows").alias("count")))
    inner = F.transform("spans", lambda s: F.struct((s["first"] + F.col("start")).alias("first"), s["count"].alias("count")))
    return places.join(owned, ["mark", "key"]).select(
        "place", "text_key", F.when(F.col("owner") < F.col("place"), whole).otherwise(inner).alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a WINDOW-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans
    (maximal removed runs), one row per input row.  Strings are judged on the
    input and never cross documents.  A null text is empty; shorter texts than
    WINDOW stay.  Rows that share a doc_id don't affect each other; a row
    without doc_id comes after all others.
    """
    text_key = F.xxhash64("text")
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(sys.maxsize)).alias("place"), text_key.alias("text_key"),
                       F.when(F.col("doc_id").isNull(), text_key).otherwise(0).alias("part"))
    wanted = cut_lineage_and_shuffles(_repeated_anchors(rows))
    pieces = F.arrow_udf(_pieces, f"spans {_SPANS}, strings array<struct<mark: long, key: long, first: int, string: binary>>")
    found = cut_lineage_and_shuffles(rows.join(wanted, ["place", "part"]).select(
        "place", "text_key", pieces("text", "repeated", "unclear").alias("found")).select("place", "text_key", "found.*"))
    strings = found.select("place", "text_key", F.explode("strings").alias("s")).select("place", "text_key", "s.*")
    spans = cut_lineage_and_shuffles(_spans_of_strings(strings).unionByName(found.select("place", "text_key", "spans"))
                                     .where(F.size("spans") > 0).groupBy("place", "text_key")
                                     .agg(F.flatten(F.collect_list("spans")).alias("spans")))
    cut = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")
    return rows.join(spans, ["place", "text_key"], "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        cut("text", "spans").alias("cut")).select("doc_id", "n_bytes", "cut.*")
