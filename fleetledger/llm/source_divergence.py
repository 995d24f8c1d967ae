"""How far the vocabularies of a language's sources lie apart, by three-dimensional cube partitioning.

A group is one source of one language.  Groups are dealt into blocks, and so
are the terms of a language.  One task owns each cell (group block, group
block, term block): it gets the two slices of term counts that meet there and
computes the divergences of all its group pairs over its terms.  Each slice is
copied to the cells that need it, and partial divergences are summed along the
term axis.  No task holds more than two slices, however large the corpus is.

All arithmetic is exact, in whole numbers.  A group gives a kept term the share
p = 1 + floor(10^9 * (count + 2) / (N + 2 * V)), where V is the number of kept
terms and N the sum of the group's counts over them.  The divergence of two
shares is floor((p - q)^2 / (p + q)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.shingles import LOWER_ASCII
from fleetledger.llm.textbytes import byte_slices, owners, word_bounds
from fleetledger.sources.storage import cut_lineage

#: Bytes between terms: all of ASCII but its letters.
NO_LETTER = np.zeros(256, bool)
NO_LETTER[:128] = True
NO_LETTER[65:91] = NO_LETTER[97:123] = False
SLICE_BYTES = 1 << 24
#: Groups and terms on the edges of a cell.
GROUP_BLOCK, TERM_BLOCK = 64, 2048


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Position of each value among the distinct values, and those."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (n) and documents (docs) of each term in each group, for every slice of texts."""
    for batch in batches:
        lang, langs = _codes(batch["lang"])
        source, sources = _codes(batch["source"])
        for row, data, offsets in byte_slices(batch["text"], SLICE_BYTES):
            starts, ends = word_bounds(data, offsets, NO_LETTER)
            at = np.zeros(len(starts) + 1, np.int32)
            np.cumsum(ends - starts, out=at[1:])
            letters = LOWER_ASCII[data[~NO_LETTER[data]]]
            term, terms = _codes(pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)))
            size = max(1, len(terms))
            held, n = np.unique(owners(offsets, starts) * size + term, return_counts=True)
            doc = held // size + row
            key, of = np.unique((lang[doc] * len(sources) + source[doc]) * size + held % size, return_inverse=True)
            group = key // size
            yield pa.record_batch({
                "lang": langs.take(pa.array(group // max(1, len(sources)))),
                "source": sources.take(pa.array(group % max(1, len(sources)))),
                "term": terms.take(pa.array(key % size)),
                "n": pa.array(np.bincount(of, n, len(key)).astype(np.int64)),
                "docs": pa.array(np.bincount(of, minlength=len(key)).astype(np.int64))})


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, n, lang_n) of all terms that ``min_documents`` documents of their language hold.

    Rows are spread by language and term, which serves both sums.
    """
    parts = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    summed = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    return summed.select("lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"),
                         F.sum("docs").over(everywhere).alias("docs")).where(F.col("docs") >= min_documents).drop("docs")


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (counts + 2) / whole) by long division, so that nothing overflows."""
    rest, found = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _slice_shares(entries: pa.StructArray, terms: int, kept: int) -> tuple[pa.Array, np.ndarray]:
    """Sources of a slice and their shares of its terms; an entry without a slot (-1) has its group's total."""
    group, sources = _codes(entries.field("source"))
    slot, n = (entries.field(name).to_numpy(zero_copy_only=False) for name in ("slot", "n"))
    total, counts = np.zeros((len(sources), 1), np.int64), np.zeros((len(sources), terms), np.int64)
    total[group[slot < 0], 0] = n[slot < 0]
    counts[group[slot >= 0], slot[slot >= 0]] = n[slot >= 0]
    return sources, shares(counts, total + 2 * kept)


def _divergences(cell: pa.Table) -> pa.Table:
    """Partial divergences of all group pairs of one cell, each pair once."""
    cell = cell.combine_chunks()
    terms, kept, lang = (cell[name][0].as_py() for name in ("terms", "kept", "lang"))
    slices = [_slice_shares(row.values, terms, kept) for row in cell["entries"]]
    (left, p), (right, q) = slices[0], slices[-1]
    found = []
    for i, mine in enumerate(p):
        other = q[i + 1:] if len(slices) == 1 else q
        values = ((mine - other) ** 2 // (mine + other)).sum(1)
        found.append(pa.table({"source": pa.repeat(left[i], len(other)), "item": right[len(right) - len(other):],
                               "value": pa.array(values)}))
    table = pa.concat_tables(found)
    return table.add_column(0, "lang", pa.repeat(pa.scalar(lang, pa.string()), len(table)))


def _blocks(count: str, size: int):
    return F.greatest(F.lit(1), F.ceil(F.col(count) / size)).cast("int")


def source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value): divergence of each two sources of a language over its kept terms, both ways."""
    terms = counts.select("lang", "term").distinct()
    sizes = groups.groupBy("lang").agg(F.count("*").alias("groups"), F.first("kept").alias("kept")).select(
        "lang", "kept", _blocks("groups", GROUP_BLOCK).alias("group_blocks"), _blocks("kept", TERM_BLOCK).alias("term_blocks"))
    sizes = cut_lineage(sizes)
    placed = terms.join(sizes, "lang").select(
        "lang", "term", F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("term_block"))
    place = Window.partitionBy("lang", "term_block")
    placed = cut_lineage(placed.withColumn("slot", F.row_number().over(place.orderBy("term")) - 1))
    widths = placed.groupBy("lang", "term_block").agg(F.count("*").cast("int").alias("terms"))

    totals = groups.join(sizes.select("lang", "term_blocks"), "lang").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"),
        F.lit(-1).alias("slot"), F.col("total").alias("n"))
    entries = counts.join(placed, ["lang", "term"]).select("lang", "source", "term_block", "slot", "n").unionByName(totals)
    slices = entries.join(sizes, "lang").groupBy(
        "lang", F.pmod(F.xxhash64("source"), "group_blocks").cast("int").alias("block"), "term_block").agg(
        F.first("kept").alias("kept"), F.first("group_blocks").alias("group_blocks"),
        F.collect_list(F.struct("source", "slot", "n")).alias("entries"))
    slices = slices.join(widths, ["lang", "term_block"], "left").fillna(0, ["terms"])
    copies = slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1))).select(
        "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "term_block",
        "terms", "kept", "entries")
    partial = copies.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _divergences, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(
        F.sum("value").alias("value"))
    return pairs.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).alias("way"), "value").select("lang", "way.*", "value")


def typical_terms(groups: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each group whose share exceeds the language's by the largest divergence."""
    def share(count: str, total: str) -> str:
        return f"1 + (cast(1000000000 as decimal(10,0)) * ({count} + 2)) div ({total} + 2 * kept)"

    known = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.expr(share("n", "total")).alias("p"),
        F.expr(share("lang_n", "lang_total")).alias("q")).where("p > q")
    return ranked(known.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))).where(
        F.col("rank") <= most)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_documents: int = 10, most: int = 10) -> DataFrame:
    """Compare the sources of each language by their terms.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has
    every other source of the language, the most distant first; part ``term``
    has the ``most`` terms that set the source apart from its language.  Terms
    are runs of letters and non-ASCII characters with A-Z in lower case; those
    in fewer than ``min_documents`` documents of the language are left out.
    Null texts, languages and sources count as ''.  A group without terms is
    compared too; a language without kept terms has distances of 0.  Repeated
    rows count each; an empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = cut_lineage(term_counts(docs, min_documents))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = counts.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(kept, "lang", "left").fillna(0, ["total", "kept", "lang_total"]))
    pairs = ranked(source_pairs(groups, counts)).withColumn("part", F.lit("pair"))
    terms = typical_terms(groups, counts, most).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
