"""Remove boilerplate lines that spread over many sites or over many documents of one.

A line's spread is the number of distinct sources it occurs in.  The longer a
line, the fewer sources show that it was copied.  One HyperLogLog sketch per
line hash, merged by aggregation, measures the spread of all lines at once;
only lines whose estimate lies near the threshold are counted exactly.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.storage import cut_lineage

#: Sketch size (log2 of its registers) and the relative distance from the threshold that counts as near:
#: about five standard errors.
SKETCH_BITS = 8
NEAR = 0.35
#: A line of more words than this is a passage, which nobody writes twice: two sites are enough.
PASSAGE_WORDS = 50


def document_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """One row per line that isn't blank: row_key, doc_id, site, place (from 1), line hash, needed sites.

    ``needed`` falls evenly from ``min_sites`` for a single word to 2 for a passage.
    ``row_key`` tells apart rows that share a doc_id but not the text.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                       F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("site"),
                       F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim(F.col("line"))
    words = F.least(F.size(F.split(line, r"\s+")), F.lit(PASSAGE_WORDS + 1))
    needed = F.lit(min_sites) - F.floor(words * max(0, min_sites - 2) / (PASSAGE_WORDS + 1)).cast("int")
    return rows.where(F.length(line) > 0).select(
        "row_key", "doc_id", "site", (F.col("place") + 1).alias("place"), F.xxhash64(line).alias("line"),
        needed.alias("needed"))


def widespread_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of lines on as many sites as needed or in ``min_documents`` texts, with the smallest doc_id of each."""
    spread = cut_lineage(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("estimate"),
        F.min("doc_id").alias("first_id"), F.max("needed").alias("needed"), F.count("*").alias("times")).where(
        (F.col("estimate") >= F.col("needed") * (1 - NEAR)) | (F.col("times") >= min_documents)))
    is_sure = F.col("estimate") > F.col("needed") * (1 + NEAR)
    sure, rest = spread.where(is_sure).select("line", "first_id"), spread.where(~is_sure)
    near = rest.where(F.col("estimate") >= F.col("needed") * (1 - NEAR))
    on_sites = (lines.join(near.select("line"), "line", "left_semi").select("line", "needed", "site").distinct()
                .groupBy("line", "needed").count().where("count >= needed").select("line"))
    often = rest.where(F.col("times") >= min_documents)
    in_texts = (lines.join(often.select("line"), "line", "left_semi").select("line", "row_key").distinct()
                .groupBy("line").count().where(F.col("count") >= min_documents).select("line"))
    counted = on_sites.unionByName(in_texts).distinct()
    return cut_lineage(sure.unionByName(rest.select("line", "first_id").join(counted, "line")))


def remove_boilerplate_lines(docs: DataFrame, min_sites: int = 5, min_documents: int = 100) -> DataFrame:
    """``docs`` with widespread lines taken out of ``text``; all rows and other columns stay.

    A line is compared without blanks at its ends.  The document with the
    smallest doc_id keeps it, so that its content survives once.  Short lines
    are widespread from ``min_sites`` sites on, passages of over 50 words from
    two, and any line from ``min_documents`` different texts on.  Blank lines
    stay.  A null source is a site of its own; a null text stays null; a text
    whose every line goes is empty.
    """
    lines = cut_lineage(document_lines(docs, min_sites))
    spread = widespread_lines(lines, min_documents)
    gone = (lines.join(spread, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
            .groupBy("row_key").agg(F.sort_array(F.collect_set("place")).alias("places")))
    names = [f"_{name}_{len(docs.columns)}" for name in ("row_key", "places")]
    rows = docs.withColumn(names[0], F.xxhash64("doc_id", "text")).join(gone.toDF(*names), names[0], "left")

    # The kept lines are the stretches between removed places.
    cut = F.split("text", "\n")
    stops = F.concat(F.array(F.lit(0)), F.col(names[1]), F.array(F.size(cut) + 1))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size(stops) - 1), lambda i: F.slice(
        cut, F.get(stops, i - 1) + 1, F.get(stops, i) - F.get(stops, i - 1) - 1)))
    text = F.when(F.col(names[1]).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.withColumn("text", text).select(*docs.columns)
