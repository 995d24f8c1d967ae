"""Shards of near equal size whose documents are alike in their metadata, by k-d tree partitioning.

The tree starts with all documents.  Each node is cut in two along its widest
metadata dimension, at the weighted median, until a leaf holds the wanted
number of bytes.  Medians are found on histograms that Spark sums over all
documents: first over the dimension, then, among the documents that share the
median's value, over a hash of their text.  Equal texts count as one point, so
they stay together, unless they fill a good part of a shard themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.sources.storage import cut_lineage

#: Places along each dimension, and among documents of one place.
PLACES, DRAWS = 64, 4096
#: Equal texts above this part of a shard may be parted.
LARGEST_POINT = 1 / 64
BUCKET_ROWS = 100_000


def _value(docs: DataFrame, name: str) -> Column:
    """A dimension as a number: strings by their first six bytes, so that their order stays."""
    column = F.col(name)
    if isinstance(docs.schema[name].dataType, (T.NumericType, T.BooleanType)):
        return column.cast("double")
    if isinstance(docs.schema[name].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    start = F.rpad(F.hex(F.substring(column.cast("string").cast("binary"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def _places(rows: DataFrame, dimensions: int) -> Column:
    """Place of a row along every dimension: how many of PLACES quantiles lie below its value; null comes first.

    Widths of different dimensions are comparable, as they count documents.
    """
    steps = [i / PLACES for i in range(1, PLACES)]
    bounds = rows.agg(*(F.percentile_approx(F.col("values")[d], steps) for d in range(dimensions))).first()

    def place(d: int) -> Column:
        below = F.filter(F.array(*map(F.lit, bounds[d] or [])).cast("array<double>"), lambda bound: bound < F.col("values")[d])
        return F.coalesce(F.size(below) + 1, F.lit(0)) if bounds[d] else F.lit(0)

    return F.array(*map(place, range(dimensions)))


def _cut_nodes(points: DataFrame) -> DataFrame:
    """One more level of the tree.

    A node is named by its first shard and holds ``shards`` of them; half go
    to each side, and bytes in proportion.
    """
    open_nodes = points.where("shards > 1")
    along = Window.partitionBy("node", "dimension")
    up_to = along.orderBy("place")
    wanted = F.sum("bytes").over(along) * F.floor(F.col("shards") / 2) / F.col("shards")
    histogram = open_nodes.select("node", "shards", "bytes", F.posexplode("places").alias("dimension", "place")).groupBy(
        "node", "shards", "dimension", "place").agg(F.sum("bytes").alias("bytes"))
    cuts = histogram.select("node", "dimension", "place", "bytes", wanted.alias("wanted"), F.sum("bytes").over(up_to).alias("reached"),
                            (F.max("place").over(along) - F.min("place").over(along)).alias("width"))
    cuts = cut_lineage(cuts.where("reached >= wanted").groupBy("node").agg(F.min(F.struct(
        (-F.col("width")).alias("narrowness"), "dimension", "place",
        (F.col("wanted") - F.col("reached") + F.col("bytes")).alias("rest"))).alias("cut")).select("node", "cut.*"))

    # Both tables have at most one row per shard.
    met = open_nodes.join(F.broadcast(cuts), "node").where(F.get("places", "dimension") == F.col("place"))
    draws = met.groupBy("node", "rest", "draw").agg(F.sum("bytes").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("node").orderBy("draw")) - F.col("bytes") / 2
    draws = draws.withColumn("left", before <= F.col("rest")).groupBy("node").agg(
        F.coalesce(F.max(F.when(F.col("left"), F.col("draw"))), F.lit(-1)).alias("last"))
    cuts = F.broadcast(cut_lineage(cuts.join(draws, "node").drop("rest", "narrowness")))

    at = F.get("places", "dimension")
    right = F.coalesce((at > F.col("place")) | ((at == F.col("place")) & (F.col("draw") > F.col("last"))), F.lit(False))
    half = F.floor(F.col("shards") / 2).cast("int")
    return cut_lineage(points.join(cuts, "node", "left").select(
        "text_key", "part", "bytes", "places", "draw", F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
        F.when(F.col("shards") == 1, 1).when(right, F.col("shards") - half).otherwise(half).alias("shards")))


def number_rows(rows: DataFrame, group: str, order: list[str], total: int) -> DataFrame:
    """``slot``: gapless numbers from 0 in each group, without gathering a group in one task.

    Rows are numbered in buckets by hash, which follow each other.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(total // BUCKET_ROWS + 1)))
    counts = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("bucket")) - F.col("n")
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    return rows.withColumn("place", place).join(counts.select(group, "bucket", before.alias("before")), [group, "bucket"]).withColumn(
        "slot", F.col("before") + F.col("place")).drop("bucket", "place", "before")


def shard_by_metadata(docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "size"),
                      target_bytes: int = 1 << 30, shards: int | None = None) -> DataFrame:
    """Deal documents into shards of about ``target_bytes``, or into ``shards`` of equal size.

    ``dimensions`` name columns of ``docs``; ``size`` is the text's size.  A
    document counts its text in UTF-8 and one byte more, so null and empty
    texts have size 1.  Returns doc_id, size, text_crc32, shard and slot
    (numbers from 0 without gaps in each shard), one row per input row.
    Equal texts share a shard, placed by the metadata of the smallest doc_id,
    unless they fill more than a 64th of one.  Null metadata comes before all
    other values.  Repeated rows count each; an empty table gives an empty
    result, and with few documents some shards may stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    sized = docs.withColumn("size", (F.octet_length(text) + 1).cast("long"))
    rows = cut_lineage(sized.select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
                                    F.array(*(_value(sized, name) for name in dimensions)).alias("values")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, -(-total // target_bytes))

    largest = max(1.0, total / shards * LARGEST_POINT)
    # At most shards / LARGEST_POINT texts can be as large as that.
    large = rows.groupBy("text_key").agg(F.ceil(F.sum("size") / largest).alias("parts")).where("parts > 1")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0))
    rows = cut_lineage(rows.join(F.broadcast(large), "text_key", "left").select(
        "doc_id", "size", "text_crc32", "text_key", part.alias("part"), _places(rows, len(dimensions)).alias("places")))
    points = cut_lineage(rows.groupBy("text_key", "part").agg(
        F.sum("size").alias("bytes"), F.min(F.struct("doc_id", "places"))["places"].alias("places")).select(
        "*", F.pmod(F.xxhash64("text_key", "part"), F.lit(DRAWS)).alias("draw"), F.lit(0).alias("node"), F.lit(shards).alias("shards")))
    for _ in range((shards - 1).bit_length()):
        points = _cut_nodes(points)
    dealt = rows.join(points.select("text_key", "part", F.col("node").alias("shard")), ["text_key", "part"])
    return number_rows(dealt, "shard", ["doc_id", "text_key"], count).select("doc_id", "size", "text_crc32", "shard", "slot")
