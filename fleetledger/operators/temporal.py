"""Time-ordered building blocks that stay balanced when one key is huge.

An order's history can be a sizeable share of the whole audit log (a
long-running shuttle order, say).  A plain ``Window.partitionBy(order)``
would send all of it to one task, so these helpers split each key's
history into time buckets:

* band joins equi-join on ``(key, bucket)`` with neighbouring buckets,
  then test the exact band, so no key is joined with itself quadratically;
* ordered scans (next value, last value so far) run inside each
  ``(key, bucket)`` and then stitch buckets together through a small
  per-bucket summary, one row per key and bucket.

Top-1-per-key selections are plain aggregations of ``max``/``min`` over a
struct, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.dates import epoch_seconds


def top_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                highest: bool = True) -> DataFrame:
    """One row per key: the row with the highest (or lowest) ``order`` tuple.

    Remaining ties are broken by ``cols`` in the same direction, so the
    result never depends on partitioning.  Planned as a partial
    aggregation, it does not gather a key's rows in one place.
    """
    fields = order + [c for c in cols if c not in order]
    pick = F.max if highest else F.min
    best = pick(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def band_match(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
               seconds: int, how: str) -> DataFrame:
    """Join rows of the same ``key`` whose times are at most ``seconds`` apart.

    Both ends of the band are inclusive.  Times are bucketed into
    ``seconds``-wide slots; a right row is offered to its own slot and the
    two neighbours, so the equi-join on ``(key, slot)`` finds every pair in
    the band and the exact test runs as a residual condition.
    """
    slot = F.floor(epoch_seconds(F.col(left_ts)) / F.lit(seconds))
    lhs = left.withColumn("_slot", slot)
    rhs = (right.select(F.col(key).alias("_rkey"), F.col(right_ts).alias("_rts"))
           .withColumn("_rslot", F.floor(epoch_seconds(F.col("_rts")) / F.lit(seconds)))
           .withColumn("_slot", F.explode(F.array(F.col("_rslot") - 1, F.col("_rslot"), F.col("_rslot") + 1)))
           .drop("_rslot"))
    cond = [
        lhs[key] == rhs["_rkey"],
        lhs["_slot"] == rhs["_slot"],
        rhs["_rts"] >= F.timestamp_add("SECOND", F.lit(-seconds), lhs[left_ts]),
        rhs["_rts"] <= F.timestamp_add("SECOND", F.lit(seconds), lhs[left_ts]),
    ]
    out = lhs.join(rhs, cond, how)
    if how in ("left_semi", "left_anti"):
        return out.drop("_slot")
    return out.drop(lhs["_slot"]).drop(rhs["_slot"])


def ordered_scan(df: DataFrame, key: str, ts: str, carry: str | None, bucket_seconds: int,
                 next_col: str = "next_ts", carried_col: str = "carried") -> DataFrame:
    """Per ``key``, ordered by ``ts`` (unique within a key), add:

    * ``next_col``: the next row's ``ts``, NULL on the key's last row;
    * ``carried_col``: the last non-NULL ``carry`` at or before the row.

    Rows are scanned inside ``(key, bucket_seconds-wide time slot)``; a summary with
    one row per key and bucket supplies the first time of the next bucket
    and the value carried in from earlier buckets.
    """
    b = F.floor(epoch_seconds(F.col(ts)) / F.lit(bucket_seconds))
    rows = df.withColumn("_bucket", b)
    within = Window.partitionBy(key, "_bucket").orderBy(ts)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_next_in", F.lead(ts).over(within))
    aggs = [F.min(ts).alias("_first")]
    if carry is not None:
        rows = rows.withColumn("_carry_in", F.last(carry, ignorenulls=True).over(running))
        aggs.append(F.max_by(F.col(carry), F.when(F.col(carry).isNotNull(), F.col(ts))).alias("_last"))
    summary = rows.groupBy(key, "_bucket").agg(*aggs)
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_next_first", F.lead("_first").over(across))
    link_cols = [key, "_bucket", "_next_first"]
    if carry is not None:
        before = across.rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn("_from_before", F.last("_last", ignorenulls=True).over(before))
        link_cols.append("_from_before")
    out = rows.join(summary.select(*link_cols), [key, "_bucket"])
    out = out.withColumn(next_col, F.coalesce(F.col("_next_in"), F.col("_next_first")))
    drop = ["_bucket", "_next_in", "_next_first"]
    if carry is not None:
        out = out.withColumn(carried_col, F.coalesce(F.col("_carry_in"), F.col("_from_before")))
        drop += ["_carry_in", "_from_before"]
    return out.drop(*drop)


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer; NULL counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def carry_forward(df: DataFrame, key: str, ts: str, columns: list[str], bucket_seconds: int) -> DataFrame:
    """Replace each of ``columns`` by its last non-NULL value at or before the row, and drop rows that change none.

    ``ts`` is unique within a key.  Rows are scanned inside ``(key, time
    slot)``; a summary with one row per key and slot hands each slot the
    values that earlier ones end with.
    """
    rows = df.withColumn("_bucket", F.floor(epoch_seconds(F.col(ts)) / F.lit(bucket_seconds)))
    within = Window.partitionBy(key, "_bucket").orderBy(ts)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = rows.groupBy(key, "_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_bucket", F.struct(*[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in columns])
                             .alias("_before"))
    rows = rows.select("*", F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns]).alias("_inside"))
    state = F.struct(*[F.coalesce(F.col(f"_inside.{c}"), F.col(f"_before.{c}")).alias(c) for c in columns])
    filled = rows.join(summary, [key, "_bucket"]).withColumn("_state", state)
    previous = F.coalesce(F.lag("_state").over(within), F.col("_before"))
    changed = filled.withColumn("_previous", previous).where(~F.col("_state").eqNullSafe(F.col("_previous")))
    return changed.select(*[c for c in df.columns if c not in columns], *[F.col(f"_state.{c}").alias(c) for c in columns])
