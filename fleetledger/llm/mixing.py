"""Mix sources to target weights, filling each source's word budget by subset sum.

Every source gets a share of the words by its weight, at most
``max_repeats`` times its own size.  Whole repetitions of a source are
taken first.  For the rest of its budget, documents are counted by exact
length, lengths are thinned in proportion, and a bounded-knapsack dynamic
programme over the remaining lengths closes the gap.  The chosen number of
documents of each length is then picked by seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 1024


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Distinct ``source`` values in code-point order, null last, with weights repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.select("source").distinct().select("source", weights[place % len(cycle)].alias("weight"))


def source_targets(totals: DataFrame, max_repeats: int, share: float = 1.0) -> DataFrame:
    """``target`` words of each source from (source, source_size, weight).

    The sources share ``share`` of all words by weight.  None gets more than
    ``max_repeats`` times its size; what it can't use goes to the others by
    weight.  Sources fill up in the order of limit by weight, so running sums
    in that order find the level at which the rest share evenly.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = totals.select("*", ((F.sum("source_size").over(everything) * share - full)
                                 / (F.sum("weight").over(everything) - gone)).alias("level"))
    open_level = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing))
    return levels.select("source", "source_size", "weight",
                         F.coalesce(F.least(limit, level * F.col("weight")), limit).alias("target"))


def bounded_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length reach the largest sum of at most ``budget``.

    Reachable sums are the bits of one integer.  Each sum remembers the item
    that first reached it, which is enough to trace one solution back.
    """
    taken = np.zeros(len(lengths), np.int64)
    mask, reached, items = (1 << budget + 1) - 1, 1, []
    first = np.zeros(budget + 1, np.int64)
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        left, part = min(count, budget // length), 1
        while left > 0 and not reached >> budget:
            part = min(part, left)
            new = (reached << length * part) & mask & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
                first[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(items)
                items.append((i, part))
                reached |= new
            left -= part
            part *= 2
    total = reached.bit_length() - 1
    while total:
        i, part = items[first[total]]
        taken[i] += part
        total -= int(lengths[i]) * part
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length, so that their words come close to ``budget``.

    A budget above half of all words is met by leaving out the rest, so that
    many documents always remain to choose from.  Going from long to short, each length gives its proportional part of the
    budget; what is left then is less than the longest document and goes to
    the knapsack over the documents not taken yet.
    """
    total = int((lengths * counts).sum())
    if 2 * budget > total:
        return counts - fill_budget(lengths, counts, total - budget)
    order = np.argsort(-lengths)
    goals = np.cumsum(lengths[order].astype(float) * counts[order]) * (budget / max(1, total))
    taken, words = np.zeros(len(lengths), np.int64), 0
    for i, goal in zip(order.tolist(), goals.tolist()):
        taken[i] = min(counts[i], max(0, int((min(goal, budget) - words) // lengths[i])))
        words += int(taken[i] * lengths[i])
    return taken + bounded_knapsack(lengths, counts - taken, budget - words)


def _quotas(histogram: pd.DataFrame) -> pd.DataFrame:
    """The lengths of one source: its distinct lengths only, not its documents."""
    lengths, counts = histogram["size"].to_numpy(), histogram["n"].to_numpy()
    target, size = float(histogram["target"].iloc[0]), int(histogram["source_size"].iloc[0])
    repeats = int(target // size)
    quota = fill_budget(lengths, counts, min(size, round(target - repeats * size)))
    return histogram[["source", "size"]].assign(repeats=repeats, quota=quota)


def mix_to_weights(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3,
                   seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has a positive weight for every source; by default they cycle
    through 1, 2, 3.  Returns doc_id, source, size, source_size, target and
    copies, one row per input row.  Documents without words have size 0 and
    are never taken; a null source is a source of its own; an empty table
    gives an empty result.  Rows alike in doc_id, source and size count each
    in the sizes and are taken alike.  Equal input gives
    equal output, however it is partitioned.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", word_count().alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw")).withColumn("salt", F.pmod("draw", F.lit(SALTS)).cast("int")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (cyclic_weights(totals) if weights is None else weights).withColumnRenamed("source", "of")
    totals = totals.join(weights, totals["source"].eqNullSafe(weights["of"])).drop("of")
    targets = cut_lineage(source_targets(totals, max_repeats))

    strata = sized.where("size > 0").groupBy("source", "size", "salt").agg(F.count("*").alias("n"))
    strata = cut_lineage(strata)
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    lengths = strata.groupBy("source", "size").agg(F.sum("n").alias("n"))
    lengths = lengths.join(named, lengths["source"].eqNullSafe(named["of"])).drop("of")
    quotas = lengths.groupBy("source").applyInPandas(_quotas, "source string, size long, repeats long, quota long")
    quotas = quotas.select(F.col("source").alias("of"), F.col("size").alias("length"), "repeats", "quota")

    # A length's quota goes to its salts in order, so that no task ranks all documents of a common length.
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("salt")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    strata = strata.withColumn("earlier", earlier)
    parts = strata.join(quotas, strata["source"].eqNullSafe(quotas["of"]) & (strata["size"] == quotas["length"])).select(
        "of", "length", F.col("salt").alias("part"), "repeats", (F.col("quota") - F.col("earlier")).alias("quota"))
    place = F.rank().over(Window.partitionBy("source", "size", "salt").orderBy("draw", "doc_id"))
    ranked = sized.withColumn("place", place)
    copies = ranked.join(parts, ranked["source"].eqNullSafe(parts["of"]) & (ranked["size"] == parts["length"])
                         & (ranked["salt"] == parts["part"]), "left").select(
        "doc_id", "source", "size",
        F.coalesce(F.col("repeats") + (F.col("place") <= F.col("quota")).cast("long"), F.lit(0)).alias("copies"))
    return copies.join(named, copies["source"].eqNullSafe(named["of"]), "left").select(
        "doc_id", "source", "size", "source_size", "target", "copies")
