"""Quality rules: fixed limits, then robust outliers among documents of one language and source.

Each document's counts become a short vector of transformed statistics.
For every language and source, a minimum-covariance-determinant estimate
(concentration steps on the three quarters of rows nearest the centre)
gives a centre and covariance that junk cannot pull towards itself.
Documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.storage import cut_lineage
from fleetledger.llm.textbytes import SPACE, RangeHash, byte_slices, mix, owners, run_hash, sums, word_bounds

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _count(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    starts, ends = word_bounds(data, offsets)
    hashed = RangeHash(data)
    document = owners(offsets, starts)
    words = np.bincount(document, minlength=n)

    # Lines end at \n or with their document; those without a word don't count.
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:])
    line_starts = np.union1d(offsets[:-1], breaks[breaks < len(data)]) if len(data) else np.zeros(0, np.int64)
    line_ends = np.append(line_starts[1:], len(data))
    ended = line_ends > line_starts
    line_starts, line_ends = line_starts[ended], line_ends[ended]
    stripped = line_ends - (data[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = owners(offsets, line_starts[filled])
    lines = hashed(line_starts[filled], stripped[filled]) ^ mix(line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_owner, minlength=n)

    # A window belongs to one document if its first and last word do.
    windows = run_hash(hashed(starts, ends), WINDOW)
    own = document[:len(windows)] == document[WINDOW - 1:] if len(windows) else np.zeros(0, bool)
    windows = windows[own] ^ mix(document[:len(own)][own].astype(np.uint64))
    _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
    at = np.flatnonzero(own)[size[group] > 1] if len(windows) else np.zeros(0, np.int64)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    return {"n_words": words, "word_chars": sums(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
            "n_symbols": sums(SYMBOLS[data], offsets), "n_lines": n_lines,
            "n_dup_lines": n_lines - np.bincount(line_owner[first], minlength=n),
            "n_repeat_words": np.bincount(document[repeated], minlength=n)}


def _count_texts(texts: pa.Array) -> pa.Array:
    found = [_count(data, offsets) for _, data, offsets in byte_slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *(x[name] for x in found)]).astype(np.int64))
         for name in COUNTS], names=list(COUNTS))


def text_counts(text: str) -> Column:
    """Counts over each whole text as one struct; a null or empty text has none of anything."""
    return F.arrow_udf(_count_texts, ", ".join(f"{name} long" for name in COUNTS))(text)


def statistics_vector() -> list[Column]:
    """Transformed statistics: shares are damped so that a short text can't look extreme."""
    c = F.col
    return [F.log((c("n_words") + 5) / 5) / 4, F.log((c("word_chars") + 100) / (c("n_words") + 20)),
            c("n_symbols") / (c("word_chars") + 100), c("n_dup_lines") / (c("n_lines") + 20),
            c("n_repeat_words") / (c("n_words") + 60)]


SIZE = 5
#: Least standard deviation of each statistic: most clean texts have no symbols or repeats at all.
FLOORS = (0.4, 0.08, 0.012, 0.05, 0.05)
GROUP = ("lang", "origin", "pooled")


def _distance(x: str = "x") -> Column:
    """Squared Mahalanobis distance of array column ``x`` from the group's centre."""
    away = [F.col(x)[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum(F.col("inverse")[i * SIZE + j] * away[i] * away[j] for i in range(SIZE) for j in range(SIZE))


def _estimate(n: pd.Series, totals: pd.Series, products: pd.Series) -> pd.DataFrame:
    """Centre and inverse covariance of each group from its sums."""
    floor = np.diag(np.square(FLOORS))
    rows = []
    for count, total, product in zip(n, totals, products):
        centre = np.asarray(total, float) / count
        spread = np.asarray(product, float).reshape(SIZE, SIZE) / count - np.outer(centre, centre)
        rows.append((centre.tolist(), np.linalg.inv(spread + floor).ravel().tolist()))
    return pd.DataFrame(rows, columns=["centre", "inverse"])


def _beside(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach one row per group; null languages and sources are groups as well."""
    named = groups.select(*(F.col(k).alias(f"of_{k}") for k in GROUP), *(c for c in groups.columns if c not in GROUP))
    same = [rows[k].eqNullSafe(named[f"of_{k}"]) for k in GROUP]
    return rows.join(named, same[0] & same[1] & same[2]).drop(*(f"of_{k}" for k in GROUP))


def robust_estimates(rows: DataFrame, core: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant estimate for each group of (lang, origin, pooled, x).

    Starts from medians and quartiles, then repeats: measure distances, keep
    the nearest ``core`` share, estimate again.  Only sums and quantile
    sketches of a group meet in one task.  ``scale`` brings the median
    distance to that of a normal distribution.
    """
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in range(SIZE)]
    start = rows.groupBy(*GROUP).agg(F.array(*quartiles).alias("q"))
    width = [(F.col("q")[i][2] - F.col("q")[i][0]) / 1.349 for i in range(SIZE)]
    cells = [1 / (width[i] * width[i] + FLOORS[i] ** 2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    found = cut_lineage(start.select(*GROUP, F.array(*(F.col("q")[i][1] for i in range(SIZE))).alias("centre"),
                                     F.array(*cells).alias("inverse")))
    estimate = F.pandas_udf(_estimate, "centre array<double>, inverse array<double>")
    for _ in range(steps):
        measured = _beside(rows, found).select(*GROUP, "x", _distance().alias("distance"))
        limits = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", core, 1000).alias("limit"))
        near = _beside(measured, limits).where("distance <= limit")
        x = F.col("x")
        sums_ = near.groupBy(*GROUP).agg(
            F.count("*").alias("n"), F.array(*(F.sum(x[i]) for i in range(SIZE))).alias("totals"),
            F.array(*(F.sum(x[i] * x[j]) for i in range(SIZE) for j in range(SIZE))).alias("products"))
        found = cut_lineage(sums_.select(*GROUP, estimate("n", "totals", "products").alias("e")).select(*GROUP, "e.*"))
    usual = SIZE * (1 - 2 / (9 * SIZE)) ** 3
    scale = _beside(rows, found).groupBy(*GROUP).agg(
        F.greatest(F.lit(1.0), F.percentile_approx(_distance(), 0.5, 1000) / usual).alias("scale"))
    return cut_lineage(_beside(found, scale))


def apply_quality_rules(docs: DataFrame, max_distance: float = 5.0, min_group: int = 200) -> DataFrame:
    """Counts, base rules and outlier verdict of every document, one row per input row.

    ``base_failed``: under 20 words, or over 30 % of words in repeated 8-word
    windows.  Other documents are kept if their Mahalanobis distance is at
    most ``max_distance``.  Sources with fewer than ``min_group`` documents in
    a language are estimated together.  Null or empty texts have no words and
    fail; null languages and sources form groups; repeated rows count each.
    """
    counted = docs.select("doc_id", "lang", F.col("source").alias("origin"), text_counts("text").alias("counts")).select(
        "doc_id", "lang", "origin", "counts.*")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = cut_lineage(counted.select("*", F.array(*statistics_vector()).alias("x"), base.alias("base_failed")))
    small = rows.groupBy("lang", "origin").agg((F.count("*") < min_group).alias("pooled")).select(
        F.col("lang").alias("of_lang"), F.col("origin").alias("of_origin"), "pooled")
    rows = rows.join(small, rows["lang"].eqNullSafe(small["of_lang"]) & rows["origin"].eqNullSafe(small["of_origin"]))
    rows = rows.withColumn("origin", F.when(~F.col("pooled"), F.col("origin"))).drop("of_lang", "of_origin")
    measured = _beside(rows, robust_estimates(rows.where("not base_failed").select(*GROUP, "x")))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    passed = measured.where("not base_failed").withColumn("distance", F.sqrt(_distance() / F.col("scale")))
    columns = ["doc_id", *COUNTS, "base_failed", "distance"]
    return passed.select(*columns).unionByName(failed.select(*columns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
