"""Bounded, repeatable samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = 1 << 40


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, from which nothing may be learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def stratified_sample(rows: DataFrame, label: str, per_label: int, seed: int = 5) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of every label value, chosen by a hash of doc_id, and all rows' label counts.

    Label values are few (languages, classes); rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    limit = F.lit(0)
    for value, n in sorted(counts.items()):
        limit = F.when(F.col(label) == F.lit(value), F.lit(min(RANGE, RANGE * per_label // n))).otherwise(limit)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(RANGE)) < limit), counts
