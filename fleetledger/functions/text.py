"""Text predicates shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_any(col: Column, patterns: tuple[str, ...]) -> Column:
    """SQL LIKE against any pattern; '_' is one character, '%' any run.

    NULL input gives NULL, which a filter treats as no match.
    """
    return reduce(lambda a, b: a | b, [col.like(p) for p in patterns])


def contains_any(col: Column, fragments: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [col.contains(f) for f in fragments])


def concat_strict(*cols: Column, sep: str = "|") -> Column:
    """Join parts with a separator; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c.cast("string"))
    return F.concat(*parts)
