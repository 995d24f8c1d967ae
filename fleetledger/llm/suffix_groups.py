"""Suffix arrays by doubling the length of the prefixes that suffixes are grouped by."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes | list[int] | np.ndarray, depth: int | None = None) -> list[int] | np.ndarray:
    """Start positions of all suffixes in sorted order.

    Suffixes with the same first letters form a group, and groups are numbered
    in order.  The numbers of a suffix and of the one that starts where its
    known prefix ends order prefixes of twice the length.  With ``depth``, only
    the first ``depth`` letters need to be in order; the result is then an array.
    """
    letters = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else np.asarray(text, np.int64)
    n = len(letters)
    group = np.unique(letters, return_inverse=True)[1].astype(np.int64) + 1
    # As many letters as fit start in one number.
    bits, width = int(group.max(initial=1)).bit_length(), 1
    while 2 * width * bits < 63 and width < n:
        group = (group << (width * bits)) | np.append(group[width:], np.zeros(min(width, n), np.int64))
        width *= 2
    while True:
        order = np.argsort(group, kind="stable")
        ordered = group[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[:n]
        if new.all() or (depth is not None and width >= depth):
            return order if depth is not None else order.tolist()
        group[order] = np.cumsum(new)
        group = group * (n + 1) + np.append(group[width:], np.zeros(min(width, n), np.int64))
        width *= 2
