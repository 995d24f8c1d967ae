"""Word shingle sets of whole texts and their one-permutation signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetledger.llm.textbytes import RangeHash, byte_slices, mix, owners, run_hash, word_bounds

#: A band of ROWS bins must agree in full for two documents to meet.
BANDS, ROWS = 42, 6
BINS = 256
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document, with A-Z in lower case.

    With fewer words than ``width`` the whole sequence is the only shingle;
    without words the set is empty.
    """
    for _, data, offsets in byte_slices(column):
        data = LOWER_ASCII[data]
        starts, ends = word_bounds(data, offsets)
        words = RangeHash(data)(starts, ends)
        first = np.searchsorted(owners(offsets, starts), np.arange(len(offsets)))
        runs = run_hash(words, width)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                yield run_hash(words[a:b], b - a)
            else:
                yield runs[:0]


def digest(shingles: np.ndarray) -> bytes:
    """Identity of a whole set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_STEPS = (mix(np.arange(1, BINS + 1, dtype=np.uint64)) % np.uint64(BINS // 2) * 2 + 1).astype(np.int64)
_FIRST = (mix(np.arange(BINS + 1, 2 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash: one hash of every shingle, the smallest in each of BINS ranges.

    An empty bin borrows from the first filled bin of its own fixed random
    order, the same for all documents (optimal densification), so each
    borrowed pair agrees with the probability of the sets' similarity.
    """
    found = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, _EDGES)
        filled[i] = np.diff(at, append=len(s)) > 0
        found[i, filled[i]] = s[at[filled[i]]]
    some = filled.any(1)
    rows, bins = np.nonzero(~filled & some[:, None])
    source = _FIRST[bins]
    while len(rows):
        hit = filled[rows, source]
        found[rows[hit], bins[hit]] = found[rows[hit], source[hit]]
        rows, bins, source = rows[~hit], bins[~hit], source[~hit]
        source = (source + _STEPS[bins]) % BINS
    return found


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(signature), 0)
    parts = signature[:, :BANDS * ROWS].reshape(len(signature), BANDS, ROWS)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys.view(np.int64)
