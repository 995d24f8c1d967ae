"""Byte-level convolutional quality classifier.

Learned filters slide over the bytes of overlapping chunks that together
cover the whole document.  Each filter keeps its highest response in every
chunk; the highest and the mean over all chunks are combined into one
probability.  Fitted with numpy on a bounded sample, applied on executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.labelled import stratified_sample
from fleetledger.llm.textbytes import byte_slices

WIDTH = 6
FILTERS = 16
#: A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 256


@dataclass
class ByteConvolution:
    """Filter weights by offset, byte and filter; output weights for the highest and mean responses."""

    filters: np.ndarray = field(default_factory=lambda: np.random.default_rng(3).normal(
        0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32))
    floor: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS, np.float32))
    output: np.ndarray = field(default_factory=lambda: np.random.default_rng(4).normal(
        0, 0.1, 2 * FILTERS).astype(np.float32))
    bias: float = 0.0

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each position; ``data`` has WIDTH - 1 more bytes than there are positions."""
        n = len(data) - WIDTH + 1
        out = self.filters[0][data[:n]]
        for j in range(1, WIDTH):
            out += self.filters[j][data[j:j + n]]
        return out

    def peaks(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where each filter responds most in the chunk from each of ``begins``, some chunks at a time to bound memory."""
        places = []
        for at in range(0, len(begins), 64):
            part = begins[at:at + 64]
            found = self.responses(data[part[0]:part[-1] + 2 * BLOCK + WIDTH - 1])
            places += [b + found[b - part[0]:b - part[0] + 2 * BLOCK].argmax(0) for b in part]
        return np.stack(places)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each document, whatever else is in ``data``."""
        pooled = np.zeros((len(offsets) - 1, 2 * FILTERS), np.float32)
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            # Zero bytes between documents keep filters from seeing the next one.
            gap = WIDTH - 1
            padded = np.zeros(len(data) + gap * len(filled), np.uint8)
            begins, sizes = offsets[filled] + gap * np.arange(len(filled)), np.diff(offsets)[filled]
            padded[np.arange(len(data)) + gap * np.repeat(np.arange(len(filled)), sizes)] = data
            blocks = -(-sizes // BLOCK)
            first = np.concatenate([[0], np.cumsum(blocks)[:-1]])
            within = np.arange(blocks.sum()) - np.repeat(first, blocks)
            starts = np.repeat(begins, blocks) + BLOCK * within
            ends = np.minimum(starts + BLOCK, np.repeat(begins + sizes, blocks))
            highest = self._block_maxima(padded, starts, ends)
            chunks = highest.copy()
            joined = np.flatnonzero(within[1:] > 0)
            chunks[joined] = np.maximum(highest[joined], highest[joined + 1])
            # A document of several blocks has one chunk less than blocks.
            last = first + blocks - 1
            chunks[last[blocks > 1]] = 0
            count = np.maximum(1, blocks - 1)[:, None]
            pooled[filled] = np.hstack([np.maximum.reduceat(highest, first), np.add.reduceat(chunks, first) / count])
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias).astype(float)))

    def _block_maxima(self, padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Highest rectified response in each block, a few blocks at a time to stay in the cache."""
        out = np.empty((len(starts), FILTERS), np.float32)
        step = 16
        for i in range(0, len(starts), step):
            a, b = starts[i:i + step], ends[i:i + step]
            found = self.responses(padded[a[0]:b[-1] + WIDTH - 1])
            found = np.maximum.reduceat(found, np.stack([a, b], 1).ravel()[:-1] - a[0])[::2] if len(found) else found
            out[i:i + step] = found
        return np.maximum(out + self.floor, 0)


def fit_convolution(texts: list[bytes], labels: np.ndarray, epochs: int = 8, rate: float = 0.01,
                    batch: int = 32) -> ByteConvolution:
    """Adam on the logistic loss; only the highest response of a filter in a chunk passes a gradient back."""
    model, rng = ByteConvolution(), np.random.default_rng(7)
    values = [model.filters, model.floor, model.output, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step, lanes = 0, np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(v) for v in values]
            chosen = order[at:at + batch]
            for i in chosen:
                data = np.frombuffer(texts[i] + bytes(WIDTH - 1), np.uint8)
                n = len(texts[i])
                if not n:
                    continue
                begins = np.arange(0, n, BLOCK)[:max(1, -(-n // BLOCK) - 1)]
                peaks = model.peaks(data, begins)
                high = sum(model.filters[j][data[peaks + j], lanes] for j in range(WIDTH)) + model.floor
                rectified, best = np.maximum(high, 0), high.argmax(0)
                pooled = np.concatenate([rectified[best, lanes], rectified.mean(0)])
                p = 1 / (1 + np.exp(-(pooled @ model.output + values[3][0])))
                error = (p - labels[i]) / len(chosen)
                back = np.repeat(error * model.output[None, FILTERS:] / len(begins), len(begins), 0)
                back[best, lanes] += error * model.output[:FILTERS]
                back *= high > 0
                for j in range(WIDTH):
                    np.add.at(grads[0][j], (data[peaks + j], lanes), back)
                grads[1] += back.sum(0)
                grads[2] += error * pooled
                grads[3] += error
            step += 1
            for value, grad, (first, second) in zip(values, grads, moments):
                first += 0.1 * (grad - first)
                second += 0.001 * (grad * grad - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model.bias = float(values[3][0])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 800) -> ByteConvolution:
    """Fit on about ``per_label`` whole labelled texts of each class.

    ``labels`` has doc_id and quality (0 or 1).  The score is set to the
    share of good documents among all labelled rows.  Without labelled rows
    every document scores 0.5.
    """
    sample, counts = stratified_sample(labels.select("doc_id", "quality"), "quality", per_label)
    chosen = docs.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id").orderBy("doc_id", "text").collect()
    model = fit_convolution([(r["text"] or "").encode() for r in chosen], np.array([r["quality"] for r in chosen]))
    if counts.get(0) and counts.get(1):
        used = [sum(r["quality"] == k for r in chosen) or 1 for k in (0, 1)]
        model.bias += float(np.log(counts[1] / counts[0]) - np.log(used[1] / used[0]))
    if not chosen:
        model.output[:] = 0
    return model


def quality_score(model: ByteConvolution, text: str = "text") -> Column:
    """Probability of good quality for each whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(data, offsets) for _, data, offsets in byte_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return F.arrow_udf(score, "double")(text)
