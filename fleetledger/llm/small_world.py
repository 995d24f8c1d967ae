"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 48
FAN_OUT = 16
QUERIES = 256
WIDEST = 16


def _keep_best(close: np.ndarray, size: int) -> np.ndarray:
    """Column positions of the ``size`` closest entries of each row."""
    return np.argpartition(-close, size - 1, axis=1)[:, :size] if close.shape[1] > size else np.arange(close.shape[1])[None]


class SmallWorld:
    """Layers of neighbour lists; each layer above the lowest has about one in FAN_OUT of the nodes below.

    Nodes are added in growing batches: a batch finds its neighbours through
    the graph so far and among itself, and links run both ways.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or self._build(len(vectors))

    def _build(self, n: int) -> list[np.ndarray]:
        # The first rows are as good as random ones, as rows come in hash order.
        sizes = [n]
        while sizes[-1] > 4 * FAN_OUT:
            sizes.append(-(-sizes[-1] // FAN_OUT))
        self.layers = []
        for size in reversed(sizes):
            self.layers.insert(0, np.full((size, 2 * NEIGHBOURS), -1, np.int32))
            done = 0
            while done < size:
                batch = np.arange(done, min(size, done + max(QUERIES, done)))
                for at in range(0, len(batch), QUERIES):
                    self._add(batch[at:at + QUERIES], done)
                done += len(batch)
        return self.layers

    def _add(self, new: np.ndarray, done: int) -> None:
        links = self.layers[0]
        ids, close = (self.search(self.vectors[new], BUILD_BEAM) if done else
                      (np.zeros((len(new), 0), np.int64), np.zeros((len(new), 0), np.float32)))
        inner = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(inner, -2)
        ids = np.hstack([ids, np.repeat(new[None], len(new), 0)])
        close = np.hstack([close, inner])
        best = _keep_best(close, NEIGHBOURS)
        ids, close = np.take_along_axis(ids, best, 1), np.take_along_axis(close, best, 1)
        ids = np.where(close > -2, ids, -1)
        links[new, :ids.shape[1]] = ids
        # Links back: new neighbours compete with the old ones for the places of a node.
        source, target = np.repeat(new, ids.shape[1]), ids.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        for node, sources in zip(*(lambda u, at: (u, np.split(source, at[1:])))(*np.unique(target, return_index=True))):
            old = links[node]
            every = np.union1d(old[old >= 0], sources)
            if len(every) > links.shape[1]:
                every = every[np.argsort(-(self.vectors[every] @ self.vectors[node]))[:links.shape[1]]]
            links[node] = -1
            links[node, :len(every)] = every

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the ``beam`` closest nodes to each query (-1 and -2 where there are fewer)."""
        start = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers[1:]):
            ids, close = self._walk(layer, queries, start, 4)
            start = np.take_along_axis(ids, close.argmax(1)[:, None], 1)
        return self._walk(self.layers[0], queries, start, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        """Best-first search of all queries in step: each expands its closest node not yet expanded."""
        n, rows = len(queries), np.arange(len(queries))
        ids = np.full((n, beam), -1, np.int64)
        close = np.full((n, beam), -2, np.float32)
        ids[:, :1] = start
        close[:, 0] = np.einsum("qd,qd->q", self.vectors[start[:, 0]], queries)
        todo = np.full((n, beam), -2, np.float32)
        todo[:, 0] = close[:, 0]
        seen = np.zeros((n, len(links)), bool)
        seen[rows, start[:, 0]] = True
        active = rows
        while len(active):
            at = todo[active].argmax(1)
            open_ = todo[active, at] > -2
            active, at = active[open_], at[open_]
            if not len(active):
                break
            todo[active, at] = -2
            near = links[ids[active, at]]
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(fresh, near, ids[active, at][:, None])] = True
            found = np.where(fresh, np.einsum("qkd,qd->qk", self.vectors[near], queries[active]), -2)
            every = np.hstack([close[active], found.astype(np.float32)])
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(np.hstack([ids[active], near]), best, 1)
            todo[active] = np.take_along_axis(np.hstack([todo[active], found.astype(np.float32)]), best, 1)
            close[active] = np.take_along_axis(every, best, 1)
        return np.where(close > -2, ids, -1), close


def range_search(graph: SmallWorld, queries: np.ndarray, least: float, beam: int = 32, audited: int = 64,
                 recall: float = 0.97) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (query, node) pairs with a cosine of at least ``least``, those of up to QUERIES queries at a time.

    An audit compares ``audited`` queries with a full scan: their pairs and
    their closest nodes (but not where the beam is full of hits, see below).  The beam grows fourfold while the audit's recall is
    too low, and for each query whose beam is full of hits.  A walk with a
    beam wider than a WIDEST part of the graph costs more than looking at
    every node, so the widest beam does that.
    """
    n = len(graph.vectors)
    sample = np.unique(np.linspace(0, len(queries) - 1, audited).astype(int))
    truth = queries[sample] @ graph.vectors.T
    wanted = truth >= np.minimum(least, truth.max(1, keepdims=True))
    while WIDEST * beam < n:
        ids, close = graph.search(queries[sample], beam)
        found = np.zeros_like(wanted)
        rows, columns = np.nonzero(ids >= 0)
        found[rows, ids[rows, columns]] = True
        judged = close.min(1) < least
        if (found & wanted)[judged].sum() >= recall * wanted[judged].sum():
            break
        beam *= 4
    todo = np.arange(len(queries))
    while len(todo):
        full = []
        for at in range(0, len(todo), QUERIES):
            part = todo[at:at + QUERIES]
            if WIDEST * beam >= n:
                rows, nodes = np.nonzero(queries[part] @ graph.vectors.T >= least)
                yield part[rows], nodes
                continue
            ids, close = graph.search(queries[part], beam)
            wider = close.min(1) >= least
            full.append(part[wider])
            rows, columns = np.nonzero((close >= least) & ~wider[:, None])
            yield part[rows], ids[rows, columns]
        todo = np.concatenate([np.zeros(0, np.int64), *full])
        beam *= 4
