"""Near-duplicate vectors within each label, by navigable small-world graphs.

The vectors of a label are dealt into shards by hash, each with a graph of
its own.  Every shard's vectors query every shard of their label; beams
widen until a recall audit passes, cosines are confirmed in double
precision, and the links are united into components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.components import connected_components
from fleetledger.llm.small_world import QUERIES, SmallWorld, range_search
from fleetledger.sources.storage import cut_lineage

#: Vectors of a shard.  A task marks the links of two shards in a table of one byte per pair, 256 MB if all are linked.
SHARD_VECTORS = 16384
_SHARD = "label string, size int, shard int, ids binary, copies binary, vectors binary, layers array<binary>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Vectors and graph of one shard, as one row."""
    rows = rows.sort_values("draw")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(float)
    graph = SmallWorld(_unit(vectors).astype(np.float32))
    return pd.DataFrame([(rows["label"].iloc[0], rows["size"].iloc[0], rows["shard"].iloc[0],
                          rows["node"].to_numpy(np.int64).tobytes(), rows["copies"].to_numpy(np.int64).tobytes(), vectors.tobytes(),
                          [layer.tobytes() for layer in graph.layers])],
                        columns=["label", "size", "shard", "ids", "copies", "vectors", "layers"])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` holds the first member of every node's group."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _search_shard(least: float):
    def search(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        queries, nodes = (_unit(np.frombuffer(row[name]).reshape(-1, row["size"])) for name in ("queries", "vectors"))
        layers = [np.frombuffer(layer, np.int32) for layer in row["layers"]]
        width = len(layers[0]) // len(nodes)
        graph = SmallWorld(nodes.astype(np.float32), [layer.reshape(-1, width) for layer in layers])
        linked = np.zeros((len(queries), len(nodes)), bool)
        for a, b in range_search(graph, queries.astype(np.float32), least - 1e-5):
            for at in range(0, len(a), 1 << 14):
                i, j = a[at:at + (1 << 14)], b[at:at + (1 << 14)]
                linked[i, j] = np.einsum("pd,pd->p", queries[i], nodes[j]) >= least

        ids, copies, query_ids, query_copies = (
            np.frombuffer(row[name], np.int64) for name in ("ids", "copies", "query_ids", "query_copies"))
        alone = row["asks"] == row["shard"]
        if alone:
            np.fill_diagonal(linked, False)
        else:
            ids = np.concatenate([query_ids, ids])
        others, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        behind = len(ids) - len(nodes)
        for at in range(0, len(queries), QUERIES):
            part = linked[at:at + QUERIES]
            if alone:  # a link counts if either end found the other
                part = part | linked[:, at:at + QUERIES].T
            else:
                others[behind:] += query_copies[at:at + QUERIES] @ part
            others[at:at + len(part)] += part @ copies
            i, j = np.nonzero(part)
            _unite(root, i + at, j + behind)
        return pd.DataFrame({"node": ids, "others": others, "root": ids[root]})[others > 0]

    return search


def vector_links(classes: DataFrame, least: float, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Links between nodes of one label and length with a cosine of at least ``least``.

    ``classes`` has node, label (string), size, embedding and copies, the
    number of vectors that a node stands for.  Every two shards return one
    row (node, others, root) for each node with a link between them: how many
    vectors it links with there, and one node that its links reach.  So a
    large group of similar vectors yields no more rows than it has nodes.
    """
    counts = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    dealt = classes.join(counts, ["label", "size"]).withColumn("draw", F.xxhash64("embedding")).withColumn(
        "shard", F.pmod("draw", "shards").cast("int")).drop("shards")
    shards = cut_lineage(dealt.groupBy("label", "size", "shard").applyInPandas(_build_shard, _SHARD))
    # Cosine is symmetric: each two shards meet once.
    asking = shards.select("label", "size", F.col("shard").alias("asks"), F.col("ids").alias("query_ids"),
                           F.col("copies").alias("query_copies"), F.col("vectors").alias("queries"))
    met = shards.join(asking, ["label", "size"]).where("asks <= shard")
    return met.groupBy("label", "size", "asks", "shard").applyInPandas(
        _search_shard(least), "node long, others long, root long")


def find_similar_vectors(vectors: DataFrame, least: float = 0.98, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Links and components of (vec_id, embedding, label), one row per input row.

    Vectors link if their labels are equal and their cosine is at least
    ``least``.  A vector links with nothing if its label is null, or if it is
    null, empty, zero or has null or non-finite components; the same holds for
    vectors of different length, and rows without vec_id.  Equal vectors are
    searched once and counted each.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id reachable, and
    ``kept`` marks vec_id = component_id.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = cut_lineage(rows.withColumn("size", F.size("embedding")))
    classes = cut_lineage(rows.where("usable").groupBy("label", "size", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    links = cut_lineage(vector_links(classes, least, shard_vectors))
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    groups = connected_components(links.select("node", "root"))
    found = (classes.join(linked, "node", "left").join(groups, "node", "left")
             .select("label", "size", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    joined = rows.where("usable").join(found, ["label", "size", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
