"""Near-duplicate vectors against all pairs; the vectors are invented for the test."""

import numpy as np
import pytest

from fleetledger.llm.embedding_dedup import find_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, size int"


def all_pairs(vectors, labels):
    """Number of links and smallest reachable row of each vector."""
    vectors, labels = np.array(vectors, np.float32).astype(float), np.array(labels)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component, before = np.arange(len(vectors)), None
    while before is None or (component != before).any():
        before = component
        component = np.minimum(component, np.where(linked, component, len(vectors)).min(1))
    return linked.sum(1), component


def test_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.12).tolist(), i % 2, 0) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2], 0) for i in range(20)]
    unusable = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(400 + i, v, 0, 0) for i, v in enumerate(unusable)] + [(410, rows[0][1], None, 0)]
    found = {r["vec_id"]: r for r in find_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    counts, component = all_pairs([r[1] for r in rows[:320]], [r[2] for r in rows[:320]])
    for i in range(320):
        assert (found[i]["n_links"], found[i]["component_id"]) == (counts[i], component[i])
    assert all(found[r[0]]["n_links"] == 0 and found[r[0]]["kept"] for r in rows[320:])
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shard_vectors", [4000, 1300])
def test_graphs_find_pairs_and_a_crowd(spark, shard_vectors):
    """Shards large enough to be searched by graph, with 700 pairs, and a third of all vectors in one group."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(1400, 24))
    crowd = rng.normal(size=24) + rng.normal(size=(1000, 24)) * 0.06
    vectors = np.concatenate([centres, centres[:700] + rng.normal(size=(700, 24)) * 0.05, crowd]).astype(np.float32)
    rows = [(i, v.tolist(), 1, 0) for i, v in enumerate(vectors)]
    found = {r["vec_id"]: r for r in find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA), shard_vectors=shard_vectors).collect()}
    counts, component = all_pairs(vectors, np.ones(len(vectors)))
    assert counts[:700].all() and counts[2100:].min() > 100
    got = np.array([(found[i]["n_links"], found[i]["component_id"]) for i in range(len(vectors))])
    assert (got[:, 0] <= counts).all() and got[:, 0].sum() >= 0.99 * counts.sum()
    assert (got[:, 1] == component).mean() >= 0.99
