"""Near copies hidden among many texts that are alike, but below the threshold."""

import random

from corpus_pipeline import keep_one_of_each_group
from fleetledger.llm import near_duplicates

WORDS, CROWD = 300, 200
#: Near copies drawn with these seeds share buckets only with most of the crowd.
SEEDS = (169, 525, 722, 1200)


def changed(rng, name, size):
    return {at: f"{name}x{at}" for at in rng.sample(range(WORDS), size)}


def near_copies(seed):
    own = list(changed(random.Random(seed), f"pair{seed}", 9).items())
    return dict(own[:6]), dict(own[:3] + own[6:])


def crowded_rows(seeds):
    """All texts are made up for the test: one template with six own words each; near copies share three of them."""
    rng = random.Random(20)
    texts = [changed(rng, f"own{i}", 6) for i in range(CROWD)] + [words for seed in seeds for words in near_copies(seed)]
    return [(i, " ".join(words.get(at, f"w{at}") for at in range(WORDS))) for i, words in enumerate(texts)]


def components(spark, rows):
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    return {r["doc_id"]: r["component_id"] for r in found}


def test_near_copies_are_found_in_a_crowd(spark):
    rows = crowded_rows(SEEDS)
    assert components(spark, rows) == {i: i - (i >= CROWD and (i - CROWD) % 2) for i, _ in rows}


def test_near_copies_that_share_only_few_bands_are_found(spark):
    """These two share seven bands, all at odd places; in each of them the crowd is present too."""
    own = list(changed(random.Random(30812), "pair30812", 11).items())
    rows = crowded_rows(())
    for words in (dict(own[:7]), dict(own[:3] + own[7:])):
        rows.append((len(rows), " ".join(words.get(at, f"w{at}") for at in range(WORDS))))
    assert components(spark, rows) == {i: min(i, CROWD) for i, _ in rows}


def test_near_copies_are_found_in_a_crowd_too_large_to_compare_in_full(spark, monkeypatch):
    """The first two pairs share too few bands to meet again in any finer bucket."""
    monkeypatch.setattr(near_duplicates, "OUTSIDERS", 0)
    rows = crowded_rows((2221, 2264, *range(2000, 2030)))
    found = components(spark, rows)
    assert [i for i in range(CROWD, len(rows), 2) if found[i] != found[i + 1]] == []


def test_pipeline_drops_near_copies_from_a_large_crowd(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "OUTSIDERS", 0)
    rows = crowded_rows(range(2000, 2250))
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert [r["doc_id"] for r in kept if r["doc_id"] >= CROWD and r["doc_id"] % 2] == []
