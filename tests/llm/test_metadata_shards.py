"""Shards by metadata: equal sizes, whole groups of equal texts, gapless slots; all rows are made up for the test."""

import random
import zlib
from collections import defaultdict

import fleetledger.llm.metadata_shards as op

SCHEMA = "doc_id long, text string, lang string, source string, shard int, node string"


def made_up_rows():
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(1, 400) + str(i % 1900), rng.choice(["en", "en", "de", None]), f"s{rng.randrange(9)}", 7, "n")
            for i in range(2000)]
    rows += [(5000 + i, "the same text " * 20, "en", f"s{i % 9}", 7, "n") for i in range(900)]
    return rows + [(9000, None, "en", "s1", 7, "n"), (9001, "", None, None, 7, "n"), (9002, "é" * 9000, "fr", "s1", 7, "n"), rows[0]]


def test_shards_are_equal_whole_and_numbered(spark, monkeypatch):
    monkeypatch.setattr(op, "BUCKET_ROWS", 300)
    rows = made_up_rows()
    found = op.shard_by_metadata(spark.createDataFrame(rows, SCHEMA), shards=6).collect()
    assert len(found) == len(rows)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    mean = sum(sizes.values()) / 6
    assert sorted(sizes) == list(range(6)) and all(abs(size - mean) < 0.1 * mean for size in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [text for text, shards in homes.items() if len(shards) > 1] == [b"the same text " * 20]


def test_wide_dimensions_are_cut_first(spark):
    rows = [(i, f"{i:05}", "en" if i < 500 else "de", "s", 0, "n") for i in range(1000)]
    found = op.shard_by_metadata(spark.createDataFrame(rows, SCHEMA), target_bytes=3000).collect()
    assert {(r["doc_id"] < 500, r["shard"]) for r in found} == {(True, 1), (False, 0)}


def test_few_and_no_documents(spark):
    one = spark.createDataFrame([(None, "a", None, None, 0, "n")], SCHEMA)
    assert [r["slot"] for r in op.shard_by_metadata(one, shards=16).collect()] == [0]
    assert op.shard_by_metadata(one.limit(0), shards=16).count() == 0
