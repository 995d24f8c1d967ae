"""Corpus operators on small invented rows, compared with plain restatements of their rules."""

import os
import pathlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetledger.llm.byte_bpe import SPLIT_PATTERN, coders, read_ranks
from fleetledger.llm.html_text import page_text
from fleetledger.llm.language_id import identify_language, learn_languages
from fleetledger.llm.line_dedup import remove_boilerplate_lines
from fleetledger.llm.mixing import bounded_knapsack, fill_budget, mix_to_weights
from fleetledger.llm.near_duplicates import find_near_duplicates
from fleetledger.llm.quality_classifier import learn_quality, quality_score
from fleetledger.llm.quality_rules import apply_quality_rules
from fleetledger.llm.repeated_passages import WINDOW, remove_repeated_passages
from fleetledger.llm.suffix_groups import suffix_array
from fleetledger.sources.storage import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, size int, bucket string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "rt sk lm nd vw xa".split()]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and very long texts, repeated rows, near copies; two extra columns with common names."""
    base = prose(1, 120)
    texts = [base, base, base.replace(" ", "  ", 3), "x " + base, None, "", "  \n\t ", "one", "One", "1 2 3",
             prose(2, 60) + "\n" + base, prose(3, 30000), "é ß 漢字 😀 " * 30, base + " tail"]
    rows = [(i, t, ["en", None, "de"][i % 3], ["s1", None, "s2"][i % 3], 7, "b") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[4], (None, base, "en", "s1", 7, "b")]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_knapsack_finds_the_best_sum():
    rng = random.Random(5)
    for _ in range(200):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randrange(4) for _ in lengths])
        budget = rng.randrange(60)
        sums = {0}
        for length, count in zip(lengths, counts):
            sums = {s + int(length) * k for s in sums for k in range(count + 1)}
        taken = bounded_knapsack(lengths, counts, budget)
        assert (taken <= counts).all() and taken @ lengths == max(s for s in sums if s <= budget)


def test_budget_is_met_from_many_documents():
    lengths, counts = np.arange(1, 400), np.full(399, 3)
    for budget in (0, 1, 12345, 100000, int((lengths * counts).sum())):
        taken = fill_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and abs(int(taken @ lengths) - budget) <= 1


def test_mix_covers_odd_rows_and_repeats_itself(docs, no_docs, odd_rows):
    first, again = (sorted(map(str, mix_to_weights(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == len(odd_rows)
    assert all(r["copies"] <= 3 for r in mix_to_weights(docs).collect())
    assert mix_to_weights(no_docs).count() == 0


def test_near_duplicates_match_all_pairs(docs, no_docs, odd_rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    found = find_near_duplicates(docs, 3, 85).collect()
    assert len(found) == len(odd_rows) and find_near_duplicates(no_docs).count() == 0
    sets = {r[0]: shingles(r[1]) for r in odd_rows if r[0] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    for row in found:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), component[row["doc_id"]])
    assert [r["kept"] for r in found if r["doc_id"] is None] == [False]


def test_widespread_lines_stay_in_their_first_document(spark, no_docs):
    line = "this line is found on every site"
    rows = [(i, f"own text {i} of this page here\n{line}\nshort", "en", f"s{i}", 1, "b") for i in range(8)]
    rows += [(8, None, "en", None, 1, "b"), (9, "", "en", "s1", 1, "b"), (7, line, "en", "s7", 1, "b")]
    cleaned = remove_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), min_sites=5)
    assert cleaned.columns == no_docs.columns and remove_boilerplate_lines(no_docs).count() == 0
    texts = [(r["doc_id"], r["text"]) for r in cleaned.collect()]
    wanted = [(i, t if i in (0, 8, 9) else "" if t == line else t.split("\n")[0]) for i, t, *_ in rows]
    assert sorted(texts, key=str) == sorted(wanted, key=str)


def test_tokens_equal_another_encoder_and_decode_exactly(spark, docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = coders(spark, ranks)
    for row in docs.select("text", encode("text").alias("ids")).withColumn("back", decode("ids")).collect():
        assert row["ids"] == other.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_suffix_array_equals_sorting():
    rng = random.Random(9)
    for _ in range(500):
        text = bytes(rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_a_scan(spark, no_docs):
    base = prose(4, 60)
    texts = [base, base[100:260], "new " + base[40:120] + " é " + base[60:200], None, "short", base, prose(6, 50)]
    rows = [(i, t, "en", "s", 1, "b") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert remove_repeated_passages(no_docs).count() == 0
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k:k + WINDOW] for k in range(len(data) - WINDOW + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(WINDOW)}
        seen.update(windows)
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert found[i]["n_removed"] == len(gone) and found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_repeated_passages_store_less_than_the_repeated_text(spark):
    text = "".join(random.Random(8).choices("abcdefghijklmnopqrstuvwxyz ", k=300000))
    folder = pathlib.Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("stage-*"))
    found = remove_repeated_passages(spark.createDataFrame([(1, text), (2, text), (3, "own " + text[:1000])], "doc_id long, text string"))
    stored = sum(f.stat().st_size for stage in set(folder.glob("stage-*")) - before for f in stage.glob("*.parquet"))
    assert 0 < stored < len(text)
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == {1: text.encode(), 2: b"", 3: b"own "}


def test_quality_rules_count_like_a_scan(docs, no_docs, odd_rows):
    assert apply_quality_rules(no_docs).count() == 0
    found = apply_quality_rules(docs).collect()
    assert len(found) == len(odd_rows)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]])
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_page_layout():
    page = """<head><title>no</title></head><h1>Head</h1><p>One <b>two</b><p>Three<ul><li>a<li>b</ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div><script>no</script>end"""
    assert page_text(page) == "Head\n\nOne two\n\nThree\n\n  - a\n  - b\n\nName       N\nlong name  1\n\nend"
    assert page_text(None) is None and page_text("") == "" and page_text("<div>" * 5000 + "x") == "x"


def test_classifiers_on_unseen_documents(spark, data_dir, docs, no_docs):
    table = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    unseen = F.col("doc_id") % 4 == 0
    languages = learn_languages(table.where(~unseen))
    right = table.where(unseen).select((identify_language(languages)["lang_pred"] == F.col("lang")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    odd = docs.select("text", identify_language(languages).alias("found")).collect()
    assert all(r["found"]["lang_pred"] == "und" for r in odd if not any(map(str.isalpha, r["text"] or "")))
    assert docs.select(identify_language(learn_languages(no_docs))["lang_pred"]).distinct().collect() == [("und",)]

    model = learn_quality(table, labels.where(~unseen))
    scored = table.where(unseen).join(labels, "doc_id").select("quality", quality_score(model).alias("score"))
    assert scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    assert docs.where(~quality_score(model).between(0, 1)).count() == 0
