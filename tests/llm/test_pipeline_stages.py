"""Every pipeline stage on odd rows and on an empty table; all texts are made up for the test."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _source string, _id int, size int, row string, key int, kept boolean"
STAGES = dict(corpus_pipeline.STAGES)
PROSE = " ".join(f"word{i % 37} and{i % 11}" for i in range(60))


def rows(lang="en"):
    texts = [PROSE, PROSE + " end", "another text about something else altogether", None, "", "12 34", "a b c\nshared line\nx", PROSE]
    found = [(i, text, lang if i % 2 else None, ["s1", None, "s2"][i % 3], "clash", i, 5, "r", 1, True) for i, text in enumerate(texts)]
    return found + [found[2]]


@pytest.mark.parametrize("name", list(STAGES))
def test_stage_keeps_columns_and_takes_empty_tables(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = STAGES[name](spark, docs, "")
    found = kept.collect()
    if name == "tokens":
        assert len(found) == len(rows()) and all(r["exact"] for r in found)
    else:
        assert kept.columns == docs.columns and found
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def test_languages_stay_where_nothing_is_known(spark):
    docs = spark.createDataFrame(rows(lang=None), SCHEMA)
    assert STAGES["language"](spark, docs, "").count() == docs.count()


def test_one_near_copy_stays(spark):
    kept = STAGES["near_duplicates"](spark, spark.createDataFrame(rows(), SCHEMA), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 3, 4, 5, 6]
