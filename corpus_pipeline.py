"""Prepare a text corpus for training, stage by stage.

Each stage reads all documents that the one before it kept, from Parquet.
All stages but the last return the columns of the input documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import byte_bpe
from fleetledger.llm.byte_bpe import read_ranks
from fleetledger.llm.jobs import RANK_FILE
from fleetledger.llm.labelled import is_held_out
from fleetledger.llm.language_id import UNKNOWN, identify_language, learn_languages
from fleetledger.llm.line_dedup import remove_boilerplate_lines
from fleetledger.llm.mixing import mix_to_weights, word_count
from fleetledger.llm.near_duplicates import find_near_duplicates
from fleetledger.sources.storage import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: null texts and those without a letter.

    Where no document has a known language, there is nothing to judge by and all stay.
    """
    labelled = docs.where(~is_held_out())
    if labelled.where("lang is not null and text is not null").isEmpty():
        return docs
    model = learn_languages(labelled)
    name = f"_language_{len(docs.columns)}"
    return docs.withColumn(name, identify_language(model)["lang_pred"]).where(F.col(name) != UNKNOWN).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of all texts but the first that has them."""
    return remove_boilerplate_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group.

    Of rows that repeat a doc_id with one text, one stays.  Rows without
    doc_id stay, as nothing tells which of them to keep.
    """
    groups = cut_lineage(find_near_duplicates(docs).where("doc_id is not null").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kept"))
    same = (docs["doc_id"] == groups["_id"]) & (F.xxhash64(docs["text"]) == groups["_key"])
    rest = docs.join(groups.where("not kept"), same, "left_anti")
    repeated = groups.where("kept").groupBy("_id", "_key").count().where("count > 1")
    if repeated.isEmpty():
        return rest
    same = (rest["doc_id"] == repeated["_id"]) & (F.xxhash64(rest["text"]) == repeated["_key"])
    return rest.join(repeated, same, "left_anti").unionByName(
        rest.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def take_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it."""
    taken = mix_to_weights(docs).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("key"), F.sequence(F.lit(1), F.col("copies")).alias("times")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct("doc_id", "source", word_count("text").alias("size")).alias("key"))
    return rows.join(taken, "key").select("row", F.explode("times")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text; ``exact`` tells that they decode to the text again."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return byte_bpe.encode_texts(docs, ranks, ["doc_id", "source", "text"]).select(
        "doc_id", "source", "token_ids", (F.col("decoded") == text).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", take_mix),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
