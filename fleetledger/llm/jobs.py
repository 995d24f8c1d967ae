"""Corpus jobs over the tables of one folder; each takes (spark, location) and returns a DataFrame.

Operators return texts, ids and spans; the jobs reduce long values to
digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.byte_bpe import encode_texts, id_digest, read_ranks
from fleetledger.llm.embedding_dedup import find_similar_vectors
from fleetledger.llm.html_text import visible_text
from fleetledger.llm.labelled import is_held_out
from fleetledger.llm.language_id import identify_language, learn_languages
from fleetledger.llm.line_dedup import remove_boilerplate_lines
from fleetledger.llm.metadata_shards import shard_by_metadata
from fleetledger.llm.mixing import mix_to_weights
from fleetledger.llm.near_duplicates import find_near_duplicates
from fleetledger.llm.quality_classifier import learn_quality, quality_score
from fleetledger.llm.quality_rules import apply_quality_rules
from fleetledger.llm.repeated_passages import remove_repeated_passages
from fleetledger.llm.source_divergence import audit_sources
from fleetledger.llm.token_alignment import align_tokenizers

RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from each document."""
    mix = mix_to_weights(_read(spark, location, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from four fifths of the labels."""
    docs = _read(spark, location, "documents")
    model = learn_quality(docs, _read(spark, location, "labels").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents grouped by a similarity of 85 % on three-word shingles."""
    return find_near_duplicates(_read(spark, location, "documents"), width=3, percent=85)


def documents_without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return remove_boilerplate_lines(_read(spark, location, "documents")).select("doc_id", "source", "text")


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Vectors of one label grouped by a cosine of at least 0.98."""
    return find_similar_vectors(_read(spark, location, "embeddings"))


def document_tokens(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them.

    ``vocabulary`` is the folder of the rank file; TOKENIZER_DIR by default.
    """
    folder = vocabulary or os.environ["TOKENIZER_DIR"]
    tokens = encode_texts(_read(spark, location, "documents"), read_ranks(os.path.join(folder, RANK_FILE)), ["doc_id"])
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         id_digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    cut = remove_repeated_passages(_read(spark, location, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of each document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, location, "documents")
    model = learn_languages(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), identify_language(model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Visible text of every web page."""
    return _read(spark, location, "pages").select("page_id", "url", visible_text("html").alias("text"))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Counts, base rules and outlier verdict of every document."""
    rules = apply_quality_rules(_read(spark, location, "documents"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "distance")


def source_distances(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that are typical of each."""
    return audit_sources(_read(spark, location, "documents"))


def token_alignment(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in each document.

    ``vocabulary`` is the folder of both files; TOKENIZER_DIR by default.
    """
    folder = vocabulary or os.environ["TOKENIZER_DIR"]
    found, _ = align_tokenizers(_read(spark, location, "documents"), *(os.path.join(folder, name) for name in ALIGNED_FILES))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Sixteen shards of near equal bytes, each of documents with similar language, source and size."""
    return shard_by_metadata(_read(spark, location, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
