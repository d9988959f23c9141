"""Corpus jobs over a folder of tables: each reads ``documents`` or ``pages``
whole, applies one operator and returns its result, texts reduced to digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (exact_dedup, licenses, main_text, mixing, near_dedup,
                           passages, quality, repetition, subwords, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    ranks = subwords.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", subwords.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(subwords.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(spark, _table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mixing.source_mix(spark, _table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "longest_repeat", "covered_fraction")


def held_out(fold: int, of: int = 5) -> Column:
    """Whether a document's id puts it into a fold, by CRC-32; null ids count as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % of == fold


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """A lexicon learned from the labels outside the held-out fold."""
    labels = _table(spark, data_dir, "labels").where(~held_out(0))
    return toxicity.learn(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity_lexicon(spark, docs, data_dir)
    scored = docs.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.select("doc_id", held_out(0).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    trees = quality.learn(docs, _table(spark, data_dir, "labels").where(~held_out(2, of=4)))
    scored = quality.quality_scores(docs.select("doc_id", "text"), trees)
    return scored.select("doc_id", held_out(2, of=4).alias("held_out"), "score",
                         F.col("good").cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stays."""
    return near_dedup.near_duplicate_groups(spark, _table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents that have a passage of 50 words or more in common."""
    return passages.shared_passages(spark, _table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that the documents state."""
    return licenses.license_notices(spark, _table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
