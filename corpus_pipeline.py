"""Prepare training data from a documents table in five stages.

Toxic documents, exact copies and near copies go; the rest is mixed to target
source weights and encoded as subword ids.  Each stage is written as Parquet
and read again by the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import exact_dedup, mixing, near_dedup, queries, subwords, toxicity
from tillpoint.llm.rows import materialise, pack, unpack


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a lexicon learned from the labels does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_lexicon(spark, docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixing.mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text.

    ``restored`` tells whether the ids decode to the text again.
    """
    ranks = subwords.read_ranks(queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = pack(docs, text=F.coalesce(docs["text"], F.lit(""))).withColumn(
        "ids", subwords.encode(F.col("text"), ranks))
    checked = encoded.withColumns({
        "n_tokens": F.size("ids").cast("long"),
        "restored": subwords.decode(F.col("ids"), ranks) == F.col("text").cast("binary")})
    return unpack(checked, "ids", "n_tokens", "restored").drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, data_dir), f"stage-{name}")
    return docs
