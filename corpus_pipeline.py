"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm import bpe, lines, mixture, quality, simhash
from changeloom.llm.common import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that repeat an earlier line go, and documents of which nothing else is left."""
    return lines.remove_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_per_group(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small sources are repeated, up to twice, to even out the mixture."""
    return mixture.mix_documents(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("simhash near-dedup", near_deduplication),
    ("source mixture", source_mixture),
    ("bpe encoding", token_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
