"""Sharding by weighted rendezvous hashing of record keys.

Every shard draws a score for every key and the best score wins. A key's
shard thus depends on the key and the shard weights alone, and a further
shard only takes the keys for which its own score is the best.

Defined results for odd input: NULL keys form one key; rows that share a key
share a shard and get slots of their own, in the order of a hash of their
other columns. Maps and variants have no hash: rows that differ in nothing else
get their slots in any order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.common import table

#: Slots are counted in this many blocks per shard, so that a shard of any size is numbered by many tasks.
SLOT_BLOCKS = 4096


def _score(key: Column, shard: int, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of them falls on a shard in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / float(weight)


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, gapless from 0.

    Input columns of these two names are replaced.
    """
    packed = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    placed = packed.select("row", "key", rendezvous(F.col("key"), weights).alias("shard"),
                           F.pmod(F.xxhash64("key", F.lit(-1)), F.lit(SLOT_BLOCKS)).alias("block"))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    hashed = [F.col("row")[f.name] for f in rows.schema if not re.search(r"\b(map<|variant\b)", f.dataType.simpleString())]
    within = Window.partitionBy("shard", "block").orderBy("key", F.xxhash64(*hashed))
    numbered = placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("shard", "slot")]
    return numbered.select(*kept, F.col("shard"), (F.col("start") + F.col("place")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, written by many tasks each."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = assign_shards(sized, "doc_id", [1.0] * n_shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous(F.col("doc_id"), [1.0] * (n_shards + 1)).alias("grown_shard"))
