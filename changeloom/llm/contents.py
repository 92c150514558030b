"""Exact deduplication by sorting whole texts.

A sample of the texts gives splitters that cut the sorted order into buckets
of similar size. Each bucket is sorted on the whole normalised text, so equal
texts lie side by side and comparing each row with the one before it finds
them. Where one stretch of the order is so common that several splitters fall
on it, its rows are dealt over as many sort tasks by id, and the runs found
there are merged by digest.

Defined results for odd input: a NULL text equals an empty one. Rows that
repeat both text and id are copies of one record, of which one is kept. An
empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.common import stored, table

#: Splitters compare this many leading characters; rows that agree on them share a bucket.
SPLITTER_CHARS = 64
#: Sampled rows for each bucket.
SAMPLE_PER_BUCKET = 20
#: Bytes of text in a bucket, on average at most.
BUCKET_BYTES = 1 << 26


def normalise(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _splitters(texts: DataFrame, rows: int, buckets: int) -> Counter:
    """Quantiles of a sample of leading characters, with how many quantiles fall on each."""
    share = min(1.0, SAMPLE_PER_BUCKET * buckets / max(rows, 1))
    head = F.substring("text", 1, SPLITTER_CHARS)
    sample = sorted(row[0] for row in texts.select(normalise(head)).sample(share, seed=7).toLocalIterator())
    return Counter(sample[len(sample) * i // buckets] for i in range(1, buckets)) if sample else Counter()


def _position(value: Column, ordered: list[str]) -> Column:
    """How many of the ordered splitters are at most ``value``, by binary search."""
    if not ordered:
        return F.lit(0)
    splitters, steps = F.lit(ordered), [1 << k for k in reversed(range(len(ordered).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(splitters, at + step - 1) <= value, at + step).otherwise(at))


def duplicate_groups(rows: DataFrame, id_col: str, text_col: str, keep: str = "smallest",
                     buckets: int | None = None) -> DataFrame:
    """Per row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Of rows with equal normalised texts, the one with the smallest (or
    largest) id is kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    spark = rows.sparkSession
    texts = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size or 0) // BUCKET_BYTES)
    splitters = _splitters(texts, n_rows, buckets or 2 * tasks)
    ordered = sorted(splitters)
    # Rows at or after a splitter that took several quantiles are spread over as many tasks.
    spread = F.lit([1] + [splitters[x] for x in ordered])
    dealt = (texts.select("id", normalise(F.col("text")).alias("text"))
             .withColumn("bucket", _position(F.substring("text", 1, SPLITTER_CHARS), ordered))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.get(spread, F.col("bucket"))))
             .repartition(tasks, "bucket", "part"))
    order = Window.partitionBy("bucket", "part").orderBy("text", "id")
    same_text = F.coalesce(F.col("text") == F.lag("text").over(order), F.lit(False))
    compared = dealt.select(
        "id", "bucket", "part", "text", same_text.alias("same"),
        (same_text & F.col("id").eqNullSafe(F.lag("id").over(order))).alias("again"))
    # A run starts where a text differs from the one before it.
    runs_so_far = F.count_if(~F.col("same")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    compared = stored(compared.select(
        "id", "bucket", "part", "again", runs_so_far.alias("run"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "content-order")
    best = F.min if keep == "smallest" else F.max
    runs = compared.groupBy("bucket", "part", "run", "text_sha256").agg(
        best("id").alias("keep_id"), F.count("*").alias("n"))
    groups = runs.groupBy("bucket", "text_sha256").agg(
        best("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # Rows look their group up by run, so that the copies of a very common text stay dealt over many tasks.
    found = runs.select("bucket", "part", "run", "text_sha256").join(groups, ["bucket", "text_sha256"])
    return compared.drop("text_sha256").join(found, ["bucket", "part", "run"]).select(
        "id", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with an equal text is kept: the one with the largest id."""
    found = duplicate_groups(table(spark, folder, "documents"), "doc_id", "text", keep="largest")
    return found.withColumnRenamed("id", "doc_id")
