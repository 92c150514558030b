"""Removal of long passages that an earlier document also holds.

A window is a run of consecutive words. Windows that follow each other mostly
share their minimiser, the smallest hash among the short word runs inside
them, so a stretch of them travels as one packed string to the bucket of that
minimiser. Equal windows have equal minimisers and meet there, where sorting
word runs of doubling length tells exactly which windows are equal. Buckets
that only one document fills are never sent.

Defined results for odd input: NULL texts have no words; texts shorter than a
window stay whole; rows that share an id do not take passages from each other;
rows without an id stay whole and take nothing from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import SPAN, map_rows, table

#: Words in the runs whose smallest hash names a bucket.
RUN = 8
#: A bucket with more stretches than this is split into one bucket for each window.
MOST_STRETCHES = 10_000
#: Words that a task sorts at once; one bucket may exceed it.
SORT_AT = 1 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def stretches(words: list[bytes], window: int) -> list[tuple[int, int, int]]:
    """(bucket, first window, end) of the runs of windows that share a minimiser."""
    if len(words) < window:
        return []
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    run, n = min(RUN, window), len(words)
    mixed = np.zeros(n - run + 1, np.uint64)
    for k in range(run):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n - run + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = _smallest(mixed ^ (mixed >> np.uint64(32)), window - run + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
    buckets = least.view(np.int64)[starts[:-1]]
    return list(zip(buckets.tolist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True))


def _pair_ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal pairs get equal numbers."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def earlier_windows(pieces: list[bytes], owners: np.ndarray, window: int) -> list[list[dict]]:
    """Per piece, the runs of windows that a piece with a smaller owner also holds."""
    words = [piece.split(b" ") for piece in pieces]
    sizes = np.array([len(w) for w in words])
    ranks = pa.array([x for w in words for x in w], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    width = 1
    while 2 * width <= window:
        ranks = _pair_ranks(ranks[:-width], ranks[width:])
        width *= 2
    if width < window:
        ranks = _pair_ranks(ranks[:len(ranks) - (window - width)], ranks[window - width:])
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)[:len(ranks)]
    inside = np.arange(len(ranks)) + window <= ends[piece]
    at, piece = np.flatnonzero(inside), piece[inside]
    first = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, ranks[at], owners[piece])
    earlier = first[ranks[at]] < owners[piece]
    found: list[list[dict]] = [[] for _ in pieces]
    begins = ends - sizes
    for i, p in zip(at[earlier].tolist(), piece[earlier].tolist(), strict=True):
        start = i - int(begins[p])
        if found[p] and found[p][-1]["end"] == start:
            found[p][-1]["end"] += 1
        else:
            found[p].append({"start": start, "end": start + 1})
    return found


def _sorted_buckets(copies: DataFrame, window: int) -> DataFrame:
    """``piece_id``, ``owner`` and ``runs`` for the pieces of all buckets."""
    names = ["piece_id", "owner", "runs"]

    def result(held: list[tuple]) -> pa.RecordBatch:
        owners = np.array([x[2] for x in held], np.int64)
        runs = earlier_windows([x[3] for x in held], owners, window)
        return pa.record_batch([pa.array([x[1] for x in held], pa.binary()), pa.array(owners),
                                pa.array(runs, pa.list_(SPAN))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.to_pydict().values(), strict=True):
                if size >= SORT_AT and row[0] != held[-1][0]:
                    yield result(held)
                    held, size = [], 0
                held.append(row)
                size += row[3].count(b" ") + 1
        if held:
            yield result(held)

    return (copies.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "piece_id", "owner", "piece")
            .mapInArrow(run, "piece_id binary, owner long, runs array<struct<start:int,end:int>>"))


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int = 50,
                             most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if it lies in a window that also starts in a document with a
    smaller id. Windows are judged on the input, not on what is left.
    """
    def pack(key: bytes, doc_id: int, text: bytes) -> Iterator[tuple]:
        yield key, doc_id, zstandard.compress(b" ".join(text.split()), 3)

    def cut(key: bytes, doc_id: int, packed: bytes) -> Iterator[tuple]:
        words = zstandard.decompress(packed).split() if doc_id is not None else []
        for bucket, start, end in stretches(words, window):
            yield key, doc_id, bucket, start, end

    def pieces_of(key: bytes, doc_id: int, packed: bytes, wanted: list[dict]) -> Iterator[tuple]:
        words = zstandard.decompress(packed).split()
        for x in wanted:
            ends = range(x["start"] + 1, x["end"] + 1) if x["crowded"] else [x["end"]]
            start = x["start"]
            for end in ends:
                piece = b" ".join(words[start:end + window - 1])
                bucket = xxhash.xxh64_intdigest(piece) - (1 << 63) if x["crowded"] else x["bucket"]
                yield key, doc_id, start, end, bucket, hashlib.md5(piece).digest(), piece
                start = end

    def keep(doc_id: int, packed: bytes, spans: list[dict] | None) -> Iterator[tuple]:
        words = zstandard.decompress(packed).split()
        gone = np.zeros(len(words) + 1, np.int64)
        for x in spans or []:
            gone[x["start"]] += 1
            gone[x["end"]] -= 1
        left = np.cumsum(gone[:-1]) == 0
        kept = b" ".join(w for w, stays in zip(words, left.tolist(), strict=True) if stays)
        yield doc_id, len(words), len(words) - int(left.sum()), kept

    text = F.coalesce(F.col(text_col), F.lit(""))
    # Only keys of rows with an id start with the mark, so no text can stand for an id and a text.
    marked_id = F.coalesce(F.concat(F.lit("#"), F.col(id_col).cast("string")), F.lit(""))
    key = F.unhex(F.md5(F.concat(marked_id, F.lit("\n"), text).cast("binary")))
    # The only shuffle of whole texts, compressed; the steps below read it again.
    packed = map_rows(docs.select(key.alias("key"), F.col(id_col).cast("long").alias("doc_id"), text.cast("binary")),
                      "key binary, doc_id long, packed binary", pack).where("key IS NOT NULL").repartition("key")
    found = map_rows(packed, "key binary, doc_id long, bucket long, start int, end int", cut)
    shared = (found.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("bucket", (F.col("n") > most_stretches).alias("crowded")))
    wanted = found.join(shared, "bucket").groupBy("key").agg(
        F.collect_list(F.struct("bucket", "start", "end", "crowded")).alias("wanted"))
    pieces = map_rows(packed.join(wanted, "key").select("key", "doc_id", "packed", "wanted"),
                      "key binary, doc_id long, start int, end int, bucket long, piece_id binary, piece binary", pieces_of)
    # Equal pieces are sorted once, for the smallest id; all others lose the whole piece.
    copies = pieces.groupBy("bucket", "piece_id", "piece").agg(F.min("doc_id").alias("owner"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end")))
    runs = F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("runs"))
    spans = (pieces.drop("piece", "bucket").join(_sorted_buckets(copies, window), "piece_id")
             .select("key", "start", F.explode(runs).alias("run"))
             .groupBy("key").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("run.start")).alias("start"),
                 (F.col("start") + F.col("run.end") + window - 1).alias("end"))).alias("spans")))
    return map_rows(packed.join(spans, "key", "left").select("doc_id", "packed", "spans"),
                    "doc_id long, n_words long, n_removed long, kept binary", keep).withColumn(
                        "kept", F.col("kept").cast("string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that earlier ones hold."""
    found = remove_repeated_passages(table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
