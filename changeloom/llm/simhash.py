"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

Any two fingerprints within the bound agree, or nearly agree, on at least one
part of their bits. Bits that go together are put into one part; how many
differing bits each part must allow for is chosen by dynamic programming on
the number of candidates expected from statistics of all fingerprints.
Fingerprints that share a part with the allowed bits masked out meet in one
bucket, where their full distance is verified. A crowded bucket is split by the
same principle: the bits outside its part make further parts, one more than the
bound, so that any two of its fingerprints within the bound also agree on one of them.

Defined results for odd input: texts without words, NULL included, have
fingerprint zero and are linked like others. Rows that share an id are one
document. Rows without an id are never linked to by others' ids: their
``component_id`` is that of the smallest id in reach, or NULL.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.common import stored, table
from changeloom.llm.components import connected_components

BITS = 64
SEED = 42
#: Relative costs of sending one more row to a bucket and of comparing one pair there.
ROW_COST, PAIR_COST = 100.0, 1.0
#: A bucket with more fingerprints than this is split by further bits.
CROWDED = 20_000
#: Pairs found in a bucket are merged after so many.
MERGE_AT = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over word shingles; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(w), SEED) for w in windows), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.record_batch([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, fingerprint long")


def _bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many both of two bits are set, for all pairs of bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            for part in np.array_split(raw, len(raw) // 65536 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                together += (bits.T @ bits).astype(np.int64)
        yield pa.record_batch([pa.array(range(BITS * BITS), pa.int32()), pa.array(together.ravel())], ["at", "n"])

    sums = values.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for at, n in sums:
        together[at] = n
    return values.count(), together.reshape(BITS, BITS)


def _parts(correlation: np.ndarray, n: int) -> list[list[int]]:
    """Bits in ``n`` parts of similar size, each grown around bits that go together."""
    free, parts = set(range(BITS)), []
    for k in range(n, 0, -1):
        part = [max(free, key=lambda b: (sum(correlation[b, c] for c in free), -b))]
        free.remove(part[0])
        while len(part) < (len(free) + len(part)) // k:
            best = max(free, key=lambda b: (sum(correlation[b, c] for c in part), -b))
            part.append(best)
            free.remove(best)
        parts.append(sorted(part))
    return parts


def _within(mean: float, variance: float, width: int, most: int) -> float:
    """Chance that two fingerprints differ in at most ``most`` of ``width`` bits: a beta-binomial of these moments."""
    p = min(max(mean / width, 1e-9), 1 - 1e-9)
    excess = variance / (width * p * (1 - p))
    rho = min(max((excess - 1) / max(width - 1, 1), 1e-6), 0.99)
    a, b = p * (1 - rho) / rho, (1 - p) * (1 - rho) / rho
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return min(1.0, sum(math.comb(width, k) * math.exp(beta(k + a, width - k + b) - beta(a, b)) for k in range(most + 1)))


def plan_masks(count: int, together: np.ndarray, bound: int) -> list[int]:
    """Masks of which any two fingerprints within ``bound`` bits agree on at least one.

    With m parts, thresholds that sum to ``bound`` - m + 1 suffice: if every
    part exceeded its own, the total would exceed the bound. A part with
    threshold t gives one mask for each way to leave out t of its bits; a
    threshold of -1 leaves the part out.
    """
    n = max(count, 1)
    p = np.diag(together) / n
    both = together / n
    cov = both - np.outer(p, p)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    differ = 2 * p * (1 - p)
    # Chance that two random fingerprints differ in both of two bits.
    neither, first = 1 - p[:, None] - p[None, :] + both, p[:, None] - both
    both_differ = 2 * (both * neither + first * first.T)
    np.fill_diagonal(both_differ, differ)
    best: tuple[float, list[list[int]], list[int]] = (math.inf, [], [])
    for m in range(1, bound + 2):
        parts = _parts(np.abs(cov) / np.outer(spread, spread), m)
        costs = []
        for part in parts:
            mean, square = differ[part].sum(), both_differ[np.ix_(part, part)].sum()
            costs.append({-1: 0.0} | {t: ROW_COST * n * math.comb(len(part), t)
                         + PAIR_COST * n * n / 2 * _within(mean, square - mean * mean, len(part), t)
                         for t in range(bound + 1)})
        # table[s]: the cheapest thresholds of the parts so far that sum to s.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            after: dict[int, tuple[float, list[int]]] = {}
            for total, (paid, chosen) in plans.items():
                for t, more in cost.items():
                    if paid + more < after.get(total + t, (math.inf,))[0]:
                        after[total + t] = (paid + more, [*chosen, t])
            plans = after
        paid, chosen = plans[bound - m + 1]
        if paid < best[0]:
            best = (paid, parts, chosen)
    return [sum(1 << b for b in part if b not in left) for part, t in zip(*best[1:], strict=True)
            if t >= 0 for left in combinations(part, t)]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is the first member's position."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
    return labels


def _links(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of sorted buckets, each with the smallest node that verified links lead to, where that is another."""
    ids, at = np.unique(nodes, return_inverse=True)
    values = values.view(np.uint64)
    labels, a, b, waiting = np.arange(len(ids)), [], [], 0
    left, step = np.arange(len(keys)), 1
    while len(left := left[left + step < len(keys)]) and len(left := left[keys[left] == keys[left + step]]):
        near = left[np.bitwise_count(values[left] ^ values[left + step]) <= bound]
        a.append(at[near])
        b.append(at[near + step])
        waiting += len(near)
        if waiting >= MERGE_AT:
            labels, a, b, waiting = _merge(labels, np.concatenate(a), np.concatenate(b)), [], [], 0
        step += 1
    if waiting:
        labels = _merge(labels, np.concatenate(a), np.concatenate(b))
    moved = labels != np.arange(len(ids))
    return ids[moved], ids[labels[moved]]


def finer_masks(mask: int, bound: int) -> list[int]:
    """``mask`` with each of ``bound`` + 1 parts of the other bits; fingerprints within the bound that agree on it agree on one of these."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i::bound + 1]) for i in range(bound + 1)]


def near_links(values: DataFrame, masks: list[int], bound: int, crowded: int = CROWDED) -> DataFrame:
    """Edges that connect all ``node``s whose ``fingerprint``s are linked, without listing every pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            # The last bucket may go on in the next batch.
            others = np.flatnonzero(held[0] != held[0][-1]) if len(held[0]) else []
            if len(others):
                end = others[-1] + 1
                a, b = _links(*(x[:end] for x in held), bound)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
                held = [x[end:] for x in held]
        a, b = _links(*held, bound)
        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def signed(of: list[int]) -> Column:
        return F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in of])

    def bucket(mask: str) -> Column:
        return F.xxhash64(mask, F.col("fingerprint").bitwiseAND(F.col(mask))).alias("key")

    keyed = values.select("fingerprint", "node", F.posexplode(signed(masks)).alias("at", "mask")).select(
        bucket("mask"), "fingerprint", "node", "at")
    full = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("key"), "simhash-crowded")
    if not full.isEmpty():
        finer = F.get(F.array(*(signed(finer_masks(m, bound)) for m in masks)), F.col("at"))
        split = keyed.join(full, "key", "left_semi").select("fingerprint", "node", F.explode(finer).alias("mask"))
        keyed = keyed.join(full, "key", "left_anti").drop("at").union(split.select(bucket("mask"), "fingerprint", "node"))
    return keyed.select("key", "fingerprint", "node").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, bound: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to, for every row."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash-prints")
    # Equal fingerprints are one node, named by its smallest id.
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    named = nodes.where("node IS NOT NULL")
    masks = plan_masks(*_bit_statistics(named.select("fingerprint")), bound)
    links = stored(near_links(named, masks, bound), "simhash-links")
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every group of near duplicates; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col)
    gone = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col))
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
