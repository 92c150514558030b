"""Ordered scans within a key that stay balanced when one key is hot.

Questions like "what was this key's previous row?" or "what is the largest
source time seen so far for this key?" are window functions partitioned by
the key. A plain ``Window.partitionBy(key)`` sends every row of a key to one
task, so a key holding a third of the data would hold a third of the job.

Here the ordered sequence of each key is cut into *chunks*: contiguous
ranges of the order, named by a column that grows with the order (for
example ``kafka_offset`` divided by a fixed span). The scan runs in two
levels:

1. a window partitioned by ``(key, chunk)`` computes each row's value within
   its chunk, and an aggregation summarises each chunk to one row;
2. a window over the chunk summaries of each key (one row per chunk, so
   small even for a hot key) gives the value carried into each chunk, which
   is joined back on ``(key, chunk)`` and combined with the in-chunk value.

Every shuffle is keyed on ``(key, chunk)`` or runs over chunk summaries, so a
hot key spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.session import checkpoint_root

# Default chunk span for scans ordered by Kafka offset: at most this many
# offsets of one partition, hence at most twice as many changelog rows of one
# key, share a window partition.
OFFSET_CHUNK = 1 << 18


def offset_chunk(offset_col: str = "kafka_offset", span: int = OFFSET_CHUNK) -> Column:
    return F.floor(F.col(offset_col) / F.lit(span)).cast("long")


@dataclass(frozen=True)
class Carry:
    """One carried value.

    ``mode`` is ``"last"`` (the nearest non-null ``value`` in scan order),
    ``"max"`` or ``"min"`` (running extremum). ``inclusive`` counts the current
    row; otherwise only rows strictly before it. ``reverse`` scans from the end
    of the key's order, so ``"last"`` becomes the next non-null value.
    """

    value: Column
    out: str
    mode: str = "last"
    inclusive: bool = False
    reverse: bool = False


def _order(order: list[Column], reverse: bool) -> list[Column]:
    return [c.desc_nulls_first() if reverse else c.asc_nulls_last() for c in order]


def carry(df: DataFrame, keys: list[str], chunk: str, order: list[Column],
          carries: list[Carry]) -> DataFrame:
    """Add one column per :class:`Carry`, computed per key in ``order``.

    ``chunk`` names a column that is constant on contiguous runs of the order
    within a key and increases with it.

    The input is shuffled once, on ``(key, chunk)``: in-chunk values and chunk
    summaries are windows over that partitioning, summaries collapse to one
    row per chunk without another exchange, and the carried-in values join
    back on the same partitioning.
    """
    if not carries:
        return df
    part = [*keys, chunk]
    whole = Window.partitionBy(*part)
    local_cols, summary_cols, entry_cols, final_cols = [], [], [], []
    for i, c in enumerate(carries):
        w = (Window.partitionBy(*part).orderBy(*_order(order, c.reverse))
             .rowsBetween(Window.unboundedPreceding, 0 if c.inclusive else -1))
        w_full = (Window.partitionBy(*part).orderBy(*_order(order, False))
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        wc = (Window.partitionBy(*keys).orderBy(F.col(chunk).desc() if c.reverse else F.col(chunk).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
        loc, summ, ent = f"_loc{i}", f"_sum{i}", f"_ent{i}"
        if c.mode == "last":
            local_cols.append(F.last(c.value, ignorenulls=True).over(w).alias(loc))
            # The value a chunk hands to the chunks after it in scan order.
            edge = F.first if c.reverse else F.last
            summary_cols.append(edge(c.value, ignorenulls=True).over(w_full).alias(summ))
            entry_cols.append(F.last(F.col(summ), ignorenulls=True).over(wc).alias(ent))
            final_cols.append(F.coalesce(F.col(loc), F.col(ent)).alias(c.out))
        elif c.mode in ("max", "min"):
            fn = F.max if c.mode == "max" else F.min
            combine = F.greatest if c.mode == "max" else F.least
            local_cols.append(fn(c.value).over(w).alias(loc))
            summary_cols.append(fn(c.value).over(whole).alias(summ))
            entry_cols.append(fn(F.col(summ)).over(wc).alias(ent))
            final_cols.append(combine(F.col(loc), F.col(ent)).alias(c.out))
        else:
            raise ValueError(f"unknown carry mode {c.mode!r}")

    # Materialised once (reliable checkpoint): the summaries and the join back
    # both read it, so nothing upstream is computed twice.
    checkpoint_root(df.sparkSession)
    scanned = df.repartition(*part).select("*", *local_cols, *summary_cols).checkpoint()
    summaries = scanned.groupBy(*part).agg(*[F.first(f"_sum{i}").alias(f"_sum{i}") for i in range(len(carries))])
    entries = summaries.select(*part, *entry_cols)
    return _join_chunks(scanned, entries, part).select(*df.columns, *final_cols)


def _join_chunks(rows: DataFrame, chunks: DataFrame, part: list[str]) -> DataFrame:
    """``rows`` with the columns of their chunk; NULL is a key like any other."""
    named = chunks.withColumnsRenamed({c: f"_of_{c}" for c in part})
    same = [rows[c].eqNullSafe(named[f"_of_{c}"]) for c in part]
    return rows.join(named, same, "left").drop(*(f"_of_{c}" for c in part))


def rank_in_key(df: DataFrame, keys: list[str], chunk: str, order: list[Column], out: str) -> DataFrame:
    """A 1-based position of each row in its key's order, balanced like :func:`carry`.

    Positions are strictly increasing with the order and dense within a key.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(*_order(order, False))
    wc = Window.partitionBy(*keys).orderBy(F.col(chunk)).rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(df.sparkSession)
    local = df.repartition(*part).select("*", F.row_number().over(w).alias("_rank_local"),
                                         F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_chunk_rows")
                                         ).checkpoint()
    sizes = local.groupBy(*part).agg(F.first("_chunk_rows").alias("_chunk_rows"))
    bases = sizes.select(*part, F.coalesce(F.sum("_chunk_rows").over(wc), F.lit(0)).alias("_base"))
    joined = _join_chunks(local, bases, part)
    return joined.select(*df.columns, (F.col("_base") + F.col("_rank_local")).cast("long").alias(out))
