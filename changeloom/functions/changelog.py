"""Expansion of decoded change events into changelog rows.

``c`` and ``r`` give ``+I`` from the after image; ``u`` gives ``-U`` from the
before image then ``+U`` from the after image; ``d`` gives ``-D`` from the
before image. Both rows of an update carry that event's source time.
``image_seq`` is 0 for a before image and 1 for an after image, so within a
key the changelog is ordered by ``(kafka_offset, image_seq)``.

A row "addresses" the key of its image. An update that changes the key
retracts the old key (``-U``) and writes the new one (``+U``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.spec import FeedSpec

KINDS = ("+I", "-U", "+U", "-D")
WRITE_KINDS = ("+I", "+U")


def to_changelog(valid_events: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Changelog rows: ``kind``, the declared columns, ``source_time``,
    ``kafka_partition``, ``kafka_offset``, ``image_seq``, then ``extra``
    record columns (for example ``topic`` or ``op``).

    ``same_key_update`` is true on the ``-U`` half of an update whose after image
    keeps the same key, so record-level consumers can tell a plain update from
    a key change.
    """
    names = spec.column_names
    key = spec.key

    def image_row(kind, image, seq):
        return F.struct(F.lit(kind).alias("kind"), F.lit(seq).alias("image_seq"),
                        *[F.col(f"{image}.{n}").alias(n) for n in names])

    before_kind = F.when(F.col("op") == "u", "-U").when(F.col("op") == "d", "-D")
    rows = F.array(
        F.when(F.col("op").isin("u", "d"),
               image_row("-D", "before", 0).withField("kind", before_kind)),
        F.when(F.col("op").isin("c", "r"), image_row("+I", "after", 1))
        .when(F.col("op") == "u", image_row("+U", "after", 1)),
    )
    exploded = valid_events.select(
        F.inline(F.filter(rows, lambda r: r.isNotNull())),
        "source_time", "kafka_partition", "kafka_offset",
        (F.col("op") == "u").alias("_is_update"),
        F.col(f"after.{key}").alias("_after_key"),
        *extra,
    )
    return exploded.select(
        "kind", *names, "source_time", "kafka_partition", "kafka_offset",
        F.col("image_seq").cast("int").alias("image_seq"),
        (F.col("_is_update") & (F.col("kind") == "-U") & (F.col("_after_key") == F.col(key)))
        .alias("same_key_update"),
        *extra,
    )


def is_write(kind_col: str = "kind"):
    return F.col(kind_col).isin(*WRITE_KINDS)
