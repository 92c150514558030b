"""A keyed target table maintained by upserts and deletes.

Every micro-batch adds its changes as a folder of its own, which a replay of
that batch replaces; nothing else is ever rewritten, so a write that fails
halfway loses no row. Reading takes the latest change per key over the
starting rows and all batches. The changes of a streaming query with a new
checkpoint count as later than those of all queries before it, so a topic can
be replayed into a table that already holds it. From time to time the rows so far are written
to a new folder, and readers go on from there. Older folders are no longer
read to build the table and may be removed by whoever looks after the storage.

An update sets the declared value columns and keeps the other columns
(``extra``) of a row that was there from the start, like ``UPDATE ... SET`` on
a database table; a removal drops them for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.sinks.runs import RUN, batch_number, marks

# Log position of a change: offset, before (0) or after (1) image, partition.
SEQ_TYPE = "struct<kafka_offset: bigint, image_seq: int, kafka_partition: int>"


class KeyedTable:
    """A keyed table at ``path`` whose rows have the DDL ``schema``.

    ``keys`` identify a row, ``values`` are set by changes and ``extra``
    columns belong to the table alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], values: Sequence[str],
                 extra: Sequence[str] = (), seq_type: str = SEQ_TYPE, compact_every: int = 1000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = f"{schema}, _seq {seq_type}, _deleted BOOLEAN, _run BIGINT"
        self.keys, self.values, self.extra = list(keys), list(values), list(extra)
        self.compact_every = compact_every

    def _compacted(self) -> int | None:
        """The last batch in the newest finished rows folder; None if there is no table yet."""
        jvm = self.spark.sparkContext._jvm
        finished = jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows/upto=*/_SUCCESS")
        found = finished.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished)
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=None)

    def initialize(self, rows: DataFrame | None = None) -> None:
        """Create the table from existing rows, or empty; a table that is there already stays as it is."""
        if self._compacted() is not None:
            return
        nothing = self.spark.createDataFrame([], self.schema)
        nothing.write.mode("overwrite").parquet(f"{self.path}/changes/batch=-1")
        start = nothing if rows is None else nothing.unionByName(rows, allowMissingColumns=True).fillna(
            False, ["_deleted"])
        start.write.mode("overwrite").parquet(f"{self.path}/rows/upto=-1")

    def number(self, batch_id: int, query: str | None = None) -> int:
        """The number under which to merge a batch of the streaming query that runs, or of the one given."""
        return batch_number(self.spark, self.path, batch_id, query)

    def last_batch(self) -> int:
        """Number of the last batch merged; -1 before the first."""
        return max(int(name.split("=")[1]) for name in marks(self.spark, f"{self.path}/changes") if "=" in name)

    def changes(self, before: int | None = None) -> DataFrame:
        """All changes as they came, with their ``batch``; only those before a batch if it is given."""
        found = self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(f"{self.path}/changes").withColumn(
            "_run", F.floor(F.col("batch") / RUN))
        return found if before is None else found.where(F.col("batch") < before)

    def state(self, before: int | None = None) -> DataFrame:
        """The last row of every key with its ``_seq``; removed keys are marked ``_deleted``."""
        upto = self._compacted()
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/rows/upto={upto}")
        later = self.changes(before).where(F.col("batch") > upto).drop("batch")
        # Starting rows have no position and so order before every change.
        last = F.max_by(F.struct(*self.values, "_seq", "_deleted", "_run"), F.struct("_run", "_seq")).alias("_last")
        # Only starting rows fill the extra columns, and NULLs order first.
        kept = [F.max(F.struct(*self.extra)).alias("_extra")] if self.extra else []
        found = rows.unionByName(later).groupBy(*self.keys).agg(last, F.bool_or("_deleted").alias("_removed"), *kept)
        return found.select(*self.keys, *(F.col(f"_last.{c}") for c in self.values),
                            *(F.when(~F.col("_removed"), F.col(f"_extra.{c}")).alias(c) for c in self.extra),
                            "_last._seq", "_last._deleted", "_last._run")

    def read(self) -> DataFrame:
        """Live rows: keys, values and extra columns."""
        return self.state().where(~F.col("_deleted")).select(*self.keys, *self.values, *self.extra)

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Add a numbered batch of changes: ``keys``, ``values``, ``_seq`` (orderable) and ``_deleted``.

        A change may come more than once. An update in place must not also
        come as a removal, which would drop the extra columns.
        """
        if batch % RUN and batch % RUN % self.compact_every == 0:
            self.compact(batch - 1)
        changes.select(*self.keys, *self.values, "_seq", "_deleted").write.mode("overwrite").parquet(
            f"{self.path}/changes/batch={batch}")

    def compact(self, upto: int) -> None:
        """Write the rows as of a finished batch to a folder that reading then starts from."""
        if self._compacted() < upto:
            self.state(upto + 1).write.mode("overwrite").parquet(f"{self.path}/rows/upto={upto}")
