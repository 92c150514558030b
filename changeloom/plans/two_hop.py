"""The join of both member mirrors, brought up to date by what the mirrors received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.plans.compare import two_hop_state
from changeloom.sinks.keyed import KeyedTable
from changeloom.sinks.runs import mark, marks

CHANGED_SCHEMA = "id BIGINT, change STRING, uid INT, name STRING, age INT"


class TwoHopJoin:
    """A keyed table at ``path`` with the join of two mirror tables on id.

    Every refresh looks only at ids that a mirror received changes for since
    the last one, and writes only joined rows that differ. Which batches of
    the mirrors it has read is noted when it is complete; one that failed
    halfway is done again.
    """

    def __init__(self, spark: SparkSession, path: str, left: KeyedTable, right: KeyedTable):
        self.spark, self.path, self.left, self.right = spark, path.rstrip("/"), left, right
        self.joined = KeyedTable(spark, f"{self.path}/joined", "id BIGINT, uid INT, name STRING, age INT", ["id"],
                                 ["uid", "name", "age"], seq_type="bigint")
        self.joined.initialize()

    def refresh(self) -> DataFrame:
        """Apply what is new in the mirrors; the joined rows that changed, with their new values."""
        done = sorted(tuple(map(int, name.split("_"))) for name in marks(self.spark, f"{self.path}/read"))
        run, *read = done[-1] if done else (-1, None, None)
        run, upto = run + 1, [side.last_batch() for side in (self.left, self.right)]
        now = two_hop_state(self.left.read(), self.right.read())
        before = self.joined.state(run).where("NOT _deleted").select("id", "uid", "name", "age")
        if done:
            touched = None
            for side, since in zip((self.left, self.right), read):
                ids = side.changes().where(F.col("batch") > since).select(F.col("id").cast("long").alias("id"))
                touched = ids if touched is None else touched.union(ids)
            touched = touched.distinct().persist()
            now, before = (x.join(touched, "id", "left_semi") for x in (now, before))
        row = F.struct("uid", "name", "age")
        both = now.select("id", row.alias("now")).join(before.select("id", row.alias("before")), "id", "full").where(
            ~F.col("now").eqNullSafe(F.col("before")))
        change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
        both.select("id", change.alias("change"), "now.*").write.mode("overwrite").parquet(f"{self.path}/changed/run={run}")
        changed = self.spark.read.schema(CHANGED_SCHEMA).parquet(f"{self.path}/changed/run={run}")
        self.joined.merge(changed.select("id", "uid", "name", "age", F.lit(run).cast("long").alias("_seq"),
                                         (F.col("change") == "delete").alias("_deleted")), run)
        mark(self.spark, f"{self.path}/read", f"{run}_{upto[0]}_{upto[1]}")
        return changed
