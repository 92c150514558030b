"""Accounts and balances per owner, kept up to date while accounts change hands.

A batch looks only at the accounts it changes. It compares each one's owner
and balance before the batch with those after it, and writes the difference to
the totals of both owners. Totals are the sums of what all batches wrote, and
a replayed batch replaces its own part. Which change of an account is its last
is told by source position, so the order in which records arrive, and how often,
makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.changelog import WRITE_KINDS, to_changelog
from changeloom.functions.envelope import decode, to_persist, valid
from changeloom.plans import feeds
from changeloom.plans.accounts import ACCOUNTS, ACCOUNTS_ARCHIVE, source_place
from changeloom.session import new_work_dir
from changeloom.sinks.keyed import KeyedTable
from changeloom.sources.topics import stream_archive
from changeloom.streaming.replication import Trigger, write_quarantine

PLACE = ("struct<source_file: string, source_pos: bigint, source_row: bigint, not_delete: boolean, kafka_partition: int, "
         "kafka_offset: bigint, image_seq: int>")
TOTALS_SCHEMA = "uid BIGINT, accounts BIGINT, with_balance BIGINT, total DECIMAL(38,0)"


class OwnerBalances:
    """Totals per owner under ``work``; an instance is the ``foreachBatch`` function for raw account records."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work
        self.accounts = KeyedTable(spark, f"{work}/accounts", "id BIGINT, uid BIGINT, balance BIGINT", ["id"], ["uid", "balance"], seq_type=PLACE)
        self.accounts.initialize()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = self.accounts.number(batch_id)
        found = to_persist(decode(batch, ACCOUNTS), "source_file", "source_pos", "source_row").persist()
        write_quarantine(found, f"{self.work}/quarantine", number)
        log = to_changelog(valid(found).withColumn("place", source_place(F.col("op"))), ACCOUNTS, ("place",))
        self.accounts.merge(log.select("id", "uid", "balance", F.struct("place.*", "image_seq").alias("_seq"),
                                       (~F.col("kind").isin(*WRITE_KINDS)).alias("_deleted")), number)
        touched = self.accounts.changes(number + 1).where(F.col("batch") == number).select("id").distinct()
        was, now = (self.accounts.state(upto).join(touched, "id", "left_semi").where("NOT _deleted").select(
            "uid", "balance", F.lit(sign).alias("sign")) for upto, sign in ((number, -1), (number + 1, 1)))
        self._summed(was.union(now).select(
            "uid", F.col("sign").cast("long").alias("accounts"), F.when(F.col("balance").isNull(), 0).otherwise(F.col("sign")).cast("long").alias("with_balance"),
            (F.coalesce("balance", F.lit(0)).cast("decimal(20,0)") * F.col("sign")).alias("total"))).write.mode(
            "overwrite").parquet(f"{self.work}/totals/batch={number}")
        found.unpersist()

    def _summed(self, steps: DataFrame) -> DataFrame:
        return steps.groupBy("uid").agg(F.sum("accounts").alias("accounts"), F.sum("with_balance").alias("with_balance"),
                                        F.sum("total").cast("decimal(38,0)").alias("total"))

    def read(self) -> DataFrame:
        """``uid``, ``accounts`` and ``total_balance`` of every owner with an account; NULL is an owner like any other."""
        return self._summed(self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.work}/totals")).where("accounts > 0").select(
            "uid", "accounts", F.when(F.col("with_balance") > 0, F.col("total")).alias("total_balance"))


def start_owner_balances(raw: DataFrame, balances: OwnerBalances, query_name: str = "owner_balances",
                         trigger: Trigger = Trigger()) -> StreamingQuery:
    writer = raw.writeStream.queryName(query_name).option("checkpointLocation", f"{balances.work}/checkpoint").foreachBatch(balances)
    return trigger.apply(writer).start()


def owner_balance_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the accounts topic into the number of accounts and the total balance of every owner."""
    balances = OwnerBalances(spark, new_work_dir(spark, "owner_balance_stream"))
    raw = stream_archive(spark, feeds.table_path(tables, ACCOUNTS_ARCHIVE))
    start_owner_balances(raw, balances, trigger=Trigger(available_now=True)).awaitTermination()
    return balances.read()
