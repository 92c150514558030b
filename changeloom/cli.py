"""Command-line entry points: one long-running, named streaming query per job.

    python -m changeloom.cli mirror   --source kafka --servers host:9092 --target /data/mirror
    python -m changeloom.cli history  --source archive --tables /data/cdc --target /data/history
    python -m changeloom.cli join     --source kafka --servers host:9092 --target /data/wide

Each job reads its topics from the earliest offset (Kafka, with its own
consumer group per topic, or archived topic folders followed as files
arrive), checkpoints under ``--work`` every ``--interval``, and resumes from
that checkpoint when restarted. Credentials for Kafka belong into Spark's own
settings.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from changeloom.plans import feeds, streams
from changeloom.session import RECOMMENDED_CONF
from changeloom.sources.topics import kafka_options, read_archive, read_kafka, stream_archive
from changeloom.streaming.backfill import backfill
from changeloom.streaming.replication import Trigger, mirror_batch, start_mirror

TOPICS = {"mysql": (feeds.MYSQL_MEMBERS, feeds.MYSQL_ARCHIVE), "sqlserver": (feeds.SQLSERVER_MEMBERS,
                                                                            feeds.SQLSERVER_ARCHIVE)}


def _source(spark, args, which: str, group: str, offsets: str = "earliest"):
    spec, archive = TOPICS[which]
    if args.source == "kafka":
        return read_kafka(spark, kafka_options(spec.topic, args.servers, group_id=group, starting_offsets=offsets))
    return stream_archive(spark, feeds.table_path(args.tables, archive))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="changeloom")
    parser.add_argument("job", choices=["mirror", "sqlserver-mirror", "history", "join"])
    parser.add_argument("--source", choices=["kafka", "archive"], default="kafka")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--tables", help="folder of archived topics (for --source archive)")
    parser.add_argument("--backfill", help="mirror, history: folder of archived topics to apply first; Kafka is read from where they end")
    parser.add_argument("--target", required=True, help="target folder")
    parser.add_argument("--existing", help="Parquet table of the rows that a new MySQL mirror starts from")
    parser.add_argument("--work", help="folder of the checkpoint, quarantine and join state (default: <target>_work)")
    parser.add_argument("--interval", default="1 second")
    parser.add_argument("--lateness", type=float, default=3600.0,
                        help="seconds that records of a feed may be out of order; the join waits so long for earlier changes")
    parser.add_argument("--upserts", action="store_true", help="join: write versioned rows and delete markers")
    args = parser.parse_args(argv)
    if args.backfill and (args.job == "join" or args.source != "kafka"):
        parser.error("--backfill goes with a mirror or history read from Kafka")

    builder = SparkSession.builder.appName(f"changeloom-{args.job}")
    for setting, value in RECOMMENDED_CONF.items():
        builder = builder.config(setting, value)
    spark = builder.getOrCreate()
    work = args.work or f"{args.target.rstrip('/')}_work"
    trigger = Trigger(interval=args.interval)
    if args.job == "join":
        join = streams.member_join(spark, args.target, work, lateness=dt.timedelta(seconds=args.lateness), upserts=args.upserts)
        q = streams.start_join(_source(spark, args, "mysql", "changeloom-join-left"),
                               _source(spark, args, "sqlserver", "changeloom-join-right"), join, "join_to_olap", trigger)
    else:
        which = "sqlserver" if args.job == "sqlserver-mirror" else "mysql"
        target = {"mirror": lambda: streams.mysql_target(spark, args.target, args.existing),
                  "sqlserver-mirror": lambda: streams.sqlserver_target(spark, args.target),
                  "history": lambda: streams.history_target(spark, args.target)}[args.job]()
        spec, quarantine, offsets = feeds.mirror_spec(TOPICS[which][0]), f"{work}/quarantine", "earliest"
        keys = {"key_type": "bigint" if args.job == "mirror" else None,
                "time_key": "topic_timestamp" if args.job == "history" else None}
        if args.backfill:
            archive = read_archive(spark, feeds.table_path(args.backfill, TOPICS[which][1]))
            offsets = backfill(archive, mirror_batch(spec, target, quarantine, **keys), f"{work}/backfill")
        q = start_mirror(_source(spark, args, which, f"changeloom-{args.job}", offsets), spec, target,
                         f"{work}/checkpoint", args.job, quarantine=quarantine, trigger=trigger, **keys)
    q.awaitTermination()


if __name__ == "__main__":
    main()
