"""Command line: run a job over a folder of landed tables, or start the live job.

    python -m creaseline.cli list
    python -m creaseline.cli run match_analytics --tables /data/landed --out /data/out/match_analytics
    python -m creaseline.cli live --brokers host:9092 --topic live.ball.events --root /shared/live \
        --base-balls /data/landed/ball_events.parquet --scope cumulative
    python -m creaseline.cli producer --polls /data/landed/feed_polls --brokers host:9092 --root /shared/producer
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from types import ModuleType

from creaseline.plans import analytics, context, ingest, live, matches, models, play, players, quality, recovery, sketches, store, views

def _jobs(*modules: ModuleType) -> dict[str, Callable]:
    """The jobs of some modules by name: public functions that need a session and a folder of tables only."""
    found = {}
    for module in modules:
        for name, f in vars(module).items():
            if inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_"):
                needed = [p.name for p in inspect.signature(f).parameters.values() if p.default is p.empty]
                if needed == ["spark", "tables_dir"]:
                    found[name] = f
    return found


JOBS = _jobs(analytics, context, ingest, live, matches, models, play, players, quality, recovery, sketches, store, views)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creaseline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the landed <name>.parquet tables")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None, help="Spark master; default: the cluster's")
    lv = sub.add_parser("live", help="start the live job on the ball-event topic")
    lv.add_argument("--brokers", required=True)
    lv.add_argument("--topic", default="live.ball.events")
    lv.add_argument("--root", required=True, help="shared folder for the job's tables and checkpoint")
    lv.add_argument("--base-balls", default=None, help="stored ball table to start from")
    lv.add_argument("--scope", default="cumulative", choices=["cumulative", "batch"])
    lv.add_argument("--starting-offsets", default="latest")
    lv.add_argument("--target", type=int, default=180, help="runs the chasing side needs")
    lv.add_argument("--overs", type=int, default=20, help="overs per innings")
    lv.add_argument("--master", default=None)
    pr = sub.add_parser("producer", help="publish the events of landed feed polls to the ball-event topic")
    pr.add_argument("--polls", required=True, help="folder in which feed polls land")
    pr.add_argument("--brokers", required=True)
    pr.add_argument("--topic", default="live.ball.events")
    pr.add_argument("--root", required=True, help="shared folder for published events, rejects and checkpoints")
    pr.add_argument("--lateness", type=int, default=60_000, help="milliseconds by which a poll may land after later ones")
    pr.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark.sql import SparkSession

    from creaseline.session import DEFAULT_CONF
    builder = SparkSession.builder.appName(f"creaseline-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()

    if args.command == "run":
        # A new output path per run: existing results are never replaced.
        JOBS[args.job](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.out)
        return 0

    if args.command == "producer":
        from creaseline.schemas import FEED_POLL
        from creaseline.streaming.producer import start_producer
        queries = start_producer(spark, spark.readStream.schema(FEED_POLL).parquet(args.polls), args.root, args.lateness, topic=args.topic,
                                 kafka={"kafka.bootstrap.servers": args.brokers}, trigger={"processingTime": "0 seconds"})
        for query in queries:
            query.awaitTermination()
        return 0

    from creaseline.sources.topic import kafka_records
    from creaseline.streaming.live import LiveTables, start_live_job
    base = spark.read.parquet(args.base_balls) if args.base_balls else None
    records = kafka_records(spark, args.brokers, args.topic, args.starting_offsets)
    query = start_live_job(spark, records, LiveTables(args.root), base_balls=base, scope=args.scope,
                           target=args.target, overs=args.overs,
                           trigger={"processingTime": "0 seconds"})
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
