"""Command line: list the jobs, run one over a folder of tables, or run the live job.

    python -m tickfeatures list
    python -m tickfeatures run JOB BASE_DIR OUTPUT [--master URL] [--checkpoint-dir DIR]
    python -m tickfeatures live LANDING FOLDER [--product ID ...] [--once] [--master URL]

``run`` writes the job's result to ``OUTPUT`` as Parquet (replacing it).
``live`` reads the frames that land in ``LANDING`` and keeps its tables and
checkpoints in ``FOLDER``: it starts there if the folder is new and resumes
where it stopped if not.  It runs until interrupted; with ``--once`` it stops
when all landed frames are processed.
"""

from __future__ import annotations

import argparse
import sys


def run_live(args: argparse.Namespace) -> None:
    from tickfeatures.plans.jobs import live_specs
    from tickfeatures.session import builder, state_partitions, use_utc
    from tickfeatures.streaming.live import LiveFeatureJob, frame_stream

    spark = builder(args.master).getOrCreate()
    use_utc(spark)
    job = LiveFeatureJob(
        spark, args.folder, "live_features", live_specs(), products=args.product,
        state_partitions=state_partitions(spark, args.landing),
    )
    frames = frame_stream(spark, args.landing)
    if args.once:
        job.run_available(frames, online=True)
        return
    queries = job.start(frames, online=True)
    try:
        while not spark.streams.awaitAnyTermination(60):
            job.flush_checks()
    finally:
        job.stop(queries)


def main(argv: list[str] | None = None) -> int:
    from tickfeatures.plans import all_jobs

    parser = argparse.ArgumentParser(prog="tickfeatures")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    run.add_argument("output", help="Parquet folder for the result")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for tables and checkpoints")
    live = sub.add_parser("live", help="start or resume the live job in a folder")
    live.add_argument("landing", help="folder where frames land as Parquet")
    live.add_argument("folder", help="shared folder of the job's tables and checkpoints")
    live.add_argument("--product", action="append", help="product id to subscribe to (repeatable; default: all)")
    live.add_argument("--once", action="store_true", help="process what has landed, then stop")
    live.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "live":
        run_live(args)
        return 0

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            first = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {first[0] if first else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from tickfeatures.session import builder

    b = builder(args.master)
    if args.checkpoint_dir:
        b = b.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = b.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    jobs[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
