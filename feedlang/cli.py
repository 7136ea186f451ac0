"""Run one job from the command line, for example under ``spark-submit``:

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/feedlang --py-files feedlang.zip \\
        feedlang/__main__.py run parse_tweets --tables s3a://bucket/feed/2026-03 --output s3a://bucket/parsed

(or ``python -m feedlang ...`` with a local Spark). The result is written as Parquet to
``--output``; jobs that write their own table write it there directly. Without ``--output`` the
first rows are printed. Streaming jobs resume from ``--checkpoint`` and the per-file job from
``--state`` when given the same folder again. ``python -m feedlang list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlang.plans import (
    classification,
    deletions,
    evaluation,
    incremental,
    indexing,
    languages,
    parsing,
    profiling,
    recovery,
    retraining,
    text_features,
    threads,
)
from feedlang.streaming import feed

_MODULES = (parsing, indexing, profiling, text_features, evaluation, classification, incremental, deletions, languages, recovery, retraining, threads, feed)
# Helpers in those modules that take (spark, folder) but are building blocks, not jobs.
_NOT_JOBS = {"parsed_lines", "labelled", "length_scored", "routed_table", "route_and_write", "current_rows", "run_once", "committed_log", "saved_language_model", "model_of_earlier_posts", "parse_text_files"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job function: public functions of the job modules whose first two parameters are
    ``spark`` and ``folder``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlang", description="Run a feedlang job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="where to write the result as Parquet")
    run.add_argument("--checkpoint", help="streaming jobs: checkpoint folder to resume from")
    run.add_argument("--state", help="per-file job: state folder to resume from")
    run.add_argument("--model", help="jobs with a saved model or index: its folder, used as it is if already there")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'feedlang list'")
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    given = {"checkpoint": args.checkpoint, "state": args.state, "model_path": args.model}
    options = {k: v for k, v in given.items() if v and k in accepted}
    if "model_path" in accepted and accepted["model_path"].default is inspect.Parameter.empty and not args.model:
        parser.error(f"{args.job} needs --model")
    session = spark or SparkSession.builder.appName(f"feedlang-{args.job}").getOrCreate()
    if args.output and "output" in accepted:
        fn(session, args.tables, output=args.output, **options)
    elif args.output:
        fn(session, args.tables, **options).write.mode("errorifexists").parquet(args.output)
    else:
        fn(session, args.tables, **options).show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
