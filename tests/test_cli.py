"""The command-line runner: lists jobs, writes a job's result, resumes from given state."""

from __future__ import annotations

from feedlang.cli import jobs, main
from feedlang.plans import parsing, profiling


def test_every_job_takes_a_table_folder():
    found = jobs()
    assert {"parse_tweets", "train_language_classifier", "stream_parse_tweets", "resume_parse_by_file"} <= set(found)
    assert "parsed_lines" not in found


def test_run_writes_the_result(spark, sf01, scratch):
    assert main(["run", "label_balance", "--tables", sf01, "--output", f"{scratch}/labels"], spark=spark) == 0
    written = spark.read.parquet(f"{scratch}/labels")
    assert sorted(written.collect()) == sorted(profiling.label_balance(spark, sf01).collect())
    assert main(["run", "parse_tweets", "--tables", sf01, "--output", f"{scratch}/parsed"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/parsed").count() == parsing.parse_tweets(spark, sf01).count()


def test_run_resumes_per_file_state(spark, sf01, scratch):
    args = ["run", "resume_parse_by_file", "--tables", sf01, "--state", f"{scratch}/state"]
    assert main(args + ["--output", f"{scratch}/first"], spark=spark) == 0
    assert main(args + ["--output", f"{scratch}/second"], spark=spark) == 0
    first = spark.read.parquet(f"{scratch}/first").count()
    assert first == spark.read.parquet(f"{scratch}/second").count() > 0
