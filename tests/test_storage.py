"""The shared folder: taken from spark.checkpoint.dir, fresh folders never repeat, tables round-trip."""

from __future__ import annotations

from feedlang.storage import broadcast_if_small, fresh_folder, materialize, shared_root


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_fresh_folders_are_new_and_named_for_their_purpose(spark):
    a, b = fresh_folder(spark, "scores"), fresh_folder(spark, "scores")
    assert a != b and a.startswith(shared_root(spark) + "/scores-")


def test_materialized_tables_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k INT, v STRING")
    written = materialize(df, "round-trip")
    assert written.schema == df.schema
    assert sorted(written.collect(), key=str) == sorted(df.collect(), key=str)


def test_broadcast_only_under_the_row_bound(spark):
    df = spark.range(10)
    assert "broadcast" in broadcast_if_small(df, 10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(df, 9)._jdf.queryExecution().logical().toString().lower()
