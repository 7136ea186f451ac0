"""Each job against its DuckDB statement in ``feedlang/plans/sql``, as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from feedlang.plans import (
    classification,
    deletions,
    evaluation,
    incremental,
    indexing,
    parsing,
    profiling,
    recovery,
    text_features,
    threads,
)
from feedlang.plans.sql import statement
from feedlang.streaming import feed

JOBS = [
    ("parsed_posts", parsing.parse_tweets),
    ("parsed_posts", feed.stream_parse_tweets),
    ("line_fields", parsing.extract_tweet_fields),
    ("line_top_level_fields", parsing.extract_top_level_fields),
    ("lines_with_text", parsing.drop_missing_text),
    ("lines_with_text", parsing.parse_all_languages),
    ("target_language_lines", parsing.keep_target_languages),
    ("malformed_lines", parsing.malformed_line_quarantine),
    ("malformed_lines", feed.stream_quarantine_malformed),
    ("language_labels", parsing.encode_language_label),
    ("labelled_examples", parsing.build_labeled_examples),
    ("label_balance", profiling.label_balance),
    ("language_distribution", profiling.language_distribution),
    ("outcomes_by_file", profiling.extraction_outcomes_by_file),
    ("parsed_posts_by_hour", profiling.kept_rows_by_hour),
    ("lateness_by_day", profiling.late_arrival_profile),
    ("keyed_split", classification.keyed_train_test_split),
    ("ascii_tokens", text_features.tokenize_tweets),
    ("token_stats_by_language", text_features.tokens_per_language),
    ("top_tokens_by_language", text_features.top_tokens_by_language),
    ("bucket_counts", text_features.hash_term_counts),
    ("bucket_counts_wide", text_features.hash_term_counts_wide),
    ("idf_weights", text_features.fit_idf_weights),
    ("tfidf_entries", text_features.tfidf_vectors),
    ("bucket_collisions", text_features.hash_bucket_collisions),
    ("length_roc_auc", evaluation.roc_auc_score),
    ("length_roc_auc", evaluation.binned_roc_auc),
    ("length_roc_points", evaluation.roc_curve_points),
    ("length_pr_auc", evaluation.pr_auc_score),
    ("posts_by_event_hour", feed.stream_hourly_language_counts),
    ("parsed_posts_of_closed_files", incremental.resume_parse_by_file),
    ("unique_posts", parsing.dedupe_posts_by_id),
    ("author_shares", profiling.author_concentration),
    ("outcome_shares_by_day", profiling.language_drift_by_day),
    ("client_mix", profiling.client_mix_by_language),
    ("kept_language_numbers", indexing.fit_category_index),
    ("all_language_numbers", indexing.index_all_languages),
    ("line_language_numbers", indexing.apply_category_index),
    ("author_numbers", indexing.index_author_keys),
    ("indexed_posts", parsing.parse_and_index_languages),
    ("indexed_post_languages", feed.stream_index_languages),
    ("later_language_numbers", indexing.reapply_saved_language_index),
    ("posts_not_deleted", deletions.apply_deletion_notices),
    ("full_text_posts", parsing.parse_full_text),
    ("embedded_languages", profiling.embedded_language_agreement),
    ("reply_threads", threads.link_reply_threads),
    ("recovered_posts", recovery.recover_embedded_posts),
]


def canonical(value):
    """Comparable form: naive UTC timestamps, floats to 9 places, lists as tuples."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.astimezone()
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(canonical(v) for v in value)
    return value


def duckdb_rows(folder: str, name: str):
    con = duckdb.connect()
    for table in ("tweet_lines", "feed_files", "lang_codes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    relation = con.execute(statement(name))
    names = [d[0] for d in relation.description]
    return names, Counter(tuple(canonical(v) for v in row) for row in relation.fetchall())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS, ids=[f"{n}-{j.__name__}" for n, j in JOBS])
def test_job_matches_statement(spark, data_dir, table, name, job):
    folder = f"{data_dir}/{table}"
    names, expected = duckdb_rows(folder, name)
    df = job(spark, folder)
    assert df.columns == names
    got = Counter(tuple(canonical(v) for v in row) for row in df.collect())
    assert got == expected


def test_every_statement_is_checked_against_a_job():
    from feedlang.plans.sql import STATEMENTS

    assert set(STATEMENTS) == {name for name, _ in JOBS}
