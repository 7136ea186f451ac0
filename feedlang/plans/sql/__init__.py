"""DuckDB SQL statements of what the parse-dependent jobs return, used to test them.

``extracted_lines.sql`` states the record rule over a relation ``landed`` of landed lines (by
default the table ``tweet_lines``) as a list of common table expressions ending in ``extracted``.
Every other file here is the rest of one statement: an optional continuation of that list (starting
with a comma) and a final SELECT. ``token_buckets.sql`` is a shared continuation: each labelled
post's ASCII-word tokens with their signed 32-bit MurmurHash3 (seed 42) value.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _body(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _uses(name: str) -> list[str]:
    first = (_HERE / f"{name}.sql").read_text().splitlines()[0]
    return first.removeprefix("-- uses:").split() if first.startswith("-- uses:") else []


LANDED_TABLE = "landed AS (SELECT line_id, delivery_file, arrived_at, partition_key, value FROM tweet_lines),"


def with_extraction(query: str, landed: str = LANDED_TABLE) -> str:
    """``query``, a final SELECT over ``extracted``, preceded by the shared extraction of ``landed``."""
    return "WITH " + "\n".join([landed, _body("extracted_lines"), query])


def statement(name: str, landed: str = LANDED_TABLE) -> str:
    """The complete DuckDB statement named ``name``, built on the shared extraction.

    ``landed`` defines the relation of landed lines the extraction reads, by default the table
    ``tweet_lines``. A file whose first line is ``-- uses: <part> ...`` gets those continuation parts
    inserted first.
    """
    parts = [landed, _body("extracted_lines")] + [_body(p) for p in _uses(name)] + [_body(name)]
    return "WITH " + "\n".join(parts)


STATEMENTS = (
    "parsed_posts",
    "line_fields",
    "line_top_level_fields",
    "lines_with_text",
    "target_language_lines",
    "malformed_lines",
    "language_labels",
    "labelled_examples",
    "label_balance",
    "language_distribution",
    "outcomes_by_file",
    "parsed_posts_by_hour",
    "lateness_by_day",
    "keyed_split",
    "ascii_tokens",
    "token_stats_by_language",
    "top_tokens_by_language",
    "bucket_counts",
    "bucket_counts_wide",
    "idf_weights",
    "tfidf_entries",
    "bucket_collisions",
    "length_roc_auc",
    "length_roc_points",
    "length_pr_auc",
    "posts_by_event_hour",
    "parsed_posts_of_closed_files",
    "unique_posts",
    "author_shares",
    "outcome_shares_by_day",
    "client_mix",
    "kept_language_numbers",
    "all_language_numbers",
    "line_language_numbers",
    "author_numbers",
    "indexed_posts",
    "indexed_post_languages",
    "later_language_numbers",
    "posts_not_deleted",
    "embedded_languages",
    "full_text_posts",
    "reply_threads",
    "recovered_posts",
)
