"""Text-feature jobs over the labelled posts: tokens, hashed counts, IDF, TF-IDF and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.operators import features
from feedlang.operators.records import labeled_examples
from feedlang.operators.training import keyed_split
from feedlang.plans.parsing import parsed_lines
from feedlang.sources.tables import landed_lines
from feedlang.storage import materialize

WIDE_BUCKETS = 1 << 18


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, text, label`` rows of English and Spanish posts."""
    return labeled_examples(landed_lines(spark, folder))


def tokenize_tweets(spark: SparkSession, folder: str, pattern: str = features.ASCII_WORD_SEPARATOR) -> DataFrame:
    """``line_id, tokens``: lower-case tokens split at every non-ASCII-word character."""
    return features.tokenize(labelled(spark, folder), pattern=pattern).select("line_id", "tokens")


def tokenize_unicode_words(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, tokens``: lower-case whole Unicode words (letters, marks, digits, connectors, joiners)."""
    return tokenize_tweets(spark, folder, pattern=features.UNICODE_WORD_SEPARATOR)


def hash_term_counts(spark: SparkSession, folder: str, num_buckets: int = features.DEFAULT_BUCKETS) -> DataFrame:
    """``line_id, bucket, tf``: token counts per hashed bucket, one row per non-empty bucket."""
    tokens = features.tokenize(labelled(spark, folder))
    return features.term_counts(tokens, ["line_id"], num_buckets)


def hash_term_counts_wide(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, bucket, tf`` with 2^18 buckets; rows stay sparse however wide the hash space."""
    return hash_term_counts(spark, folder, WIDE_BUCKETS)


def _tf_vectors(examples: DataFrame, num_buckets: int = features.DEFAULT_BUCKETS) -> DataFrame:
    tokens = features.tokenize(examples)
    return features.hasher(num_buckets, "tokens", "tf").transform(tokens)


def fit_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``bucket, doc_freq, idf, num_docs`` for all 20 buckets, learned over the labelled posts."""
    model = features.fit_idf(_tf_vectors(labelled(spark, folder)))
    return features.idf_table(spark, model)


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, bucket, tfidf``: bucket counts weighted by IDF learned over the same posts."""
    vectors = materialize(_tf_vectors(labelled(spark, folder)).select("line_id", "tf"), "tf-vectors")
    model = features.fit_idf(vectors)
    return features.tfidf_entries(vectors, model)


def tfidf_test_with_train_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, bucket, tfidf`` of held-out posts, weighted by IDF learned on training posts only."""
    split = keyed_split(labelled(spark, folder))
    vectors = materialize(_tf_vectors(split).select("line_id", "split", "tf"), "tf-vectors")
    model = features.fit_idf(vectors.filter(F.col("split") == "train"))
    return features.tfidf_entries(vectors.filter(F.col("split") == "test"), model)


def _parsed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_lines(spark, folder)
    return features.tokenize(parsed.select("lang", "tweet"), text_col="tweet")


def tokens_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, n_rows, n_tokens, n_distinct_tokens`` over the parsed posts."""
    return features.token_stats(_parsed_tokens(spark, folder))


def top_tokens_by_language(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """``lang, rank, token, n``: the k most frequent tokens of each language."""
    return features.top_tokens(_parsed_tokens(spark, folder), k)


def hash_bucket_collisions(spark: SparkSession, folder: str, num_buckets: int = features.DEFAULT_BUCKETS) -> DataFrame:
    """``bucket, n_distinct_tokens, n_occurrences`` over the labelled posts' tokens."""
    tokens = features.tokenize(labelled(spark, folder))
    return features.bucket_collisions(tokens, num_buckets)


def approx_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``lang, token, est_share``: frequent tokens per language from a one-pass sketch."""
    return features.approx_token_shares(_parsed_tokens(spark, folder))
