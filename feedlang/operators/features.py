"""Text features: tokens, hashed term counts, IDF weights and TF-IDF, plus token statistics.

The feature stages are the stock ``pyspark.ml`` ones (``RegexTokenizer``, ``HashingTF``, ``IDF``), which
run in the JVM. Tables of per-row entries are read from the vectors by ``entries``: narrow vectors
densely, wide ones through their sparse form, so 262,144 buckets never densify a row.

Token statistics aggregate per (language, token) with map-side partial aggregation; a very frequent
token such as "the" is therefore combined inside each map task before any shuffle. Top-k lists rely
on Spark's window group limit, which keeps only the best k rows per group in each task before the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IDF, HashingTF, IDFModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from feedlang.functions.vectors import DENSE_READ_LIMIT, sparse_form, stored_entries

# Split at every character that is not an ASCII letter, digit or underscore (Java's \W).
ASCII_WORD_SEPARATOR = r"\W"
# Split at every character that is not a Unicode letter, combining mark, decimal digit, connector
# punctuation, or one of the joiners ZWNJ (U+200C) and ZWJ (U+200D).
UNICODE_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}]"

DEFAULT_BUCKETS = 20

IDF_SCHEMA = StructType(
    [
        StructField("bucket", IntegerType()),
        StructField("doc_freq", LongType()),
        StructField("idf", DoubleType()),
        StructField("num_docs", LongType()),
    ]
)


def tokenizer(
    input_col: str = "text", output_col: str = "tokens", pattern: str = ASCII_WORD_SEPARATOR
) -> RegexTokenizer:
    """Lower-cases, then splits at every match of ``pattern``; empty pieces are dropped."""
    return RegexTokenizer(
        inputCol=input_col,
        outputCol=output_col,
        pattern=pattern,
        gaps=True,
        toLowercase=True,
        minTokenLength=1,
    )


def tokenize(
    df: DataFrame,
    text_col: str = "text",
    tokens_col: str = "tokens",
    pattern: str = ASCII_WORD_SEPARATOR,
) -> DataFrame:
    """Append the token array of ``text_col``; the text must not be null."""
    return tokenizer(text_col, tokens_col, pattern).transform(df)


def hasher(
    num_buckets: int = DEFAULT_BUCKETS, input_col: str = "tokens", output_col: str = "tf"
) -> HashingTF:
    """Counts tokens per bucket: non-negative MurmurHash3 (x86, 32-bit, seed 42) of UTF-8 bytes mod n."""
    return HashingTF(numFeatures=num_buckets, inputCol=input_col, outputCol=output_col, binary=False)


def idf_estimator(input_col: str = "tf", output_col: str = "tfidf") -> IDF:
    """IDF with weight ln((N + 1) / (df + 1)) and no minimum document frequency."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0)


def entries(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    index_col: str,
    value_col: str,
    width: int,
    present_col: str | None = None,
) -> DataFrame:
    """One row per vector entry: ``keys..., index_col, value_col``.

    Narrow vectors (up to ``DENSE_READ_LIMIT`` wide) give the positions where ``present_col`` (by
    default the vector itself) is non-zero, so a weight of 0 on a present term is kept; each vector
    is converted once per row and exploded by position. Wider vectors give their stored entries,
    which IDF keeps equal to its input's; their sparse form is parsed once per row inside a one-row
    Generate, so nothing is densified.
    """
    if width > DENSE_READ_LIMIT:
        parsed = df.select(*keys, F.inline(F.array(F.struct(sparse_form(F.col(vector_col)).alias("__v")))))
        exploded = parsed.select(*keys, F.inline(stored_entries(F.col("__v"))))
        return exploded.select(*keys, F.col("index").alias(index_col), F.col("value").alias(value_col))
    mask = vector_to_array(F.col(present_col or vector_col))
    zipped = F.arrays_zip(vector_to_array(F.col(vector_col)).alias("value"), mask.alias("mask"))
    exploded = df.select(*keys, F.posexplode(zipped).alias("__pos", "__entry"))
    return exploded.filter(F.col("__entry.mask") != 0).select(
        *keys, F.col("__pos").alias(index_col), F.col("__entry.value").alias(value_col)
    )


def term_counts(
    tokens: DataFrame,
    keys: Sequence[str] = ("line_id",),
    num_buckets: int = DEFAULT_BUCKETS,
    tokens_col: str = "tokens",
) -> DataFrame:
    """``keys..., bucket, tf``: one row per input row and bucket holding at least one token."""
    hashed = hasher(num_buckets, tokens_col, "__tf").transform(tokens)
    return entries(hashed, keys, "__tf", "bucket", "tf", num_buckets)


def fit_idf(tf_vectors: DataFrame, tf_col: str = "tf", output_col: str = "tfidf") -> IDFModel:
    """Learn IDF weights over the rows of ``tf_vectors`` (a vector column of term counts)."""
    return idf_estimator(tf_col, output_col).fit(tf_vectors)


def idf_table(spark, model: IDFModel) -> DataFrame:
    """``bucket, doc_freq, idf, num_docs`` for every bucket of a fitted IDF model.

    The model holds one weight per bucket, so the table's size is the bucket count, not the data size.
    """
    weights = model.idf.toArray()
    doc_freq = list(model.docFreq)
    rows = [(i, int(doc_freq[i]), float(weights[i]), int(model.numDocs)) for i in range(len(weights))]
    return spark.createDataFrame(rows, IDF_SCHEMA)


def tfidf_entries(
    tf_vectors: DataFrame, model: IDFModel, keys: Sequence[str] = ("line_id",), tf_col: str = "tf"
) -> DataFrame:
    """``keys..., bucket, tfidf`` for every stored term-count entry, weighted by ``model``."""
    weighted = model.copy({model.inputCol: tf_col, model.outputCol: "__tfidf"}).transform(tf_vectors)
    return entries(weighted, keys, "__tfidf", "bucket", "tfidf", len(model.idf), present_col=tf_col)


def token_occurrences(tokens: DataFrame, group_cols: Sequence[str], tokens_col: str = "tokens") -> DataFrame:
    """``group_cols..., token, n``: occurrences of each token per group, combined map-side."""
    return (
        tokens.select(*group_cols, F.explode(tokens_col).alias("token"))
        .groupBy(*group_cols, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def token_stats(tokens: DataFrame, group_col: str = "lang", tokens_col: str = "tokens") -> DataFrame:
    """Per group: ``n_rows``, ``n_tokens`` and ``n_distinct_tokens``, in one pass over the rows.

    ``posexplode_outer`` keeps rows without tokens (as one null token at a null position), so rows
    are counted at position 0 or null; the distinct count is combined map-side per (group, token).
    """
    exploded = tokens.select(group_col, F.posexplode_outer(tokens_col).alias("pos", "token"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy(group_col).agg(
        F.sum(F.when(first, 1).otherwise(0)).cast("long").alias("n_rows"),
        F.count("token").alias("n_tokens"),
        F.count_distinct("token").alias("n_distinct_tokens"),
    )


def top_tokens(tokens: DataFrame, k: int = 20, group_col: str = "lang", tokens_col: str = "tokens") -> DataFrame:
    """``group_col, rank, token, n``: the k most frequent tokens per group, ties by token."""
    counts = token_occurrences(tokens, [group_col], tokens_col)
    order = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(group_col, F.col("rank").cast("int"), "token", "n")
    )


def bucket_collisions(
    tokens: DataFrame, num_buckets: int = DEFAULT_BUCKETS, tokens_col: str = "tokens"
) -> DataFrame:
    """``bucket, n_distinct_tokens, n_occurrences``: how many distinct tokens share each bucket."""
    per_token = token_occurrences(tokens, [], tokens_col)
    single = per_token.select("token", "n", F.array("token").alias("__one"))
    placed = hasher(num_buckets, "__one", "__tf").transform(single)
    bucketed = entries(placed, ["token", "n"], "__tf", "bucket", "__count", num_buckets)
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_distinct_tokens"), F.sum("n").cast("long").alias("n_occurrences")
    )


def approx_token_shares(
    tokens: DataFrame,
    group_col: str = "lang",
    tokens_col: str = "tokens",
    min_share: float = 0.0075,
    tracked: int = 100_000,
) -> DataFrame:
    """``group_col, token, est_share``: frequent tokens per group from a one-pass frequent-items sketch.

    Each group keeps a mergeable sketch of at most ``tracked`` counters (partial sketches are merged
    after the shuffle, so a huge group never gathers its raw tokens in one task). Counts are off by at
    most about 3.5 / ``tracked`` of the group's token total, and tokens whose estimated share reaches
    ``min_share`` are listed, with the share taken over the group's exact token total.
    """
    exploded = tokens.select(group_col, F.explode(tokens_col).alias("token"))
    # Estimates are never too low by more than the error, so no more tokens than this reach the share.
    max_items = min(tracked, int(1 / max(min_share - 3.5 / tracked, 1 / tracked)) + 1)
    sketched = exploded.groupBy(group_col).agg(
        F.expr(f"approx_top_k(token, {int(max_items)}, {int(tracked)})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return (
        sketched.select(group_col, "total", F.inline("top"))
        .select(group_col, F.col("item").alias("token"), (F.col("count") / F.col("total")).alias("est_share"))
        .filter(F.col("est_share") >= F.lit(min_share))
    )
