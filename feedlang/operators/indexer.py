"""Category indexer: number the distinct values of a string column 0..n-1 and append the number.

Unlike ``StringIndexer`` a null value is an ordinary category, the input must be a string, and a value
never seen during fitting fails the job instead of being mapped to a catch-all.

Scale design:

- Fitting is one aggregation (``groupBy`` with map-side partial counts, so a value that covers a third
  of all rows costs one row per map task) and a distributed sort of the distinct values. Numbers
  follow ascending value order with null last, so they repeat on any cluster layout, and they are
  assigned without sending the vocabulary through the driver: the sorted table is written to the
  shared folder, each partition's size is collected (one number per partition), and a value's
  number is its partition's offset plus its position inside the partition.
- Applying the index joins on null-safe equality. When the vocabulary's size and byte size are under
  the broadcast limits measured at fit time, it is broadcast. Otherwise the join shuffles, and values
  that hold at least ``hotShare`` of the fitted rows (at most ``1 / hotShare`` of them, kept in the
  model) are numbered from a literal map while their rows are spread over many shuffle partitions by
  a salt, so no single task receives a hot value's rows.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from feedlang.operators.records import require_absent, require_string
from feedlang.storage import materialize

VOCABULARY_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("label_index", DoubleType()),
        StructField("n_rows", LongType()),
    ]
)


class _IndexerParams(HasInputCol, HasOutputCol):
    broadcastLimit = Param(
        Params._dummy(),
        "broadcastLimit",
        "largest number of categories applied with a broadcast join",
        TypeConverters.toInt,
    )
    broadcastBytes = Param(
        Params._dummy(),
        "broadcastBytes",
        "largest total label size in bytes applied with a broadcast join",
        TypeConverters.toInt,
    )
    hotShare = Param(
        Params._dummy(),
        "hotShare",
        "share of fitted rows from which a value is treated as hot in a shuffled join",
        TypeConverters.toFloat,
    )

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._setDefault(broadcastLimit=200_000, broadcastBytes=32 * 1024 * 1024, hotShare=0.01)


class CategoryIndexer(Estimator, _IndexerParams, MLReadable, MLWritable):
    """Estimator that learns a 0..n-1 numbering of a string column's distinct values (null included)."""

    def __init__(self, inputCol=None, outputCol=None, broadcastLimit=None, broadcastBytes=None, hotShare=None):
        super().__init__()
        kwargs = {
            k: v
            for k, v in dict(
                inputCol=inputCol,
                outputCol=outputCol,
                broadcastLimit=broadcastLimit,
                broadcastBytes=broadcastBytes,
                hotShare=hotShare,
            ).items()
            if v is not None
        }
        self._set(**kwargs)

    def setInputCol(self, value):
        return self._set(inputCol=value)

    def setOutputCol(self, value):
        return self._set(outputCol=value)

    def _fit(self, dataset: DataFrame) -> "CategoryIndexModel":
        column = self.getInputCol()
        require_string(dataset, column)
        counts = dataset.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
        # A range-partitioned sort puts the values in ascending order (null last) across partitions
        # in partition-id order, so offset plus position is each value's rank: the numbering does
        # not depend on how the data was partitioned.
        ordered = counts.orderBy(F.col("label").asc_nulls_last())
        pid = F.spark_partition_id()
        # Written once, so each value's partition and position stay fixed for every later read.
        placed = materialize(
            ordered.select(
                "label",
                "n_rows",
                pid.alias("part"),
                (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("pos"),
            ),
            "index-vocabulary",
        )
        sizes = (
            placed.groupBy("part")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("n_rows").alias("rows"),
                F.sum(F.coalesce(F.octet_length("label"), F.lit(0))).alias("bytes"),
            )
            .orderBy("part")
            .collect()
        )
        # One entry per partition: a bounded list whatever the vocabulary size.
        starts = [0] + list(accumulate(r["n"] for r in sizes))[:-1]
        offsets = {r["part"]: s for r, s in zip(sizes, starts)}
        offset_map = F.create_map(*[x for p, s in offsets.items() for x in (F.lit(p), F.lit(s))]) if offsets else None
        offset = F.element_at(offset_map, F.col("part")) if offset_map is not None else F.lit(0)
        vocabulary = placed.select(
            "label", (offset + F.col("pos")).cast("double").alias("label_index"), "n_rows"
        )
        total_rows = sum(r["rows"] for r in sizes)
        num_categories = sum(r["n"] for r in sizes)
        label_bytes = sum(r["bytes"] for r in sizes)
        model = CategoryIndexModel(vocabulary, num_categories=num_categories, label_bytes=label_bytes)
        self._copyValues(model)
        if total_rows and not model._broadcastable():
            # Only a shuffled join needs the hot values: at most 1 / hotShare rows are collected.
            threshold = max(1, int(self.getOrDefault(self.hotShare) * total_rows))
            hot = vocabulary.filter(F.col("n_rows") >= threshold).select("label", "label_index").collect()
            model.hot = [[r["label"], r["label_index"]] for r in hot]
        model._set(inputCol=column, outputCol=self.getOutputCol())
        for p in (self.broadcastLimit, self.broadcastBytes, self.hotShare):
            model._set(**{p.name: self.getOrDefault(p)})
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class CategoryIndexModel(Model, _IndexerParams, MLReadable, MLWritable):
    """Fitted numbering; ``vocabulary`` is a DataFrame of (label, label_index, n_rows)."""

    def __init__(self, vocabulary: DataFrame | None = None, num_categories=0, label_bytes=0, hot=None):
        super().__init__()
        self.vocabulary = vocabulary
        self.num_categories = int(num_categories)
        self.label_bytes = int(label_bytes)
        self.hot = list(hot or [])

    def labels_table(self) -> DataFrame:
        """The numbering as a table: label, label_index, n_rows (rows seen while fitting)."""
        return self.vocabulary

    def _broadcastable(self) -> bool:
        return (
            self.num_categories <= self.getOrDefault(self.broadcastLimit)
            and self.label_bytes <= self.getOrDefault(self.broadcastBytes)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column, output = self.getInputCol(), self.getOutputCol()
        require_string(dataset, column)
        require_absent(dataset, [output])
        key = F.col(column)
        vocab = self.vocabulary.select(F.col("label").alias("__label"), F.col("label_index").alias("__index"))
        if self._broadcastable():
            joined = dataset.join(F.broadcast(vocab), key.eqNullSafe(F.col("__label")), "left")
            index = F.col("__index")
        else:
            joined, index = self._salted_join(dataset, vocab)
        unseen = F.raise_error(
            F.concat(F.lit(f"value not seen while fitting the index of {column}: "), F.coalesce(key, F.lit("NULL")))
        )
        return joined.select(*[F.col(c) for c in dataset.columns], F.coalesce(index, unseen).alias(output))

    def _salted_join(self, dataset: DataFrame, vocab: DataFrame):
        """Shuffled join on a (value, salt) struct key.

        The struct is never null, so a null value still matches its vocabulary row, and the salt is
        part of the shuffle key: rows of hot values get salts 1..S from a hash of the whole row and
        match nothing, which spreads them over S partitions; their numbers come from the literal map.
        """
        column = self.getInputCol()
        key = F.col(column)
        hot_values = [v for v, _ in self.hot if v is not None]
        hot_null = [i for v, i in self.hot if v is None]
        hot_index = F.lit(None).cast("double")
        if hot_values:
            pairs = [x for v, i in self.hot if v is not None for x in (F.lit(v), F.lit(float(i)))]
            hot_index = F.when(key.isin(hot_values), F.element_at(F.create_map(*pairs), key))
        if hot_null:
            hot_index = F.when(key.isNull(), F.lit(float(hot_null[0]))).otherwise(hot_index)
        buckets = max(int(dataset.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
        row_hash = F.xxhash64(*[F.col(c) for c in dataset.columns])
        salt = F.when(F.col("__hot").isNotNull(), F.lit(1) + F.pmod(row_hash, F.lit(buckets)).cast("int"))
        left = dataset.withColumn("__hot", hot_index).withColumn(
            "__key", F.struct(key.alias("value"), F.coalesce(salt, F.lit(0)).alias("salt"))
        )
        right = vocab.select(
            F.struct(F.col("__label").alias("value"), F.lit(0).alias("salt")).alias("__vkey"), "__index"
        )
        joined = left.join(right, F.col("__key") == F.col("__vkey"), "left")
        return joined, F.coalesce(F.col("__hot"), F.col("__index"))

    def write(self) -> MLWriter:
        return _IndexModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _IndexModelReader(cls)


class _IndexModelWriter(MLWriter):
    """Saves the parameters as metadata and the vocabulary as Parquet beside them."""

    def __init__(self, instance: CategoryIndexModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        m = self.instance
        extra = {"num_categories": m.num_categories, "label_bytes": m.label_bytes, "hot": json.dumps(m.hot)}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata=extra)
        m.vocabulary.write.parquet(f"{path}/vocabulary")


class _IndexModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> CategoryIndexModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        model = CategoryIndexModel(
            vocabulary,
            num_categories=metadata["num_categories"],
            label_bytes=metadata["label_bytes"],
            hot=json.loads(metadata["hot"]),
        )
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
