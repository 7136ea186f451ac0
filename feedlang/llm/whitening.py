"""Embeddings turned to their main directions, each with variance one.

Entries are rounded down to whole multiples of ``1 / GRID``, so sums over all vectors are exact on any cluster.
Tasks add up products of entries; what reaches the driver is one number per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlang.llm.spectrum import characteristic_polynomial, eigenvectors, largest_roots
from feedlang.storage import materialize

GRID = 256
COMPONENTS = 4

_BLOCK = 4096
_DIGITS = 20


class Whitening(NamedTuple):
    """How to whiten a grid vector: take off the mean ``sums / count`` and multiply with ``axes``.

    ``axes`` has a column for each component, already divided by its standard deviation; ``explained`` is the
    share of all variance that lies in it.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """``count`` times the distance of each vector from the mean, exactly."""
        return self.count * grid - self.sums

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) / self.count @ self.axes


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` with their vectors on the grid, as longs, in ``grid``.

    Rows are left out if the vector is null or empty, holds a null or non-finite entry, or has not the length
    that most have.
    """
    finite = F.forall(column, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    whole = embeddings.where(finite & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = (lengths.first() or [0])[0]
    grid = F.transform(column, lambda entry: F.floor(entry.cast("double") * GRID).cast("long"))
    return whole.where(F.size(column) == length).withColumn("grid", grid)


def products(vectors: np.ndarray) -> np.ndarray:
    """``vectors.T @ vectors`` of long ``vectors`` in Python integers.

    Floating-point products of ``_BLOCK`` rows are exact for numbers of ``_DIGITS`` binary digits, so larger
    numbers are cut into several.
    """
    total = np.zeros((vectors.shape[1],) * 2, object)
    for at in range(0, len(vectors), _BLOCK):
        rest, parts = np.abs(vectors[at : at + _BLOCK]), []
        while not parts or rest.any():
            parts.append((rest & ((1 << _DIGITS) - 1)) * np.sign(vectors[at : at + _BLOCK]).astype(float))
            rest = rest >> _DIGITS
        for i, one in enumerate(parts):
            for j, other in enumerate(parts):
                total += (one.T @ other).astype(np.int64).astype(object) << _DIGITS * (i + j)
    return total


def _matrix(batch: pa.RecordBatch, column: str = "grid") -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1) if batch.num_rows else values.reshape(0, 0)


def _sum_cells(fitted: DataFrame, multiply, kind: str) -> np.ndarray:
    """The sum of the matrices that ``multiply`` makes of batches of ``fitted``; they are added up in tasks."""
    arrow = {"double": pa.float64()}.get(kind, pa.decimal128(38, 0))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (multiply(_matrix(batch)) for batch in batches if batch.num_rows)
        total = next(found, np.zeros((0, 0)))
        for more in found:
            total = total + more
        row, column = np.indices(total.shape).reshape(2, -1)
        values = pa.array(total.reshape(-1).tolist(), arrow)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), values], ["row", "column", "value"])

    rows = fitted.select("grid").mapInArrow(cells, f"row long, column long, value {kind}")
    found = rows.groupBy("row", "column").agg(F.sum("value").alias("value")).collect()
    size = 1 + max((cell["row"] for cell in found), default=-1)
    total = np.zeros((size, size), float if kind == "double" else object)
    for cell in found:
        total[cell["row"], cell["column"]] = cell["value"] if kind == "double" else int(cell["value"])
    return total


def fit_whitening(fitted: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the vectors ``grid``: their largest components, fewer where there is no more variance.

    None without any vector.
    """

    def with_count(grid: np.ndarray) -> np.ndarray:
        return products(np.hstack([np.ones((len(grid), 1), np.int64), grid]))

    sums = _sum_cells(fitted, with_count, "decimal(38,0)")
    if not len(sums):
        return None
    count, means = sums[0, 0], sums[0, 1:]
    scatter = count * sums[1:, 1:] - np.outer(means, means)
    roots = largest_roots(characteristic_polynomial(scatter), components)
    axes, spread = [np.zeros((0, len(means)))], []
    for root in roots:
        axes.append(eigenvectors(scatter, root))
        spread += [root.value / (1 << root.shift)] * root.times
    spread = np.array(spread[:components])
    axes = np.concatenate(axes)[:components] / np.sqrt(spread)[:, None] * float(count)
    return Whitening(count, means.astype(np.int64), axes.T, spread / float(np.trace(scatter) or 1))


def identity_error(fitted: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors ``grid`` and the identity."""

    def moments(grid: np.ndarray) -> np.ndarray:
        white = whitening.whiten(grid)
        return white.T @ white

    covariance = _sum_cells(fitted, moments, "double") / whitening.count
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(vectors: DataFrame, whitening: Whitening, key: str) -> DataFrame:
    """One row for each of ``vectors`` and component: ``key``, ``component`` from 1, ``deviation``, ``whitened``.

    ``deviation`` is the squared distance from the mean times the squared count, exact where it fits a long.
    """
    components = whitening.axes.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = _matrix(batch)
            deviation = (whitening.centred(grid) ** 2).sum(axis=1)
            each = np.repeat(np.arange(batch.num_rows), components)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(deviation[each]),
                    pa.array(whitening.whiten(grid).reshape(-1)),
                ],
                [key, "component", "deviation", "whitened"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "grid").mapInArrow(
        project, f"`{key}` {kind}, component int, deviation long, whitened double"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four main directions of all distinct embeddings.

    ``n`` is the number of distinct vectors, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    vectors = grid_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    fitted = materialize(vectors.select("grid").distinct(), "vectors")
    whitening = fit_whitening(fitted)
    if whitening is None:
        whitening = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    explained = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    return whiten(vectors, whitening, "vec_id").select(
        "vec_id",
        "component",
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(fitted, whitening) if whitening.count else 0.0).alias("identity_error"),
    )
