"""Which keys occur in a large set, answered inside tasks from a bitmap of fixed size.

The answer "no" is always right; "yes" may be wrong, more often the more keys there are. Operators use it
to leave rows out of a shuffle whose join would drop them anyway, so results never depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 28
"""Two to this power is the largest number of bits: 32 MB for 28. Few keys get fewer."""

_BLOCK = 32768
_PARTS = 8


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast a bitmap of the single long column of ``keys``. Nulls are left out."""
    place = F.pmod(F.col(keys.columns[0]), F.lit(1 << bits)) + 1
    rows = (
        keys.where(place.isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("map"))
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    # The iterator runs one job after the other for each partition.
    for block, found in rows.coalesce(_PARTS).toLocalIterator():
        start = (block - 1) * _BLOCK // 8
        bitmap[start : start + len(found)] = np.frombuffer(found, np.uint8)
    while len(bitmap) > 1024 and np.bitwise_count(bitmap).sum(dtype=np.int64) * 4 < len(bitmap):
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for every one of the 64-bit ``keys`` that is not in the bitmap's set."""
    place = keys.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def choose_rows(df: DataFrame, column: str, wanted: Broadcast, found: bool = True) -> DataFrame:
    """Rows of ``df`` whose long ``column`` may be in the set of ``wanted``, or with ``found`` false all others."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(column).fill_null(0).to_numpy()
            yield batch.filter(pa.array(maybe_in(wanted.value, keys) == found))

    return df.mapInArrow(choose, df.schema)
