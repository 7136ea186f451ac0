"""Binary files that tasks write and read in a folder shared by all executors.

Each task writes files of its own and returns a row for each. Spark commits these rows, so of a task that
ran twice only one run's files are ever read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedlang.storage import fresh_folder, materialize

FILE_BYTES = 128 << 20
MANIFEST = "partition int, part int, path string, bytes long, units long"


def write_files(
    rows: DataFrame,
    purpose: str,
    suffix: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[bytes, int]]],
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write what ``encode`` makes of each partition and return the written list of files.

    ``encode`` yields chunks of bytes that must stay in one file, each with a number of units that the list
    adds up per file. A file is closed once it holds ``file_bytes``. Files follow the order of the rows when
    sorted by ``partition`` and ``part``.
    """
    folder = fresh_folder(rows.sparkSession, purpose)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        partition, run = TaskContext.get().partitionId(), uuid.uuid4().hex[:8]
        chunks = encode(batches)
        part, chunk = 0, next(chunks, None)
        while chunk is not None:
            name = f"{partition:06d}-{part:04d}-{run}{suffix}"
            size = units = 0
            with store.open_output_stream(f"{base}/{name}") as out:
                while chunk is not None and size < file_bytes:
                    out.write(chunk[0])
                    size, units = size + len(chunk[0]), units + chunk[1]
                    chunk = next(chunks, None)
            row = {"partition": partition, "part": part, "path": f"{folder}/{name}", "bytes": size, "units": units}
            yield pa.RecordBatch.from_pylist([row], _MANIFEST_SCHEMA)
            part += 1

    return materialize(rows.mapInArrow(write, MANIFEST), f"{purpose}-files")


_MANIFEST_SCHEMA = pa.schema(
    [
        ("partition", pa.int32()),
        ("part", pa.int32()),
        ("path", pa.string()),
        ("bytes", pa.int64()),
        ("units", pa.int64()),
    ]
)


def read_files(
    files: DataFrame, decode: Callable[[IO[bytes], dict], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Rows that ``decode`` makes of each listed file; it gets the open file and the file's row in the list."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(path) as stream:
                    yield from decode(stream, row)

    return files.repartition(max(1, files.count())).mapInArrow(read, schema)
