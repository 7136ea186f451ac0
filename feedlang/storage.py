"""Where jobs write intermediate and output tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir`` so that written tables
and checkpoints survive the loss of any executor. Only when that setting is missing and Spark runs in
local mode does the library pick a private folder of its own (and register it as the checkpoint folder);
on a cluster a missing setting is an error, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app_id]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="feedlang-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app_id] = root
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table, which cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty one before anything is written there."""
    if is_written(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so later steps never recompute it."""
    spark = df.sparkSession
    return write_table(df, fresh_folder(spark, purpose))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count is one job over ``df``; use it for dimension tables and small written tables only.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
