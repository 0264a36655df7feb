"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Check sizes from the first row so that multi-megabyte rows do not produce oversized pages and row groups.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives Spark size statistics.
    """
    return materialize_all([df], prefix)


def materialize_all(dfs: Iterable[DataFrame], prefix: str) -> DataFrame:
    """Like `store`, for one or more DataFrames with the same schema. Each is written before the next is consumed."""
    path = None
    for df in dfs:
        path = path or new_scratch_path(df.sparkSession, prefix)
        df.write.options(**_TABLE_OPTIONS).mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.mkdtemp(prefix="carewalk-")
