"""Read file streams and apply each micro-batch to the output tables.

These jobs must not drop late data, so they cannot use watermarks, and Spark's state store would grow
unbounded. State is instead kept in tables partitioned by hour or key hash, and each batch reads only
the partitions that it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carewalk.sources.inputs import schema_ddl
from carewalk.sources.table import Table

BatchSink = Callable[[DataFrame, int], None]


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory recursively, using the input table's declared schema."""
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    stream: DataFrame, sink: BatchSink, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Process the available data and stop, or keep running if given a `trigger_interval` such as '5 minutes'.

    Progress is checkpointed in `output/checkpoint`. On restart, Spark replays the unfinished batch with the
    same batch ID, so `sink` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(sink).trigger(**trigger).start()


def is_new_batch(batch_id: int, table: Table) -> bool:
    """Return whether the batch has not yet been committed to `table`, whose `mark` must track batch IDs."""
    return table.mark is None or batch_id > table.mark


def epoch_hour(timestamp_col: str) -> Column:
    """Return hours since the Unix epoch for a `timestamp_ntz` column, unaffected by the session time zone or DST."""
    return F.unix_date(F.to_date(timestamp_col)) * 24 + F.hour(timestamp_col)
