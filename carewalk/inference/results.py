"""Persisted results for inference jobs that are rerun until every key succeeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.operators.ordering import latest_per_key
from carewalk.sources.scratch import materialize
from carewalk.sources.table import Table

_UNFINISHED = "unfinished"


class RunResults:
    """A results table with a `key` column and an `error` column. A key is finished when its error is null.

    Finished rows stay in the partition of the run that wrote them, so an upsert rewrites only the
    unfinished rows, regardless of table size.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        partition = F.when(
            F.col("error").isNull(), F.col("last_run").cast("string")
        ).otherwise(_UNFINISHED)
        self._table = Table(spark, path, partition_by=partition, cluster=False)
        self._key = key

    @property
    def last_run(self) -> int:
        """The number of the last committed run, or 0 if there is none."""
        return self._table.mark or 0

    def read(self) -> DataFrame:
        """Return all rows, each with the `last_run` that wrote it."""
        return self._table.read()

    def unfinished(self) -> DataFrame:
        """Return the rows that have an error."""
        return self._table.read([_UNFINISHED])

    def upsert(self, rows: DataFrame, run: int) -> None:
        """Upsert a run's rows. Each key must be new or unfinished."""
        rows = rows.withColumn("last_run", F.lit(run))
        if self._table.exists:
            rows = rows.unionByName(
                self.unfinished().join(rows, self._key, "left_anti"),
                allowMissingColumns=True,
            )
        self._table.replace_partitions(rows, [_UNFINISHED], mark=run)

    def refresh(self, rows: DataFrame, run: int) -> None:
        """Upsert one row per key, allowing keys that are already finished. An error never overwrites a success."""
        deduplicate = partial(
            latest_per_key,
            keys=[self._key],
            order_by=[F.col("error").isNull(), "last_run"],
        )
        self._table.upsert(
            materialize(rows.withColumn("last_run", F.lit(run))),
            deduplicate,
            [self._key],
            mark=run,
        )
