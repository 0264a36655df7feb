"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would leave a partial table. Here each
write goes to a new directory under `data/`, and a versioned manifest under `commits/` then lists the
directories that make up the table. Readers see either the old or the new snapshot, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carewalk.operators.joins import semi_join, lookup_join
from carewalk.sources.folders import Folder

_DEFAULT_PARTITION = "all"
# Points to a recent commit, so that opening a table does not require listing the whole commit log.
_VERSION_HINT_PATH = "commits/recent"
_HINT_INTERVAL = 16
# Maximum number of directories that appends can accumulate in a partition before it is compacted.
_MOST_FOLDERS = 24


class Table:
    """A snapshot of a table as of construction, plus any writes made through this instance.

    `partition_by` is a low-cardinality expression, such as a month. Its string value names the partition, which is
    the unit of rewrite. Only one writer is supported at a time; a write fails if it finds a newer commit.

    Rows are clustered by partition before writing, so that tasks do not each create a file in every partition.
    `cluster` can be disabled for writes that touch only one or two partitions, or that come from `group`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        cluster: bool = True,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._cluster = cluster
        self._state = {"version": 0, "schema": None, "folders": {}, "mark": None}
        if version := self._last_version():
            self._state = json.loads(self._folder.read_text(_commit_file(version)))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._state["version"] > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the table's partitions."""
        return sorted(self._state["folders"])

    @property
    def mark(self) -> int | None:
        """The last run or batch ID committed atomically with its data."""
        return self._state["mark"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored at {self._folder.path}")
        folders = self._state["folders"]
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        paths = [
            f"{self._folder.path}/{folder}"
            for name in sorted(selected)
            for folder in folders[name]
        ]
        return self._spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot."""
        self._commit(df, self._write(df), mark)
        return self.read()

    def replace_and_complete(
        self, df: DataFrame, derive_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like `replace`, but also add the result of `derive_rows` on the written `df`. Uses that result's schema."""
        base_folder = self._write_folder(df)
        derived_df = derive_rows(
            self._spark.read.schema(df.schema).parquet(
                f"{self._folder.path}/{base_folder}"
            )
        )
        self._commit(
            derived_df,
            {_DEFAULT_PARTITION: [base_folder, self._write_folder(derived_df)]},
        )
        return self.read()

    def expose(self, name: str) -> DataFrame:
        """Create or replace a catalog view over the current snapshot so that it can be queried with SQL."""
        folders = sorted(
            folder
            for partition in self._state["folders"].values()
            for folder in partition
        )
        df = self.read()
        escaped_paths = [
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)
            for path in [self._folder.uri, *folders]
        ]
        path_glob = f"{escaped_paths[0]}/{{{','.join(escaped_paths[1:] or [self._write_folder(df)])}}}"
        columns = ", ".join(map(_quote_identifier, df.columns))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.{_quote_identifier(path_glob)}"
        )
        return self._spark.read.table(name)

    def put(self, partition: str, df: DataFrame) -> DataFrame:
        """Overwrite one named partition with `df`, so that rewriting a batch is idempotent."""
        self._commit(
            df, {**self._state["folders"], partition: [self._write_folder(df)]}
        )
        return self.read([partition])

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str] = (), mark: int | None = None
    ) -> list[str]:
        """Overwrite the given partitions and all those present in `df`, and return their names."""
        written = self._write(df)
        replaced = {*partitions, *written}
        unchanged = {
            name: folder
            for name, folder in self._state["folders"].items()
            if name not in replaced
        }
        self._commit(df, {**unchanged, **written}, mark)
        return sorted(replaced)

    def append(self, df: DataFrame, mark: int | None = None) -> list[str]:
        """Append `df` without rewriting existing data, and return the affected partitions."""
        existing = self._state["folders"]
        written = self._write(df)
        self._commit(
            df,
            {
                **existing,
                **{name: existing.get(name, []) + new for name, new in written.items()},
            },
            mark,
        )
        return sorted(written)

    def append_distinct(self, df: DataFrame) -> list[str]:
        """Append the distinct rows not already in the table, and return all partitions present in `df`."""
        if not self.exists:
            return self.append(df.distinct())
        partitions = self.partitions_of(df)
        self.append(df.distinct().subtract(self.read(partitions).select(df.columns)))
        self.compact(_MOST_FOLDERS)
        return partitions

    def upsert(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        cross_partition_key: Sequence[str] = (),
        mark: int | None = None,
    ) -> list[str]:
        """Upsert `df` and return the names of the rewritten partitions.

        `deduplicate` reduces existing and new rows to one per key. If an update can move a key to another
        partition, pass the key columns as `cross_partition_key` so that the old partition is rewritten too. This
        requires a scan of all existing keys.
        """
        if not self.exists:
            return self.replace_partitions(deduplicate(df), mark=mark)
        if not cross_partition_key:
            partitions = self.partitions_of(df)
            return self.replace_partitions(
                deduplicate(self.read(partitions).unionByName(df)), partitions, mark
            )
        affected_df = semi_join(self.read(), df, cross_partition_key).unionByName(df)
        partitions = self.partitions_of(affected_df)
        unmatched_df = lookup_join(
            self.read(partitions),
            df.select(*cross_partition_key),
            cross_partition_key,
            "left_anti",
        )
        return self.replace_partitions(
            unmatched_df.unionByName(deduplicate(affected_df)), partitions, mark
        )

    def compact(self, max_folders: int = 1) -> list[str]:
        """Compact partitions that span more than `max_folders` directories, and return their names."""
        fragmented = [
            name
            for name, folders in self._state["folders"].items()
            if len(folders) > max_folders
        ]
        for name in fragmented:
            self.put(name, self.read([name]).hint("rebalance"))
        return sorted(fragmented)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` map to."""
        if self._partition_by is None:
            return [_DEFAULT_PARTITION]
        names_df = (
            df.select(self._partition_by.alias("part"))
            .distinct()
            .select(_partition_name(F.col("part")))
        )
        return sorted(name for (name,) in names_df.collect())

    def group(self, df: DataFrame, keys: Sequence[str]) -> GroupedData:
        """Group `df` by partition name (`part`) and `keys`. The keys must determine the partition.

        Grouping and writing share one shuffle: each task gets an evenly sized key range spanning few partitions.
        """
        partitioned_df = df.withColumn("part", _partition_name(self._partition_by))
        return partitioned_df.repartitionByRange("part", *keys).groupBy("part", *keys)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced data directories, which a retention job can delete while no other job is running."""
        folders = set()
        for write_id in self._folder.names("data"):
            folders.update(
                [f"data/{write_id}/{part}" for part in self._parts(f"data/{write_id}")]
                or [f"data/{write_id}"]
            )
        return sorted(
            f"{self._folder.path}/{name}"
            for name in folders.difference(*self._state["folders"].values())
        )

    def _last_version(self) -> int:
        hint = (
            self._folder.read_text(_VERSION_HINT_PATH)
            if self._folder.has(_VERSION_HINT_PATH)
            else ""
        )
        version = int(hint) if hint.isdecimal() else 0
        while self._folder.has(_commit_file(version + 1)):
            version += 1
        return version

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        if self._partition_by is None:
            return {_DEFAULT_PARTITION: [self._write_folder(df)]}
        df = df.withColumn("part", _partition_name(self._partition_by))
        folder = self._write_folder(
            df.hint("rebalance", "part") if self._cluster else df, ["part"]
        )
        return {
            unquote(part.removeprefix("part=")): [f"{folder}/{part}"]
            for part in self._parts(folder)
        }

    def _parts(self, folder: str) -> list[str]:
        return [name for name in self._folder.names(folder) if name.startswith("part=")]

    def _write_folder(
        self, df: DataFrame, partition_columns: list[str] | None = None
    ) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{folder}", partitionBy=partition_columns)
        return folder

    def _commit(
        self, df: DataFrame, folders: dict[str, str], mark: int | None = None
    ) -> None:
        state = {
            "version": self._state["version"] + 1,
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "mark": self.mark if mark is None else mark,
        }
        self._folder.create_text(_commit_file(state["version"]), json.dumps(state))
        self._state = state
        if state["version"] % _HINT_INTERVAL == 0:
            self._folder.write_text(_VERSION_HINT_PATH, str(state["version"]))


def bucketed_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    buckets: int | None,
    within: Sequence[str] = (),
    cluster: bool = True,
) -> Table:
    """Open a table hash-partitioned by `keys`, so that updates read and rewrite only the affected buckets.

    Each distinct value of the `within` columns has its own buckets. The bucket count defaults to Spark's default
    parallelism and is encoded in the partition names. A non-empty table keeps its existing bucket count.
    """
    partitions = Table(spark, path).partitions
    buckets = (
        int(partitions[0].rpartition("-")[2])
        if partitions
        else buckets or spark.sparkContext.defaultParallelism
    )
    bucket_expr = F.concat_ws(
        "-", *within, F.pmod(F.xxhash64(*keys), buckets), F.lit(f"of-{buckets}")
    )
    return Table(spark, path, bucket_expr, cluster)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at `path` with `df`, and return the new snapshot."""
    return Table(df.sparkSession, path).replace(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at `path`."""
    return Table(spark, path).read()


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _partition_name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("null"))
