"""Load raw crosswalk files and merge reissued crosswalks into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join
from carewalk.plans.crosswalk import ENTRY_KEY, deduplicate_entries
from carewalk.plans.study import PLAN_KEY, SUCCESSOR_KEY
from carewalk.sources.delimited import (
    DelimitedFormat,
    explode_file_lines,
    read_folder_lines,
    parse_lines,
)
from carewalk.sources.inputs import CATALOG_PREFIX, read_input
from carewalk.sources.scratch import materialize
from carewalk.sources.table import Table, publish

# File format of the published crosswalks.
CROSSWALK_FORMAT = DelimitedFormat(
    columns={
        "PREVIOUS_CONTRACT_ID": "cid_curr",
        "PREVIOUS_PLAN_ID": "pid_curr",
        "CURRENT_CONTRACT_ID": "cid_next",
        "CURRENT_PLAN_ID": "pid_next",
        "STATUS": "cw_status",
        "PLAN_NAME": "plan_name",
    },
    separator="\t",
    encoding="ISO-8859-1",
    null_tokens=("", "NA", "N/A"),
)


def load_crosswalk_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse raw files, writing valid lines to `output/lines` and invalid lines to `output/quarantine`.

    `source` is a directory of files or, if it is `table:NAME` or ends in `.parquet`, a table of `file_name` and `body`.
    Returns the valid lines.
    """
    if source.startswith(CATALOG_PREFIX) or source.rstrip("/").endswith(".parquet"):
        raw_lines = explode_file_lines(
            read_input(spark, source, "crosswalk_files"), CROSSWALK_FORMAT.encoding
        )
    else:
        raw_lines = read_folder_lines(spark, source, CROSSWALK_FORMAT.encoding)
    parsed_df = materialize(parse_lines(raw_lines, CROSSWALK_FORMAT))
    publish(
        parsed_df.filter("reason IS NOT NULL").select("file_name", "line", "reason"),
        f"{output}/quarantine",
    )
    return publish(
        parsed_df.filter("reason IS NULL").drop("line", "reason"), f"{output}/lines"
    )


def lines_to_entries(lines: DataFrame, year: int) -> DataFrame:
    """Convert valid lines to crosswalk entries for `year`. The raw files do not include the year."""
    return lines.withColumn("from_year", F.lit(year)).select(*ENTRY_KEY, "cw_status")


def compare_reissue(
    stored_entries: DataFrame, reissued_entries: DataFrame
) -> DataFrame:
    """Compare one year's stored and reissued entries and return the merge action for each entry.

    A reissue only affects the source plans it contains: their stored entries are deleted if missing from
    the reissue, while the entries of all other plans are kept.
    """
    is_new = F.col("is_new")
    comparison_df = (
        stored_entries.withColumn("is_new", F.lit(False))
        .unionByName(reissued_entries.withColumn("is_new", F.lit(True)))
        .groupBy(*PLAN_KEY, *SUCCESSOR_KEY)
        .agg(
            F.max(~is_new).alias("was_stored"),
            F.max(is_new).alias("is_reissued"),
            F.min(F.when(~is_new, F.col("cw_status"))).alias("old_status"),
            F.min(F.when(is_new, F.col("cw_status"))).alias("reissued_status"),
        )
    )
    reissued_plans = (
        reissued_entries.select(*PLAN_KEY)
        .distinct()
        .withColumn("plan_is_named", F.lit(True))
    )
    action = (
        F.when(~F.col("was_stored"), "inserted")
        .when(
            F.col("is_reissued")
            & F.col("old_status").eqNullSafe(F.col("reissued_status")),
            "unchanged",
        )
        .when(F.col("is_reissued"), "updated")
        .when(F.col("plan_is_named"), "deleted")
        .otherwise("kept")
    )
    new_status = F.when(action == "kept", F.col("old_status")).otherwise(
        F.col("reissued_status")
    )
    return lookup_join(comparison_df, reissued_plans, PLAN_KEY).select(
        *PLAN_KEY,
        *SUCCESSOR_KEY,
        action.alias("action"),
        "old_status",
        new_status.alias("new_status"),
    )


class CrosswalkStore:
    """Stores the deduplicated crosswalk for all years and the latest merge's change report under `output`."""

    def __init__(self, spark: SparkSession, output: str):
        self.entries = Table(
            spark, f"{output}/entries", partition_by=F.col("from_year")
        )
        self.changes = Table(spark, f"{output}/changes")

    def load(self, entries: DataFrame) -> None:
        """Overwrite the entire crosswalk with the deduplicated entries."""
        self.entries.replace(deduplicate_entries(entries))

    def merge_reissue(self, lines: DataFrame, year: int) -> DataFrame:
        """Merge a reissue's valid lines into the `year` partition in a single commit and return the change report."""
        reissued_entries = lines_to_entries(lines, year)
        stored_entries = (
            self.entries.read([str(year)])
            if self.entries.exists
            else reissued_entries.limit(0)
        )
        changes = self.changes.replace(
            compare_reissue(stored_entries, reissued_entries)
        )
        merged_entries = changes.filter(F.col("action") != "deleted").withColumnRenamed(
            "new_status", "cw_status"
        )
        self.entries.replace_partitions(
            lines_to_entries(merged_entries, year), [str(year)]
        )
        return changes
