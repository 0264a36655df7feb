"""Publish the study's detail table as a catalog view and refresh it when the crosswalk is reissued."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators.joins import lookup_join
from carewalk.plans.crosswalk import to_entries
from carewalk.plans.crosswalk_store import CrosswalkStore, load_crosswalk_files
from carewalk.plans.deductibles import deductible_changes, publish_detail
from carewalk.plans.enrollment import get_latest_members
from carewalk.plans.study import PLAN_KEY, Study
from carewalk.sources.inputs import CATALOG_PREFIX, read_input
from carewalk.sources.table import Table


@dataclass(frozen=True)
class CatalogInputs:
    """Catalog table names for the study's inputs. `crosswalk_files` holds the raw files of the reissued crosswalk."""

    plan_enrollment: str
    plan_crosswalk: str
    crosswalk_files: str
    plan_landscape: str
    state_codes: str


def refresh_published_study(
    spark: SparkSession,
    inputs: CatalogInputs,
    view_name: str,
    output_path: str,
    study: Study = Study(),
) -> DataFrame:
    """Publish the detail table as `view_name`, merge the reissue into the crosswalk, and republish.

    The crosswalk and detail tables are written under `output_path`; the inputs are not modified. The view is replaced
    atomically, so readers see either the old or the new version. Applying the same reissue is idempotent.

    Returns each plan's row count, terminated members and weighted changes before and after the refresh, with a
    `revised` flag indicating whether the reissue changed its entries.
    """
    tables = {
        table: read_input(spark, CATALOG_PREFIX + source, table)
        for table, source in vars(inputs).items()
    }
    members = get_latest_members(tables["plan_enrollment"], tables["state_codes"])
    store = CrosswalkStore(spark, f"{output_path}/crosswalk")
    if not store.entries.exists:
        store.load(to_entries(tables["plan_crosswalk"]))

    def publish_view() -> DataFrame:
        entries = store.entries.read([str(study.year)])
        changes = deductible_changes(members, entries, tables["plan_landscape"], study)
        publish_detail(changes, f"{output_path}/detail")
        return Table(spark, f"{output_path}/detail").expose(view_name)

    before = publish_view()
    reissue = load_crosswalk_files(
        spark, CATALOG_PREFIX + inputs.crosswalk_files, f"{output_path}/reissue"
    )
    actions = store.merge_reissue(reissue, study.year)
    return _compare_plan_totals(before, publish_view(), actions, study)


def _compare_plan_totals(
    before: DataFrame, after: DataFrame, actions: DataFrame, study: Study
) -> DataFrame:
    measures = {
        "rows": F.lit(1),
        "terminated": F.when(
            F.col("cw_status") == study.terminated, F.col("enrollment")
        ),
        "dollars_max": F.col("wt_dd_diff_max"),
        "dollars_min": F.col("wt_dd_diff_min"),
    }
    aggs = {
        f"{measure}_{side}": sum_or_zero(F.when(F.col("side") == side, value))
        for measure, value in measures.items()
        for side in ("before", "after")
    }
    combined = before.withColumn("side", F.lit("before")).unionByName(
        after.withColumn("side", F.lit("after"))
    )
    totals = combined.groupBy(*PLAN_KEY).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    revised = actions.filter("action IN ('inserted', 'updated', 'deleted')").select(
        *PLAN_KEY, F.lit(True).alias("revised")
    )
    return lookup_join(totals, revised.distinct(), PLAN_KEY).select(
        *PLAN_KEY, F.isnotnull("revised").alias("revised"), *aggs
    )
