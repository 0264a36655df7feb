"""Predict plan termination risk and next-year deductibles."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.functions.numbers import sum_or_zero
from carewalk.operators import learning
from carewalk.operators.joins import drop_nulls
from carewalk.operators.ordering import latest_snapshot
from carewalk.plans.crosswalk import to_entries, flag_terminated
from carewalk.plans.enrollment import with_plan_keys
from carewalk.plans.landscape import DEDUCTIBLE, in_year
from carewalk.plans.study import DRUG_PLAN, PLAN_KEY, STATEWIDE_MARKERS, Study
from carewalk.sources.scratch import materialize

_PLAN_ID_COLUMNS = ["contract_id", "plan_id"]
_RISK_FEATURES = [
    "log_members",
    "inverse_size",
    "is_drug_plan",
    "is_listed",
    "mean_deductible",
]
_DEDUCTIBLE_FEATURES = [
    "level",
    "level_squared",
    "zero_share",
    "statewide_share",
    "statewide_zero_share",
    "last_change",
    "is_new",
    "log_members",
]

# Smoothing term added to each plan's member count so that very small plans do not dominate the fit.
_SMALL_PLAN_THRESHOLD = 100


def build_risk_features(
    enrollment: DataFrame, landscape: DataFrame, snapshot_date: date
) -> DataFrame:
    """Build point-in-time features for each plan in a snapshot, using only data as of `snapshot_date`."""
    plans = (
        drop_nulls(enrollment, _PLAN_ID_COLUMNS)
        .filter(F.col("snapshot_date") == snapshot_date)
        .groupBy(*_PLAN_ID_COLUMNS)
        .agg(
            sum_or_zero("enrollment").alias("members"),
            F.max(F.col("plan_type").eqNullSafe(DRUG_PLAN)).alias("is_drug_plan"),
        )
    )
    mean_deductibles = (
        landscape.filter(
            F.col("snapshot_date").between(
                date(snapshot_date.year, 1, 1), snapshot_date
            )
        )
        .groupBy(*_PLAN_ID_COLUMNS)
        .agg(F.avg(DEDUCTIBLE).alias("deductible"))
    )
    smoothed_size = F.greatest("members", F.lit(0)) + _SMALL_PLAN_THRESHOLD
    return plans.join(mean_deductibles, _PLAN_ID_COLUMNS, "left").withColumns(
        {
            "log_members": F.log(smoothed_size),
            "inverse_size": _SMALL_PLAN_THRESHOLD / smoothed_size,
            "is_listed": F.col("deductible").isNotNull(),
            "mean_deductible": learning.finite_or_zero(F.col("deductible")),
        }
    )


def score_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `risk`, the termination probability from 0 to 1, to the output of `build_risk_features`."""
    scored_df = model.transform(features_df)
    if "risk" in scored_df.columns:
        return scored_df
    return scored_df.withColumn("risk", F.round(vector_to_array("probability")[1], 6))


def predict_termination_risk(
    enrollment: DataFrame,
    crosswalk: DataFrame,
    landscape: DataFrame,
    train_on: date,
    score_on: date,
    output: str,
) -> DataFrame:
    """Train a classifier on one snapshot and that year's terminations, then score the plans in a later snapshot.

    Saves the model under `output`, along with its ROC AUC on the scored plans.
    """

    def build_labeled_features(snapshot_date: date) -> DataFrame:
        features_df = with_plan_keys(
            build_risk_features(enrollment, landscape, snapshot_date)
        )
        flagged_df = flag_terminated(
            features_df, to_entries(crosswalk, snapshot_date.year)
        ).withColumnsRenamed(dict(zip(PLAN_KEY, _PLAN_ID_COLUMNS)))
        return materialize(
            flagged_df.withColumn("label", F.col("terminated").cast("double"))
        )

    model = _fit_risk_model(build_labeled_features(train_on))
    scored_df = score_risk(model, build_labeled_features(score_on))
    auc = None
    if 0 < _base_rate(scored_df) < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored_df)
    learning.save_model(enrollment.sparkSession, model, output, "area_under_roc", auc)
    return scored_df.select(*_PLAN_ID_COLUMNS, "members", "terminated", "risk")


def build_deductible_features(
    landscape: DataFrame, enrollment: DataFrame, study: Study
) -> DataFrame:
    """Build features for each plan with a current deductible. Only the target, `dd_next`, uses next year's data."""
    is_current_year = in_year(study.year)
    deductible = F.col(DEDUCTIBLE)
    is_zero = deductible == 0
    is_statewide = F.col("county").isin(STATEWIDE_MARKERS)
    share_conditions = {
        "zero_share": is_zero,
        "statewide_share": is_statewide,
        "statewide_zero_share": is_zero & is_statewide,
    }
    plans = (
        drop_nulls(landscape, [*_PLAN_ID_COLUMNS, DEDUCTIBLE])
        .filter(in_year(study.year - 1) | is_current_year | in_year(study.next_year))
        .groupBy(*_PLAN_ID_COLUMNS)
        .agg(
            F.avg(F.when(in_year(study.year - 1), deductible)).alias("dd_before"),
            F.avg(F.when(is_current_year, deductible)).alias("dd_curr"),
            F.avg(F.when(in_year(study.next_year), deductible)).alias("dd_next"),
            *[
                F.try_divide(
                    F.count_if(is_current_year & condition), F.count_if(is_current_year)
                ).alias(name)
                for name, condition in share_conditions.items()
            ],
        )
        .filter(F.col("dd_curr").isNotNull())
    )
    plan_sizes = (
        latest_snapshot(
            enrollment.filter(F.col("snapshot_date") < date(study.next_year, 1, 1))
        )
        .groupBy(*_PLAN_ID_COLUMNS)
        .agg(
            F.sum("enrollment").alias("members"), F.min("plan_type").alias("plan_type")
        )
    )
    return plans.join(plan_sizes, _PLAN_ID_COLUMNS, "left").withColumns(
        {
            "level": learning.finite_or_zero(F.col("dd_curr")),
            "level_squared": learning.finite_or_zero(F.pow("dd_curr", 2)),
            "last_change": learning.finite_or_zero(
                F.col("dd_curr") - F.col("dd_before")
            ),
            "is_new": F.col("dd_before").isNull(),
            "log_members": F.log1p(F.greatest("members", F.lit(0))),
        }
    )


def score_deductibles(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the `predicted` deductible, rounded to cents, to the output of `build_deductible_features`."""
    return model.transform(features_df).withColumn(
        "predicted", F.round(F.greatest("prediction", F.lit(0.0)), 2)
    )


def predict_next_deductibles(
    landscape: DataFrame, enrollment: DataFrame, study: Study, output: str
) -> DataFrame:
    """Predict each plan's mean deductible for next year. The train/test split is grouped by contract.

    Saves the model under `output`, along with its RMSE on the test set.
    """
    split = learning.holdout_split("dd_next", learning.is_test_id("contract_id"))
    features_df = materialize(
        build_deductible_features(landscape, enrollment, study).withColumn(
            "split", split
        )
    )
    train_df = features_df.filter(F.col("split") == "train")
    model = learning.fit_ridge(
        train_df, "dd_next", _DEDUCTIBLE_FEATURES, ["plan_type"], fallback="level"
    )
    scored_df = score_deductibles(model, features_df)
    learning.save_model(
        features_df.sparkSession,
        model,
        output,
        "test_rmse",
        learning.holdout_rmse(scored_df, "dd_next"),
    )
    return scored_df.select(
        *_PLAN_ID_COLUMNS, "split", "dd_curr", "dd_next", "predicted"
    )


def _fit_risk_model(train_df: DataFrame) -> PipelineModel:
    base_rate = _base_rate(train_df)
    if not 0 < base_rate < 1:
        return learning.build_fallback_model(f"{base_rate}D", "risk")
    assembler = VectorAssembler(inputCols=_RISK_FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)]
    ).fit(train_df)


def _base_rate(labeled_df: DataFrame) -> float:
    return labeled_df.agg(F.avg("label")).first()[0] or 0.0
