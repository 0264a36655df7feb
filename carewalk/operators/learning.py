"""Shared ML utilities: holdout splits, feature imputation, and persistence of models and their metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.sources.table import publish, read_table

_CATEGORY_SLOTS = 256

_log = logging.getLogger(__name__)


def holdout_split(label_col: str, is_test: Column) -> Column:
    """Assign each row to 'test' or 'train', or to 'unlabelled' if its label is null."""
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def is_test_id(id_col: str) -> Column:
    """Deterministically select about 20% of IDs for the test set: those ending in 0 or 5."""
    return F.right(F.col(id_col), F.lit(1)).isin("0", "5")


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Cast the value to double, replacing null, NaN and infinity with 0."""
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def impute_features(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Impute each column with `finite_or_zero` and add a `<name>_missing` indicator for imputed values."""
    features = {}
    for name, column in columns.items():
        features[name] = finite_or_zero(column)
        features[f"{name}_missing"] = ~is_finite(column).eqNullSafe(True)
    return features


def build_fallback_model(
    prediction_expr: str, output_col: str = "prediction"
) -> PipelineModel:
    """Build a model that predicts with a SQL expression, for use when there is no usable training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {prediction_expr} AS {output_col} FROM __THIS__"
            )
        ]
    )


def fit_ridge(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    fallback: str,
) -> PipelineModel:
    """Fit a ridge regression in one pass. If no row has a finite label, predict the SQL expression `fallback`.

    Categorical features are hashed, so unseen categories can be scored and no vocabulary needs to be collected.
    """
    train_df = train_df.filter(is_finite(label_col))
    if train_df.isEmpty():
        return build_fallback_model(f"CAST({fallback} AS double)")
    stages = [
        FeatureHasher(
            numFeatures=_CATEGORY_SLOTS,
            inputCols=list(categorical_cols),
            outputCol="categories",
        ),
        VectorAssembler(inputCols=[*numeric_cols, "categories"], outputCol="features"),
        LinearRegression(labelCol=label_col, solver="normal", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train_df)


def holdout_rmse(predictions: DataFrame, label_col: str) -> float | None:
    """Return the root mean squared error of `predicted` on the test split, or None if the split is empty."""
    squared_error = F.pow(F.col("predicted") - F.col(label_col), 2)
    return (
        predictions.filter(F.col("split") == "test")
        .agg(F.sqrt(F.avg(squared_error)))
        .first()[0]
    )


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    output_dir: str,
    metric: str,
    value: float | None,
) -> None:
    """Save a model under `output_dir`, then mark it as current by publishing the `report` table there."""
    model_path = f"models/{uuid.uuid4().hex}"
    model.save(f"{output_dir}/{model_path}")
    columns = {
        "model": F.lit(model_path),
        "metric": F.lit(metric),
        "value": F.lit(value).cast("double"),
    }
    publish(
        spark.range(1, numPartitions=1).withColumns(columns).drop("id"),
        f"{output_dir}/report",
    )
    _log.info("Stored %s/%s with %s = %s", output_dir, model_path, metric, value)


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the current model saved under `output_dir` by a training job."""
    return PipelineModel.load(
        f"{output_dir}/{read_table(spark, f'{output_dir}/report').first()['model']}"
    )
