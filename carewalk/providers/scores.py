"""Predict provider quality scores from practice, patient and geographic features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators import learning
from carewalk.providers.benchmarks import SCORE, SPECIALTY
from carewalk.providers.peer_groups import CONDITIONS
from carewalk.sources.scratch import materialize

_MEASURES = [
    "prop_rural_status",
    "bene_avg_age",
    "bene_avg_risk_scre",
    "obesity_among_adults_aged__gte_18_years",
    "current_smoking_among_adults_aged__gte_18_years",
    *CONDITIONS,
]
_SIZE_COLUMNS = ["num_org_mem", "tot_benes", "tot_mdcr_pymt_amt"]

# Hash the specialty under two column names so that specialties stay distinguishable after a hash collision.
_CATEGORICAL_COLUMNS = [SPECIALTY, "specialty_again"]


def build_score_features(providers: DataFrame) -> DataFrame:
    """Return each provider's `npi`, actual score and features. Specialty is the only nullable feature."""
    numeric_cols = [expr.alias(name) for name, expr in _numbers().items()]
    return providers.select(
        "npi",
        SCORE,
        *[F.col(SPECIALTY).alias(name) for name in _CATEGORICAL_COLUMNS],
        *numeric_cols,
    )


def predict_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a `predicted` score, clipped to [0, 100], to the output of `build_score_features`."""
    clipped_score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(100.0))
    return model.transform(features).withColumn("predicted", F.round(clipped_score, 4))


def train_and_predict_scores(providers: DataFrame, output: str) -> DataFrame:
    """Train on 80% of the labeled providers and predict scores for all providers.

    Saves the model under `output`, along with its RMSE on the 20% holdout set.
    """
    features = build_score_features(providers)
    numeric_cols = [
        name
        for name in features.columns
        if name not in ("npi", SCORE, *_CATEGORICAL_COLUMNS)
    ]
    df = materialize(
        features.withColumn(
            "split", learning.holdout_split(SCORE, learning.is_test_id("npi"))
        )
    )
    model = learning.fit_ridge(
        df.filter(F.col("split") == "train"),
        SCORE,
        numeric_cols,
        _CATEGORICAL_COLUMNS,
        fallback="50",
    )
    predictions = predict_scores(model, df)
    learning.save_model(
        df.sparkSession,
        model,
        output,
        "test_rmse",
        learning.holdout_rmse(predictions, SCORE),
    )
    return predictions.select("npi", "split", SCORE, "predicted")


def _numbers() -> dict[str, Column]:
    dual_share = F.try_divide(
        "bene_dual_cnt", F.col("bene_dual_cnt") + F.col("bene_ndual_cnt")
    )
    return learning.impute_features(
        {
            **{name: F.col(name) for name in _MEASURES},
            **{f"log_{name}": F.log1p(name) for name in _SIZE_COLUMNS},
            "dual_share": dual_share,
        }
    )
