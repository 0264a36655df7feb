"""Case status classifier trained on language model labels, as a low-cost alternative to calling the model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.enforcement.fields import CASE_STATUSES
from carewalk.functions.text import distinct_words
from carewalk.operators import learning
from carewalk.sources.scratch import materialize

_TITLE_WEIGHT = 4


def status_terms() -> Column:
    """Tokenize a page into its distinct title and content words.

    The title summarizes the news, so its words are prefixed to form separate terms and repeated for extra weight.
    """
    title_terms = F.transform(
        distinct_words(F.col("title")), lambda word: F.concat(F.lit("title:"), word)
    )
    return F.concat(
        F.flatten(F.array_repeat(title_terms, _TITLE_WEIGHT)),
        distinct_words(F.col("content")),
    )


def predict_status(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """Add a `predicted` case status column based on each page's `title` and `content`."""
    return model.transform(pages.withColumn("terms", status_terms())).select(
        *pages.columns, "predicted"
    )


def classify_statuses(
    pages: DataFrame, output_dir: str, num_features: int = 1 << 14
) -> DataFrame:
    """Train on pages with a known `case_status` and predict a status for every page.

    Terms are hashed into `num_features` features. One fifth of the labelled pages, selected by `article_id`, is
    held out as a test set. Saves the model and its test accuracy under `output_dir`.
    """
    examples = materialize(
        pages.withColumn(
            "label",
            F.when(F.col("case_status").isin(CASE_STATUSES), F.col("case_status")),
        ).select(
            "page_url",
            learning.holdout_split("label", F.col("article_id") % 5 == 0).alias(
                "split"
            ),
            "label",
            status_terms().alias("terms"),
        )
    )
    model = _fit(examples.filter(F.col("split") == "train"), num_features)
    predictions = model.transform(examples).select(
        "page_url", "split", "label", "predicted"
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    accuracy = (
        predictions.filter(F.col("split") == "test").agg(F.avg(is_correct)).first()[0]
    )
    learning.save_model(
        pages.sparkSession, model, output_dir, "test_accuracy", accuracy
    )
    return predictions


def _fit(train: DataFrame, num_features: int) -> PipelineModel:
    """Fit complement naive Bayes, which needs only term counts and is robust to class imbalance."""
    statuses = sorted(
        status for (status,) in train.select("label").distinct().collect()
    )
    if not statuses:
        return learning.build_fallback_model("CAST(NULL AS string)", "predicted")
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="status_number", modelType="complement", smoothing=2.0),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=statuses),
    ]
    label_index = F.array_position(F.lit(statuses), F.col("label")) - 1
    return Pipeline(stages=stages).fit(train.withColumn("status_number", label_index))
