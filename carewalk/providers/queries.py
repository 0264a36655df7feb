"""Entry points for the provider reports. Each runs on a directory of input tables.

Reports that write tables use a new scratch directory. To keep the output, call the underlying job directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewalk.providers.benchmarks import specialty_benchmarks
from carewalk.providers.peer_groups import cluster_providers
from carewalk.providers.profile import profile_against_dictionary
from carewalk.providers.scores import train_and_predict_scores
from carewalk.sources.inputs import load
from carewalk.sources.scratch import new_scratch_path


def provider_dictionary_profile(
    spark: SparkSession, data_dir: str, file_name: str = "public/providers.xml"
) -> DataFrame:
    """Profile each field and report whether it appears in the provider table, its data dictionary, or both."""
    dictionary = load(spark, data_dir, "shared_catalogs").filter(
        F.col("file_name") == file_name
    )
    return profile_against_dictionary(load(spark, data_dir, "providers"), dictionary)


def provider_specialty_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's payment per patient and quality score with their specialty."""
    return specialty_benchmarks(load(spark, data_dir, "providers"))


def provider_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a quality score for every provider, including those without a recorded score."""
    return train_and_predict_scores(
        load(spark, data_dir, "providers"), new_scratch_path(spark, "provider-scores")
    )


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into five peer groups by their patients' chronic conditions."""
    return cluster_providers(
        load(spark, data_dir, "providers"), new_scratch_path(spark, "peer-group-means")
    )
