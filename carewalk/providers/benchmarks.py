"""Benchmark providers against peers in the same specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import lookup_join, drop_nulls
from carewalk.operators.ordering import with_running_totals
from carewalk.sources.inputs import require_columns

SPECIALTY, SCORE = "pri_spec", "avg_final_score"
_PAYMENT = "tot_mdcr_pymt_amt"
_PATIENTS = "tot_benes"


def specialty_benchmarks(providers: DataFrame) -> DataFrame:
    """Compare each provider's payment per patient and quality score with their specialty.

    `score_percentile` is the share of scored peers with an equal or lower score. Specialty sizes can be heavily
    skewed, so it is computed from a score histogram instead of a window partitioned by specialty.
    """
    require_columns(
        providers, ["npi", SPECIALTY, SCORE, _PAYMENT, _PATIENTS], "providers"
    )
    payment = F.when(F.col(_PATIENTS) > 0, F.col(_PAYMENT))
    patients = F.when(payment.isNotNull(), F.col(_PATIENTS))
    peer_stats = providers.groupBy(SPECIALTY).agg(
        F.count("*").alias("n_peers"),
        (F.sum(payment).cast("double") / F.sum(patients)).alias(
            "peer_payment_per_patient"
        ),
    )
    histogram = drop_nulls(providers, [SCORE]).groupBy(SPECIALTY, SCORE).count()
    percentile_ranks = with_running_totals(
        histogram, [SPECIALTY], [SCORE], weight="count"
    ).select(
        SPECIALTY,
        SCORE,
        (F.col("running_total") / F.col("group_total")).alias("score_percentile"),
    )
    with_peer_stats = lookup_join(providers, peer_stats, [SPECIALTY], match_nulls=True)
    return lookup_join(
        with_peer_stats, percentile_ranks, [SPECIALTY, SCORE], match_nulls=True
    ).select(
        "npi",
        SPECIALTY,
        "n_peers",
        (payment.cast("double") / patients).alias("payment_per_patient"),
        "peer_payment_per_patient",
        "score_percentile",
    )
