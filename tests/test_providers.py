"""Test provider profiling and peer group clustering against Python reference implementations."""

from statistics import fmean

import numpy as np
import pytest

from carewalk.providers import queries
from carewalk.providers.peer_groups import CONDITIONS, cluster_providers
from carewalk.providers.profile import profile_columns
from carewalk.sources.inputs import load
from carewalk.sources.table import read_table
from tests.support import assert_rows_equal, read_records
from tests.test_catalogs import flatten


def test_dictionary_profile(spark, folder):
    providers = read_records(folder, "providers")
    body = {
        file["file_name"]: file["body"]
        for file in read_records(folder, "shared_catalogs")
    }["public/providers.xml"]
    categories = {
        name.lower(): category
        for _, _, category, _, name, _ in reversed(flatten(body))
        if name is not None
    }

    expected = [
        (name, "absent", categories[name], *[None] * 5)
        for name in categories.keys() - providers[0].keys()
    ]
    for name in providers[0]:
        values = [row[name] for row in providers if row[name] is not None]
        numbers = [float(value) for value in values if not isinstance(value, str)]
        summary = (
            (min(numbers), max(numbers), fmean(numbers)) if numbers else (None,) * 3
        )
        presence = "both" if name in categories else "undocumented"
        n_null = len(providers) - len(values)
        expected.append(
            (name, presence, categories.get(name), n_null, len(set(values)), *summary)
        )
    assert_rows_equal(queries.provider_dictionary_profile(spark, folder), expected)


def test_profile_columns_returns_exact_distinct_counts(spark):
    df = spark.createDataFrame(
        [(2**60, 0.0, None), (2**60 + 1, -0.0, None)],
        "`Big.Id` long, zero double, blank int",
    )
    profile_df = profile_columns(df).select(
        "field", "n_null", "n_distinct", "mean_value"
    )
    assert_rows_equal(
        profile_df,
        [("big.id", 0, 2, 2.0**60), ("zero", 0, 1, 0.0), ("blank", 2, 0, None)],
    )


def test_peer_group_inertia_does_not_exceed_feature_sum_quintile_baseline(
    spark, folder, output
):
    result = {
        row.npi: row
        for row in cluster_providers(load(spark, folder, "providers"), output).collect()
    }
    features = {
        row["npi"]: [row[name] for name in CONDITIONS]
        for row in read_records(folder, "providers")
    }
    complete_npis = sorted(
        (npi for npi in features if None not in features[npi]),
        key=lambda npi: (sum(features[npi]), npi),
    )
    assert {result[npi][1:] for npi in features.keys() - set(complete_npis)} == {
        (False, None, None)
    }

    points = np.array([features[npi] for npi in complete_npis])
    labels = np.array([result[npi].peer_group for npi in complete_npis])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(points)), labels]
    assert [result[npi].distance for npi in complete_npis] == pytest.approx(
        assigned_distances
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert sum(assigned_distances**2) <= sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    stored_centroids = (
        read_table(spark, output).orderBy("peer_group").select(CONDITIONS)
    )
    assert np.array(stored_centroids.collect()) == pytest.approx(centroids)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_form_separate_clusters(spark, output, distinct):
    values = [0.0] * 200 + [float(value) for value in range(distinct)]
    providers = spark.createDataFrame(
        [(str(n), *[value] * 6) for n, value in enumerate(values)], ["npi", *CONDITIONS]
    )
    groups = (
        cluster_providers(providers, output).select("peer_group", "distance").distinct()
    )
    assert_rows_equal(groups, [(group, 0.0) for group in range(distinct)])
