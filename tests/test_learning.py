"""Test the ML models for held-out performance against baselines, data leakage and persistence."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carewalk.enforcement.classifier import classify_statuses, predict_status
from carewalk.enforcement.fields import CASE_STATUSES
from carewalk.enforcement.topics import discover_topics
from carewalk.operators.learning import is_test_id, load_model
from carewalk.plans import forecasts
from carewalk.plans.landscape import DEDUCTIBLE, in_year
from carewalk.plans.study import Study
from carewalk.providers import scores
from carewalk.reports import REPORTS
from carewalk.sources.inputs import load, load_all
from carewalk.sources.table import read_table
from tests.support import assert_rows_equal, data_dir, make_input, get_physical_plan

TRAIN_ON = date(2023, 12, 1)
SCORE_ON = date(2024, 10, 1)
RISK_INPUTS = ["plan_enrollment", "plan_crosswalk", "plan_landscape"]


def rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def area_under_roc(score, label):
    positives = label.sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * (~label).sum()
    )


def read_report_value(spark, output):
    return read_table(spark, f"{output}/report").first().value


def test_risk_auc_is_near_or_above_plan_size_baseline(spark, output):
    enrollment, crosswalk, landscape = load_all(spark, data_dir("sf0.1"), *RISK_INPUTS)
    result = forecasts.predict_termination_risk(
        enrollment, crosswalk, landscape, TRAIN_ON, SCORE_ON, output
    )
    plans = result.toPandas()
    auc = area_under_roc(plans.risk, plans.terminated)
    assert auc > max(0.5, area_under_roc(-plans.members, plans.terminated) - 0.02)
    assert read_report_value(spark, output) == pytest.approx(auc, abs=0.002)

    rescored_df = forecasts.score_risk(
        load_model(spark, output),
        forecasts.build_risk_features(enrollment, landscape, SCORE_ON),
    )
    assert_rows_equal(
        rescored_df.select("contract_id", "plan_id", "risk"),
        result.select("contract_id", "plan_id", "risk"),
    )


def test_risk_model_does_not_leak_future_data(spark, awkward_dir, output):
    enrollment, crosswalk, landscape = load_all(spark, awkward_dir, *RISK_INPUTS)
    full_result = forecasts.predict_termination_risk(
        enrollment, crosswalk, landscape, TRAIN_ON, SCORE_ON, output
    )
    historical_inputs = crosswalk.where("from_year < 2024"), landscape.where(
        ~in_year(2025)
    )
    historical_result = forecasts.predict_termination_risk(
        enrollment, *historical_inputs, TRAIN_ON, SCORE_ON, output
    )
    assert_rows_equal(
        full_result.drop("terminated"), historical_result.drop("terminated")
    )
    assert all(0 <= row.risk <= 1 for row in full_result.collect())


def test_deductible_model_outperforms_mean_change_baseline(spark, output):
    tables = load_all(spark, data_dir("sf0.1"), "plan_landscape", "plan_enrollment")
    plans = forecasts.predict_next_deductibles(*tables, Study(), output).toPandas()
    train = plans[plans.split == "train"]
    test = plans[plans.split == "test"]
    test_rmse = rmse(test.predicted, test.dd_next)
    assert test_rmse < rmse(
        test.dd_curr + (train.dd_next - train.dd_curr).mean(), test.dd_next
    )
    assert read_report_value(spark, output) == pytest.approx(test_rmse)


def test_held_out_deductibles_do_not_influence_predictions(spark, awkward_dir, output):
    landscape, enrollment = load_all(
        spark, awkward_dir, "plan_landscape", "plan_enrollment"
    )
    label_offset = F.when(in_year(2025) & is_test_id("contract_id"), 999).otherwise(0)
    original, perturbed = (
        forecasts.predict_next_deductibles(df, enrollment, Study(), output)
        .drop("dd_next")
        .collect()
        for df in (
            landscape,
            landscape.withColumn(DEDUCTIBLE, F.col(DEDUCTIBLE) + label_offset),
        )
    )
    assert_rows_equal(original, perturbed)
    assert {"train", "test"} <= {row.split for row in original} and all(
        row.predicted >= 0 for row in original
    )


def test_provider_score_model_outperforms_specialty_mean_baseline(spark, output):
    providers = load(spark, data_dir("sf0.01"), "providers")
    result = scores.train_and_predict_scores(providers, output)
    predictions = result.join(
        providers.select("npi", "pri_spec").fillna(""), "npi"
    ).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    specialty_baseline = test.pri_spec.map(
        train.groupby("pri_spec").avg_final_score.mean()
    )
    assert rmse(test.predicted, test.avg_final_score) < rmse(
        specialty_baseline, test.avg_final_score
    )

    rescored_df = scores.predict_scores(
        load_model(spark, output), scores.build_score_features(providers)
    )
    assert_rows_equal(
        rescored_df.select("npi", "predicted"), result.select("npi", "predicted")
    )


def test_held_out_scores_do_not_influence_predictions(spark, awkward_dir, output):
    providers = load(spark, awkward_dir, "providers")
    perturbed_score = F.col("avg_final_score") + is_test_id("npi").cast("int") * 20
    original, perturbed = (
        scores.train_and_predict_scores(df, output).select("npi", "predicted").collect()
        for df in (providers, providers.withColumn("avg_final_score", perturbed_score))
    )
    assert_rows_equal(original, perturbed)
    assert all(0 <= row.predicted <= 100 for row in original)


def test_status_classifier_meets_accuracy_threshold_on_small_dataset(spark):
    pages = REPORTS["case_status_classifier"](spark, data_dir("sf0.01")).toPandas()
    test = pages[pages.split == "test"]
    assert (test.predicted == test.label).mean() >= 0.75
    assert set(pages.predicted) == set(CASE_STATUSES)


def test_status_classifier_uses_record_labels_and_scores_empty_pages(
    spark, awkward_dir, output
):
    records = REPORTS["extract_records"](spark, awkward_dir)
    expected = [
        (
            (row.page_url, "train" if row.article_id % 5 else "test", row.case_status)
            if row.case_status in CASE_STATUSES
            else (row.page_url, "unlabelled", None)
        )
        for row in records.collect()
    ]
    assert_rows_equal(
        REPORTS["case_status_classifier"](spark, awkward_dir).drop("predicted"),
        expected,
    )

    predictions = classify_statuses(records, output).select("page_url", "predicted")
    assert {row.predicted for row in predictions.collect()} <= set(CASE_STATUSES)
    assert_rows_equal(
        predict_status(load_model(spark, output), records).select(
            "page_url", "predicted"
        ),
        predictions,
    )


def test_topic_model_recovers_synthetic_schemes(spark, output):
    schemes = [
        [f"{stem}{letter}" for letter in "abcdefgh"]
        for stem in ("brace", "rent", "pill", "chart", "boat")
    ]
    rng = Random(5)
    rows = [{"page_url": "empty"}] + [
        {
            "page_url": str(n),
            "content": f"The filing names Roe: {' '.join(rng.sample(schemes[n % 5], 6))}",
        }
        for n in range(200)
    ]
    articles = make_input(
        spark, "enforcement_articles", rows * 2, fetched_at=datetime(2025, 1, 1)
    )
    pages = {
        row.page_url: row
        for row in discover_topics(articles, output, n_topics=12).collect()
    }

    assert pages.pop("empty")[1:] == (None,) * 4
    assert len(pages) == 200 and all(
        sum(page.topic_mix) == pytest.approx(1) for page in pages.values()
    )
    assert (
        np.mean(
            [
                set(page.topic_words) == set(schemes[int(url) % 5])
                for url, page in pages.items()
            ]
        )
        >= 0.6
    )
    assert read_table(spark, f"{output}/topics").count() == 12


def test_topic_model_recovers_schemes_from_capitalised_titles(spark, output):
    schemes = [
        "Kickbacks For Braces Orders",
        "PHANTOM HOSPICE VISITS BILLED",
        "Подделка Рецептов В Аптеке",
    ]
    rows = [{"page_url": str(n), "title": schemes[n % 3]} for n in range(90)]
    articles = make_input(
        spark,
        "enforcement_articles",
        rows,
        content="Read on.",
        fetched_at=datetime(2025, 1, 1),
    )
    for page in discover_topics(articles, output, n_topics=6).collect():
        assert set(schemes[int(page.page_url) % 3].lower().split()) <= set(
            page.topic_words
        )


def test_topic_model_does_not_downweight_rare_terms(spark, output):
    rows = [
        {
            "page_url": str(n),
            "content": f"The indicted {'abcd'[n % 4] if n > 1 else 'rare'}",
        }
        for n in range(400)
    ]
    discover_topics(
        make_input(
            spark, "enforcement_articles", rows, fetched_at=datetime(2025, 1, 1)
        ),
        output,
        4,
    )
    terms = spark.createDataFrame(
        [([word],) for word in ("rare", "c", "the", "indicted")], "terms array<string>"
    )
    feature_rows = load_model(spark, output).transform(terms).collect()
    rare_weight, typical_weight, common_weight, procedural_weight = (
        row.features.norm(1) for row in feature_rows
    )
    assert rare_weight == typical_weight > common_weight > procedural_weight > 0


def test_topic_words_include_all_terms_on_hash_collision(spark, output):
    rows = [
        {"page_url": str(n), "content": "braces" if n % 3 else "hospice"}
        for n in range(30)
    ]
    rows += [{"page_url": f"empty {n}"} for n in range(30)]
    articles = make_input(
        spark, "enforcement_articles", rows, fetched_at=datetime(2025, 1, 1)
    )
    pages = (
        discover_topics(articles, output, n_topics=2, slots=1)
        .where("topic IS NOT NULL")
        .collect()
    )
    assert [page.topic_words for page in pages] == [["braces", "hospice"]] * 30


def test_reading_topic_distributions_does_not_rerun_inference(spark, output):
    rows = [
        {"page_url": str(n), "content": "braces" if n % 3 else "hospice"}
        for n in range(6)
    ]
    articles = make_input(
        spark, "enforcement_articles", rows, fetched_at=datetime(2025, 1, 1)
    )
    pages = discover_topics(articles, output, n_topics=2)
    assert "UDF" not in get_physical_plan(pages)
    assert [sum(page.topic_mix) for page in pages.collect()] == pytest.approx([1] * 6)


def test_status_classifier_learns_from_rare_non_latin_terms(spark, output):
    rows = [
        (str(n), n, f"Notice {'ab'[n % 2]}", "", CASE_STATUSES[n % 2])
        for n in range(1_000)
    ]
    rows += [
        ("seen", 1_001, "Арест", "", "Arrest"),
        ("unseen", 1_005, "арест", None, None),
    ]
    pages = spark.createDataFrame(
        rows, ["page_url", "article_id", "title", "content", "case_status"]
    )
    assert (
        classify_statuses(pages, output).where("page_url = 'unseen'").first().predicted
        == "Arrest"
    )
