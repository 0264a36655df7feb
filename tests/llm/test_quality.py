"""Tests for the weakly supervised quality classifier. The low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carewalk.llm.quality import filter_by_quality, score_quality, train_quality_model
from carewalk.llm.queries import document_quality
from carewalk.llm.text_signals import TextProfile
from carewalk.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    fit_label_model,
)
from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records

TEXT_CORRUPTIONS = [
    lambda words: [f"{word}$$#" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words[:20]] * 5,
    lambda words: [word for word in words[:4] for _ in range(30)],
    lambda words: [f"{word} |" for word in words if len(word) > 5],
]

# The same synthetic news article in Chinese, Japanese and Thai.
UNSEGMENTED_TEXTS = [
    "港口于周一重新开放，距离那场风暴已有两年。第一班渡轮在黎明时分起航。市议会表示，维修费用超出了预算。",
    "港は月曜日に再開しました。最初のフェリーは夜明けに出発し、多くの人が見送りました。修理は予定より高くつきました。",
    "ท่าเรือเปิดอีกครั้งในวันจันทร์หลังพายุผ่านไปสองปี เรือข้ามฟากลำแรกออกเดินทางตอนรุ่งเช้าและมีผู้คนมาดูจำนวนมาก",
]


def make_corpus(seed, n_good, n_bad):
    rng = Random(seed)
    bad_texts = [
        " ".join(TEXT_CORRUPTIONS[i % 4](random_text(rng, 120).split()))
        for i in range(n_bad)
    ]
    return [
        random_text(rng, rng.choice([3, 12, 80, 300])) for _ in range(n_good)
    ] + bad_texts


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(make_documents(spark, make_corpus(0, 340, 60)))


def test_computes_text_signals():
    signals = TextProfile(pa.array(["", "GO go go go go 42 #! stopping."])).signals()
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "symbols": 1 / 23,
            "capitals": 2 / 18,
            "letterless_words": 2 / 8,
            "mark_runs": 1 / 8,
            "short_words": 5 / 8,
            "sentence_ends": 2 / 8,
            "plain_words": 2 / 8,
            "stutter": 3 / 8,
            "top_word": 4 / 8,
            "repeated_phrases": 1 / 8,
            "variety": 5 / 8**0.5,
        }
    )


def test_labeling_function_abstains_between_thresholds_and_on_short_texts():
    values = np.array([0.1, 0.2, 0.3, 0.3])
    n_words = np.array([9, 9, 9, 2])
    labeling_function = LabelingFunction("any", good=0.1, bad=0.3, min_words=3)
    assert labeling_function.vote(values, n_words).tolist() == [
        GOOD,
        ABSTAIN,
        BAD,
        ABSTAIN,
    ]
    assert LabelingFunction("any", good=0.3, bad=0.1).vote(
        values, n_words
    ).tolist() == [BAD, ABSTAIN, GOOD, GOOD]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.55, 0.7])
    accuracy_on_bad = np.array([0.9, 0.7, 0.6, 0.5, 0.8])
    is_good = rng.random(100_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert (
        np.mean((label_model.posteriors(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_classifies_unseen_texts(model):
    assert (model.score(pa.array(make_corpus(1, 100, 40))) >= 0.5).tolist() == [
        True
    ] * 100 + [False] * 40


@pytest.mark.parametrize("text", UNSEGMENTED_TEXTS, ids=["zh", "ja", "th"])
def test_labeling_functions_handle_unsegmented_texts(text):
    prose_votes, repetitive_votes = apply_labeling_functions(
        LABELING_FUNCTIONS, TextProfile(pa.array([text, text[:4] * 100]))
    )
    assert BAD not in prose_votes and np.sum(repetitive_votes == BAD) >= 3


def test_keeps_clean_unsegmented_texts(spark):
    documents = make_documents(spark, UNSEGMENTED_TEXTS + make_corpus(6, 170, 30))
    assert_rows_equal(
        filter_by_quality(documents, train_quality_model(documents)),
        documents.filter("doc_id < 173"),
    )


@pytest.mark.parametrize(
    "junk", [[], make_corpus(2, 0, 1) * 300], ids=["no junk", "mostly one junk text"]
)
def test_keeps_clean_texts_regardless_of_class_balance(spark, junk):
    documents = make_documents(spark, make_corpus(3, 200, 0) + junk)
    assert_rows_equal(
        filter_by_quality(documents, train_quality_model(documents)),
        documents.filter("doc_id < 200"),
    )


def test_training_sample_is_independent_of_partitioning(spark):
    documents = make_documents(spark, make_corpus(4, 150, 50))
    model_a, model_b = (
        train_quality_model(documents.repartition(n_partitions), max_examples=60)
        for n_partitions in (1, 5)
    )
    assert model_a.weights == pytest.approx(
        model_b.weights
    ) and model_a.bias == pytest.approx(model_b.bias)


def test_handles_edge_case_rows(spark, model):
    clean_text = random_text(Random(5), 400_000)
    texts = [
        None,
        "",
        " \n",
        "Tane riso.",
        "Tane riso.",
        clean_text,
        clean_text[:2_000] + " SPAM!!" * 400_000,
    ]
    documents = with_conflicting_columns(make_documents(spark, texts), "quality_score")
    scores = [
        score
        for _, score in sorted(
            score_quality(documents, model).select("doc_id", "quality_score").collect()
        )
    ]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4]

    filtered = filter_by_quality(documents, model)
    assert_rows_equal(filtered, documents.filter("doc_id IN (3, 4, 5)"))
    assert "Exchange" not in get_physical_plan(filtered)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_model_without_training_data_keeps_any_non_blank_text(spark, texts):
    untrained_model = train_quality_model(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert_rows_equal(
        filter_by_quality(make_documents(spark, ["$$$", None]), untrained_model),
        [(0, "$$$")],
    )


def test_document_quality_agrees_with_held_out_labels(spark):
    prediction_by_id = {
        row.doc_id: row.kept
        for row in document_quality(spark, data_dir("sf0.01")).collect()
    }
    assert len(prediction_by_id) == len(read_records(data_dir("sf0.01"), "documents"))
    for quality in (0, 1):
        labeled_ids = [
            row["doc_id"]
            for row in read_records(data_dir("sf0.01"), "labels")
            if row["quality"] == quality
        ]
        predictions = [prediction_by_id[doc_id] for doc_id in labeled_ids]
        assert np.mean(np.array(predictions) == quality) >= 0.95
