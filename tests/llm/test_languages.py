"""Test language identification on synthetic languages with known mixture proportions and on held-out documents."""

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from carewalk.llm.languages import (
    MAX_LANGUAGES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from carewalk.llm.mixtures import Evidence, estimate_proportions
from carewalk.llm.queries import document_languages
from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records

SYLLABLES = {
    "ka": "ka to mi ra nu se",
    "ul": "ul ork st ung ra bre",
    "ze": "zé ou lle qui mi on",
    "ру": "ру ка то ни",
}


def make_labelled_documents(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (lang, random_text(rng, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    return train_language_model(
        make_labelled_documents(
            spark, [*rows, (None, "no label"), ("xx", None), ("yy", "123")]
        )
    )


def predict_languages(spark, model, texts, **options):
    df = identify_languages(
        with_conflicting_columns(
            make_documents(spark, texts), "lang_pred", "languages"
        ),
        model,
        **options,
    )
    return [
        row[1:]
        for row in sorted(
            df.select("doc_id", "lang_pred", "lang_score", "languages").collect()
        )
    ]


def make_multilingual_text(seed, **word_counts):
    rng = Random(seed)
    return " ".join(
        random_text(rng, count, SYLLABLES[lang]) for lang, count in word_counts.items()
    )


def test_em_finds_maximum_likelihood_proportions():
    evidence = Evidence(
        np.array([[0.9, 0.05, 0.3], [0.1, 0.8, 0.3]]),
        np.array([7, 3, 2]),
        np.array([0, 3]),
    )
    grid = np.linspace(0, 1, 10_001)
    log_likelihoods = (
        np.log(np.column_stack([grid, 1 - grid]) @ evidence.likelihoods)
        @ evidence.counts
    )
    assert estimate_proportions(evidence, np.ones((2, 1)))[0, 0] == pytest.approx(
        grid[log_likelihoods.argmax()], abs=1e-3
    )


def test_identifies_languages_and_proportions(spark, model):
    mixtures = [
        {"ka": 400},
        {"ру": 8},
        {"ul": 280, "ze": 120},
        {"ze": 200, "ka": 120, "ul": 80},
    ]
    predictions = predict_languages(
        spark,
        model,
        [
            make_multilingual_text(seed, **mixture)
            for seed, mixture in enumerate(mixtures)
        ],
    )
    for (language, score, languages), mixture in zip(
        predictions, mixtures, strict=True
    ):
        expected_shares = [count / sum(mixture.values()) for count in mixture.values()]
        assert [entry.lang for entry in languages] == list(
            mixture
        ) and language == languages[0].lang
        assert [entry.share for entry in languages] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert score == pytest.approx(expected_shares[0], abs=0.03)


def test_penalty_controls_secondary_language_detection(spark, model):
    text = make_multilingual_text(1, ka=300, ul=12)
    assert [
        len(predict_languages(spark, model, [text], penalty=penalty)[0][2])
        for penalty in (4, 200)
    ] == [2, 1]
    assert (
        len(
            predict_languages(
                spark, model, [f"{make_multilingual_text(1, ka=300)} Ulork"]
            )[0][2]
        )
        == 1
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == tuple(SYLLABLES)
    long_text = (
        f"{make_multilingual_text(2, ul=100)} "
        + f"{make_multilingual_text(3, ka=1_000)} " * 600
    )
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 = ?", "́", "中文", "kato", "kato", long_text]
    )
    assert predictions[:4] == [("und", 0.0, [])] * 4
    assert predictions[4][0] in SYLLABLES and predictions[4][1] == 0
    assert predictions[5] == predictions[6] and predictions[7][0] == "ka"
    assert predict_languages(spark, model, []) == []


def test_tie_resolves_to_first_language(spark):
    tied_model = train_language_model(
        make_labelled_documents(spark, [("b", "same words"), ("a", "same words")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("a", 0.5, [("a", 1.0)])]


def test_filter_keeps_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [None, "42", "中文", make_multilingual_text(4, ka=9, ze=9), "Kato."]
        ),
        "lang_score",
    )
    filtered_df = filter_by_language(docs_df, model)
    assert_rows_equal(filtered_df, docs_df.filter("doc_id >= 3"))
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_filter_drops_heavily_mixed_text_gibberish_and_unseen_languages(spark, model):
    mixtures = [{lang: count} for lang in SYLLABLES for count in (3, 300)]
    mixtures += [
        {"ka": 150, "ul": 150},
        {"ze": 140, "ру": 140, "ka": 20},
        {"ka": 100, "ul": 100, "ze": 100},
    ]
    clean_texts = [
        make_multilingual_text(seed, **mixture) for seed, mixture in enumerate(mixtures)
    ] + [f"{make_multilingual_text(5, ka=4)} Gustl Ziegler"]
    # The mixed-language texts, the gibberish and the unseen language are synthetic test data.
    mixed_texts = [
        make_multilingual_text(6, **dict.fromkeys(SYLLABLES, count))
        for count in (80, 500)
    ]
    unknown_texts = [
        random_text(Random(8), 100, syllables)
        for syllables in (" ".join("abegiklmnoqrstuz"), "gim zab lok eis rug nel")
    ]
    filtered_df = filter_by_language(
        make_documents(spark, clean_texts + mixed_texts + unknown_texts), model
    )
    assert_rows_equal(filtered_df, list(enumerate(clean_texts)))


def test_filter_drops_labelled_gibberish_and_keeps_clean_text_despite_duplicates(spark):
    rng = Random(9)
    rows = [("ka", make_multilingual_text(seed, ka=100)) for seed in range(20)] + [
        ("ka", "Kato mira. " * 1_000)
    ] * 200
    rows += [
        ("ul", make_multilingual_text(1, ul=5)),
        (None, make_multilingual_text(2, ul=200)),
    ]
    # The gibberish is synthetic test data.
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(50))
    docs_df = make_labelled_documents(spark, [*rows, ("ka", gibberish)])
    assert_rows_equal(filter_by_language(docs_df, train_language_model(docs_df)), rows)


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(make_labelled_documents(spark, []))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0, [])]
    assert_rows_equal(
        filter_by_language(make_documents(spark, ["words", "42", None]), empty_model),
        [(0, "words")],
    )


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            spark.range(MAX_LANGUAGES + 1).withColumn("text", F.lit("a")),
            label_column="id",
        )


def test_document_languages_query_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_records(data_dir("sf0.01"), "documents")
    }
    rows = document_languages(spark, data_dir("sf0.01")).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
