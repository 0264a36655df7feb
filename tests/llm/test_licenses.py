"""Test patience alignment and license scanning. The text surrounding the licenses is synthetic."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carewalk.llm.license_templates import TEMPLATES, LicenseTemplate
from carewalk.llm.licenses import scan_licenses
from carewalk.llm.patience import align, longest_increasing_subsequence
from carewalk.llm.queries import document_licenses
from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan, read_records

MIT = TEMPLATES[0].text
FILLER = (
    "The rights of the people under the law are all in this work, and so is the license to fish. "
    * 3
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def scan(spark, texts, **options):
    df = scan_licenses(
        with_conflicting_columns(make_documents(spark, texts), "licenses"), **options
    )
    return [row.licenses for row in sorted(df.select("doc_id", "licenses").collect())]


@deterministic_settings
@given(st.lists(st.integers(0, 9), max_size=9))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(subsequence))
    assert not any(
        list(longer) == sorted(set(longer))
        for longer in combinations(values, len(subsequence) + 1)
    )


@deterministic_settings
@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_alignment_anchors_on_unique_words_then_aligns_gaps():
    assert align("xAyxzB", "AxB") == [(1, 0), (3, 1), (5, 2)]
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]
    assert align("xxxA", "Axxx") == [(3, 0)]


def test_each_template_matches_only_its_own_license(spark):
    results = scan(
        spark, [f"{FILLER}\n{template.text}\n{FILLER}" for template in TEMPLATES]
    )
    assert [[(entry.license, entry.coverage) for entry in row] for row in results] == [
        [(t.license, 1.0)] for t in TEMPLATES
    ]


def test_detects_license_despite_formatting_and_small_edits(spark):
    commented_text = "😀 intro\n * " + MIT.upper().replace("\n", "\n * ")
    edited_text = MIT.replace("any person", "Ann and Bob of Example Ltd").replace(
        "merge, ", ""
    )
    words = MIT.split()
    Random(0).shuffle(words)
    exact, edited, truncated, shuffled = scan(
        spark, [commented_text, edited_text, MIT[:330], " ".join(words)]
    )
    assert commented_text[exact[0].start : exact[0].end] == commented_text[11:-1]
    assert edited[0].license == "MIT" and 0.95 < edited[0].coverage < 1
    assert truncated == shuffled == []


def test_handles_multiple_licenses_and_repeated_notices(spark):
    multiple, repeated, mention_only = scan(
        spark,
        [
            f"All rights reserved. {MIT}",
            "Released under the MIT License. " * 2_000,
            "MIT has a license office.",
        ],
    )
    assert [entry.license for entry in multiple] == ["MIT", "All-Rights-Reserved"]
    assert repeated == [("MIT", "permissive", 1.0, 0, 30)] and mention_only == []


def test_detects_common_notice_variants(spark):
    notices = {
        "Licensed under the terms of the MIT license.": ["MIT"],
        "This project is licensed under the MIT licence": ["MIT"],
        '{"name": "boats", "license": "Apache-2.0"}': ["Apache-2.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; see": [
            "CC-BY-SA-3.0"
        ],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": [
            "CC-BY-3.0"
        ],
        "Licensed under a Creative Commons Attribution-NoDerivs 2.5 license": [
            "CC-BY-ND-2.5"
        ],
        "Licensed under the Creative Commons Attribution Non-Commercial 4.0 license": [
            "CC-BY-NC-4.0"
        ],
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for more.": [
            "CC-BY-NC-SA-4.0"
        ],
        "Creative Commons published version 4.0 of its Attribution license under a new board.": [],
    }
    assert [
        [entry.license for entry in row] for row in scan(spark, list(notices))
    ] == list(notices.values())


def test_custom_templates_and_min_coverage(spark):
    custom_templates = [
        LicenseTemplate("House", "restricted", "Do not copy this page", required="not")
    ]
    texts = ["Do not copy that page", "Do copy this page"]
    assert scan(spark, texts, templates=custom_templates) == [
        [("House", "restricted", 0.8, 0, 21)],
        [],
    ]
    assert scan(spark, texts, templates=custom_templates, min_coverage=0.9) == [[], []]
    with pytest.raises(ValueError, match="min_coverage"):
        scan(spark, texts, min_coverage=0)


def test_handles_edge_case_rows(spark):
    results = scan(
        spark,
        [
            None,
            "",
            "",
            "?",
            f"{random_text(Random(1), 300_000)} SPDX-License-Identifier: ISC",
        ],
    )
    assert [[entry.license for entry in row] for row in results] == [
        [],
        [],
        [],
        [],
        ["ISC"],
    ]
    assert scan(spark, []) == []
    assert "Exchange" not in get_physical_plan(
        scan_licenses(make_documents(spark, [""]))
    )


def test_document_licenses_query_finds_known_notices(spark):
    notices = {
        "the MIT License": "MIT",
        "the Apache License": "Apache-2.0",
        "GNU General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            row["doc_id"],
            sorted(
                name
                for notice, name in notices.items()
                if notice in " ".join(row["text"].split())
            ),
        )
        for row in read_records(data_dir("sf0.01"), "documents")
    ]
    result_df = document_licenses(spark, data_dir("sf0.01"))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "sort_array(licenses.license)"), expected
    )
