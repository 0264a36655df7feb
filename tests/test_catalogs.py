"""Test the data dictionary reports against a plain Python reference that uses a different XML parser."""

import json
import re
from collections import Counter, defaultdict
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest

from carewalk.catalogs import ideas, queries
from carewalk.catalogs.fields import load_fields
from carewalk.inference.model import Completion, Model
from carewalk.sources.inputs import load_all
from carewalk.sources.table import read_table
from tests.support import assert_rows_equal, make_input, read_records

PROMPT_INPUTS = ["org_profiles", "org_catalogs", "shared_catalogs"]


def flatten(body):
    """Flatten catalog XML into rows, or return [] if it is invalid.

    Each row is (dataset, category position, category, field position, field, description).
    """

    def enumerate_children(element, tag):
        return list(
            enumerate(child for child in element.childNodes if child.nodeName == tag)
        ) or [(None, None)]

    def get_attribute(element, key):
        return (
            element.getAttribute(key) if element and element.hasAttribute(key) else None
        )

    def get_name(element):
        return get_attribute(element, "name")

    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return []
    return [
        (
            get_name(root),
            i,
            get_name(category),
            j,
            get_name(field),
            get_attribute(field, "description"),
        )
        for i, category in (
            enumerate_children(root, "category") if root.tagName == "dataset" else []
        )
        for j, field in (
            enumerate_children(category, "field") if category else [(None, None)]
        )
    ]


def get_field_descriptions(file):
    """Map each lowercased field name to its first description."""
    return {
        name.lower(): description
        for *_, name, description in reversed(flatten(file["body"]))
        if name is not None
    }


def get_valid_versions(folder):
    versions = defaultdict(list)
    for upload in sorted(
        read_records(folder, "org_catalogs"),
        key=lambda row: (row["uploaded_at"], row["file_id"]),
    ):
        if flatten(upload["body"]):
            versions[upload["org_id"], upload["file_name"]].append(upload)
    return [versions[key] for key in sorted(versions)]


def read_shared_catalogs(folder, kind):
    files = [
        file
        for file in read_records(folder, "shared_catalogs")
        if file["catalog_kind"] == kind
    ]
    return sorted(files, key=lambda file: file["file_name"])


def words(*texts):
    return {
        word
        for text in texts
        for word in re.split("[^a-z]", (text or "").lower())
        if len(word) >= 4
    }


def test_field_load(spark, folder):
    files = read_records(folder, "org_catalogs") + read_records(
        folder, "shared_catalogs"
    )
    expected = [
        (file.get("file_id"), file["file_name"], *row)
        for file in files
        for row in flatten(file["body"])
    ]
    assert_rows_equal(queries.dictionary_field_load(spark, folder), expected)


def test_version_diff(spark, many_tasks, folder):
    expected = []
    for previous, current in (
        pair for versions in get_valid_versions(folder) for pair in pairwise(versions)
    ):
        old_fields, new_fields = get_field_descriptions(
            previous
        ), get_field_descriptions(current)
        for field in {field for field, _ in old_fields.items() ^ new_fields.items()}:
            change = (
                "added"
                if field not in old_fields
                else "removed" if field not in new_fields else "redescribed"
            )
            version_key = (
                current["org_id"],
                current["file_name"],
                current["file_id"],
                previous["file_id"],
            )
            expected.append(
                (
                    *version_key,
                    field,
                    change,
                    old_fields.get(field),
                    new_fields.get(field),
                )
            )
    assert expected
    assert_rows_equal(queries.dictionary_version_diff(spark, folder), expected)


def test_join_candidates(spark, folder):
    public_fields_by_file = {
        file["file_name"]: get_field_descriptions(file).keys()
        for file in read_shared_catalogs(folder, "public")
    }
    expected = []
    for *_, latest in get_valid_versions(folder):
        org_fields = get_field_descriptions(latest).keys()
        for file_name, public_fields in public_fields_by_file.items():
            if shared_fields := sorted(org_fields & public_fields):
                jaccard = len(shared_fields) / len(org_fields | public_fields)
                expected.append(
                    (
                        latest["org_id"],
                        latest["file_id"],
                        file_name,
                        shared_fields,
                        len(shared_fields),
                        jaccard,
                    )
                )
    assert expected
    assert_rows_equal(queries.catalog_join_candidates(spark, folder), expected)


def test_relevance_ranking(spark, folder):
    terms_by_file = {
        file["file_name"]: words(*[text for row in rows for text in row[-2:]])
        for file in read_shared_catalogs(folder, "public")
        if (rows := flatten(file["body"]))
    }
    document_frequency = Counter(
        term for terms in terms_by_file.values() for term in terms
    )
    common_terms = {
        term
        for term, file_count in document_frequency.items()
        if file_count > len(terms_by_file) / 2
    }
    expected = []
    for profile in read_records(folder, "org_profiles"):
        query_terms = (
            words(profile["core_business"], profile["objective"]) - common_terms
        )
        ranked = sorted(
            (-len(query_terms & terms), name, sorted(query_terms & terms))
            for name, terms in terms_by_file.items()
        )
        for rank, (negated_score, name, matched_terms) in enumerate(
            ranked[:3], start=1
        ):
            if matched_terms:
                expected.append(
                    (profile["org_id"], rank, name, -negated_score, matched_terms)
                )
    assert expected
    assert_rows_equal(queries.catalog_relevance_ranking(spark, folder), expected)


def test_prompts(spark, folder):
    latest_catalogs = [versions[-1] for versions in get_valid_versions(folder)]
    public_catalogs = read_shared_catalogs(folder, "public")
    standard_catalogs = read_shared_catalogs(folder, "standard")
    expected = []
    for profile in read_records(folder, "org_profiles"):
        org_id, company_type, business, objective = (
            "" if value is None else value for value in profile.values()
        )
        profile_text = f"- Company Type: {company_type}\n- Core Business: {business}\n- Key Objectives: {objective}"
        org_catalogs = [file for file in latest_catalogs if file["org_id"] == org_id]
        names, bodies = zip(
            *[
                (file["file_name"], file["body"])
                for file in public_catalogs + (org_catalogs or standard_catalogs)
            ]
        )
        prompt = ideas.PROMPT_TEMPLATE.format(
            profile=profile_text, catalogs="".join(bodies)
        )
        expected.append(
            (
                org_id,
                profile_text,
                bool(org_catalogs),
                list(names),
                sum(map(len, bodies)),
                prompt,
            )
        )
    assert_rows_equal(queries.project_idea_prompts(spark, folder), expected)


def test_build_prompts_rejects_template_with_missing_placeholder(spark, awkward_dir):
    tables = load_all(spark, awkward_dir, *PROMPT_INPUTS)
    with pytest.raises(ValueError, match="placeholders: catalogs"):
        ideas.build_prompts(*tables, template="{profile}")


def test_oversized_or_orphaned_catalogs_do_not_affect_other_orgs(spark, output):
    small_xml = "<dataset/>"
    large_xml = f"<dataset><!-- {'x' * 600} --></dataset>"
    files = [
        (1, "a", small_xml),
        (2, "a", large_xml),
        (2, "b", large_xml),
        (999, "a", large_xml),
        (999, "b", large_xml),
    ]
    uploads = [
        dict(zip(["file_id", "org_id", "file_name", "body"], (file_id, *file)))
        for file_id, file in enumerate(files)
    ]
    tables = (
        make_input(spark, "org_profiles", [{"org_id": org_id} for org_id in (1, 2, 3)]),
        make_input(spark, "org_catalogs", uploads),
        make_input(
            spark,
            "shared_catalogs",
            [{"file_name": "s", "catalog_kind": "standard", "body": large_xml}],
        ),
    )
    prompts = ideas.build_prompts(*tables, max_bytes=1_000)
    assert_rows_equal(
        prompts.selectExpr(
            "org_id",
            "attachments",
            "attached_chars",
            "prompt IS NULL",
            "reason IS NOT NULL",
        ),
        [
            (1, ["a"], len(small_xml), False, False),
            (2, None, 2 * len(large_xml), True, True),
            (3, ["s"], len(large_xml), False, False),
        ],
    )
    projects = ideas.generate_ideas(prompts, None, output).select("org_id", "error")
    assert_rows_equal(
        projects, [(1, "unanswered"), (2, "no_prompt"), (3, "unanswered")]
    )
    assert_rows_equal(
        ideas.build_prompts(*tables, max_bytes=100)
        .filter("reason IS NULL")
        .select("org_id"),
        [(1,)],
    )


def test_load_fields_ignores_xml_namespaces(spark, output):
    category_template = '<category name="c"{}><field name="f"/></category>'
    bodies = [
        f'<dataset xmlns="urn:x">{category_template.format("")}</dataset>',
        f'<dataset xsi:noNamespaceSchemaLocation="d.xsd">{category_template.format("")}</dataset>',
        "<dataset>" + category_template.format(' xmlns="urn:y"') + "</dataset>",
    ]
    files = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert_rows_equal(
        load_fields(files, output).select("category", "field"), [("c", "f")] * 3
    )


def test_generate_ideas_retries_only_orgs_without_projects(spark, output):
    # The model replies are synthetic.
    def make_model(replies):
        return Model(lambda: lambda request: Completion(replies[request.prompt]))

    def make_reply(*titles):
        return json.dumps(
            {"projects": [{"title": title, "datasets": "claims"} for title in titles]}
        )

    prompts = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "org_id long, prompt string"
    )
    ideas.generate_ideas(
        prompts,
        make_model({"a": make_reply("x", "y"), "b": "sorry", "c": '{"projects": [1]}'}),
        output,
    )
    projects = ideas.generate_ideas(
        prompts,
        make_model({"a": make_reply("again"), "b": make_reply("z"), "c": "{}"}),
        output,
    )
    assert_rows_equal(
        projects.select("org_id", "position", "title", "datasets", "error", "last_run"),
        [
            (1, 1, "x", ["claims"], None, 1),
            (1, 2, "y", ["claims"], None, 1),
            (2, 1, "z", ["claims"], None, 2),
            (3, None, None, None, "no_projects", 2),
        ],
    )
