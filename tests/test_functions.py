"""Unit tests for the column functions. All model replies are synthetic."""

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from carewalk.functions import json_values
from carewalk.functions.dates import longest_term_months, parse_date
from carewalk.functions.numbers import dollar_figures, parse_amount
from carewalk.functions.text import distinct_terms, render, without_accents, words
from carewalk.inference.triage import parse_replies


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def check_cases(function, cases):
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(input_df.select("text", function(F.col("text"))).collect()) == cases

    return check_cases


def with_json_input(function):
    return lambda text: function(json_values.parse_single_value(text))


def test_parse_amount(check):
    valid = {
        "$1,250.50": 1250.5,
        "  12\n": 12.0,
        "-$3": -3.0,
        "1.5E+3": 1500.0,
        ".5": 0.5,
        "0": 0.0,
    }
    invalid = [
        "1.2 million",
        "5d",
        "1f",
        "nan",
        "Infinity",
        "0x10",
        "1_000",
        "1 000",
        "١٢",
        "1e",
        ".",
        "",
        None,
    ]
    check(parse_amount, valid | dict.fromkeys(invalid))


def test_parse_date(check):
    march_5 = date(2021, 3, 5)
    march_1 = date(2021, 3, 1)
    full = dict.fromkeys(
        [
            "2021-03-05",
            " 2021-3-5 ",
            "3/5/2021",
            "03/05/2021",
            "March 5, 2021",
            "mAR 05, 2021",
        ],
        march_5,
    )
    partial = {
        "2021-03": march_1,
        "MARCH 2021": march_1,
        "2021": date(2021, 1, 1),
        "2/29/2020": date(2020, 2, 29),
    }
    invalid = [
        "2019-02-30",
        "2019-2021",
        "2021-00",
        "2021-03-05 10:00",
        "2021\n",
        "Sept 2021",
        "March 5 2021",
        "0000",
        "",
    ]
    check(
        parse_date,
        full
        | partial
        | dict.fromkeys([*invalid, "21", "+2021", "5 March 2021", "13/1/2021", None]),
    )


def test_longest_term_months(check):
    durations = {
        "2 years and 6 months": 30.0,
        "2.5 Years": 30.0,
        "a 36-month term; Twelve YEARS; life": 144.0,
        "0 months": 0.0,
        "3-5 years": 60.0,
        "twenty-one months and one year": 12.0,
    }
    unparseable = [
        "life",
        "90 days",
        "18",
        "someone years",
        "3 yearly",
        "2  years",
        "2years",
        "2; years",
        "",
        None,
    ]
    check(longest_term_months, durations | dict.fromkeys(unparseable))


def test_dollar_figures(check):
    check(
        dollar_figures,
        {
            "$1,200. then $3.5 million, $4,": [1200.0, 3.5e6, 4.0],
            "$ 5, 6 million, $.5": [],
        },
    )


def test_text_helpers(check):
    check(without_accents, {"côte ñu": "cote nu", "é": "e", "ß": "ß"})
    check(
        lambda text: words(text, 4),
        {"Drug_DOSE of région": ["drug", "dose", "gion"], None: None},
    )
    check(
        lambda text: distinct_terms(F.split(text, ";")),
        {" Ann;ann ;; Zoë;zoe": ["ann", "zoë", "zoe"], None: []},
    )


def test_render_inserts_values_verbatim(check):
    check(
        lambda _: render("{{{text}}} %s"),
        {"{text} $1 \\n %d": "{{text} $1 \\n %d} %s", None: "{} %s"},
    )


def test_json_as_text(check):
    cases = {
        '" A\\u00e9 "': " Aé ",
        '["A", null, "", 0, 0.0, false, [], {}, "0", "A", true, 2]': "A; 0; A; true; 2",
        "[]": "",
        '{"b": [1, null], "a": "x"}': '{"a":"x","b":[1,null]}',
        '[["a"], {"z": 1, "y": 2}]': '["a"]; {"y":2,"z":1}',
        '"[1, 2]"': "[1, 2]",
        "0": "0",
        "false": "false",
        "null": None,
    }
    check(with_json_input(json_values.as_text), cases)


def test_json_as_list_amount_and_date(check):
    check(
        with_json_input(json_values.as_text_list),
        {'["a", null, "", 0]': ["a", None, "", "0"], '"a"': ["a"], "null": None},
    )
    amounts = {
        '["900", "1000"]': 1000.0,
        '[3, null, "x", [9], true]': 3.0,
        "1e-7": 1e-7,
        "-5": -5.0,
    }
    check(
        with_json_input(json_values.as_amount),
        amounts | dict.fromkeys(["[]", "true", '{"a": 1}', "null"]),
    )
    dates = {"2019": date(2019, 1, 1), '"May 2020"': date(2020, 5, 1)}
    check(
        with_json_input(json_values.as_date),
        dates | dict.fromkeys(["2019.0", "-2019", '["2019"]', "true", "null"]),
    )


def test_json_numbers_preserve_original_formatting(check):
    numbers = ["18.0", "1.50", "12345678.9", "1e400", "-0.0001", "1" * 40, "9" * 1_500]
    check(with_json_input(json_values.as_text), {number: number for number in numbers})
    check(
        with_json_input(json_values.as_text_list), {f"[{', '.join(numbers)}]": numbers}
    )
    nested = {'[18.0, -0.0, 0e5, "1.0 \\" 2.0", [2.50]]': '18.0; 1.0 " 2.0; [2.50]'}
    nested['{"b": 1.0, "a": 7}'] = '{"a":7,"b":1.0}'
    check(
        with_json_input(json_values.as_text),
        nested | dict.fromkeys(["{1.5: 2}", "01.5", "1.5.5", "1.", "-", "[1.5 2]"]),
    )


def test_parse_date_with_custom_formats(check):
    formats = [
        "{day}.{month}.{year}",
        "Early {year} (est.)",
        "{day} {month_name} {year}",
    ]
    dates = {
        "5.3.2021": date(2021, 3, 5),
        " early 2021 (EST.)": date(2021, 1, 1),
        "5 mar 2021": date(2021, 3, 5),
    }
    check(
        lambda text: parse_date(text, formats),
        dates | dict.fromkeys(["5x3x2021", "2021-03-05", "31.2.2021"]),
    )
    check(lambda text: parse_date(text, []), {"2021": None})
    for invalid_format in ["{month}", "{year} {year}", "{year} {week}"]:
        with pytest.raises(ValueError, match="date form"):
            parse_date(F.lit(""), [invalid_format])


def test_parse_replies_raises_if_session_disallows_duplicate_keys(spark, settings):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    with pytest.raises(RuntimeError, match="accept_repeated_keys"):
        parse_replies(spark.sql("SELECT '{}' AS reply"))


def test_json_types(check):
    types = {
        '"1"': "string",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    check(with_json_input(json_values.json_type), types | {"null": "null"})


def test_parse_replies_classifies_errors(spark):
    valid = [
        "{}",
        'Here:\n```json\n{"a": "}"}\n```',
        '[{"a": 1}]',
        '{"a": 1, "a": {"b": 1, "b": 2}}',
    ]
    no_json = ["", "none", "{", "} {"]
    malformed = [
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{/* */"a": 1}',
        '{"a": {}',
    ]
    trailing_content = ["{} {}", "{},{}", "{}] {}", "{},1] {}", "{} and }"]
    expected = {
        **dict.fromkeys(valid),
        **dict.fromkeys(no_json, "no_json"),
        **dict.fromkeys(malformed + trailing_content, "bad_json"),
        None: "call_failed",
    }
    parsed_df = parse_replies(
        spark.createDataFrame([(reply,) for reply in expected], "reply string")
    )
    assert dict(parsed_df.select("reply", "error").collect()) == expected
    assert (
        parsed_df.filter(F.col("reply") == valid[-1])
        .select(F.to_json("record"))
        .first()[0]
        == '{"a":{"b":2}}'
    )


def parse_strict_json(reply):
    """Parse the object delimited by the outermost braces with `json.loads`, or return None if missing or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            reply[reply.index("{") : reply.rindex("}") + 1],
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def test_parse_replies_matches_python_parser_on_fuzzed_input(spark):
    valid_json = '{"a": [1, -2.5e1, {"b": null, "b": true}], "c": "x\\n\\u00e9", "a": {}, "": [0.5, false, "}"]}'
    rng, replies = Random(6), set()
    while len(replies) < 5_000:
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \n\t\f\xa0\0-+.019e/aé'])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        replies.add(text)

    parsed_df = parse_replies(
        spark.createDataFrame([(reply,) for reply in replies], "reply string")
    )
    keys = F.sort_array(F.map_keys(F.col("record").cast("map<string, variant>")))
    expected_records = {reply: parse_strict_json(reply) for reply in replies}
    assert dict(parsed_df.select("reply", keys).collect()) == {
        reply: None if record is None else sorted(record)
        for reply, record in expected_records.items()
    }


def test_large_or_deeply_nested_replies_are_fully_parsed_or_rejected(spark):
    long_name = "é{" * 1_000_000
    replies = [
        json.dumps({"name": long_name}),
        "{" * 1_000_000,
        '{"a":' * 100_000 + "1}",
    ]
    parsed_df = parse_replies(
        spark.createDataFrame([(reply,) for reply in replies], "reply string")
    )
    lengths = dict(
        parsed_df.select(
            "error", F.length(F.variant_get("record", "$.name", "string"))
        ).collect()
    )
    assert lengths == {None: len(long_name), "no_json": None, "bad_json": None}
