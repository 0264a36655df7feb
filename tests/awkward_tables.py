"""Generate small edge-case input tables with many nulls, duplicates, ties and malformed strings.

All values are synthetic, including the model replies and the deliberately malformed files. Values are
sampled from low-cardinality sets to cover every kind of key collision.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from carewalk.enforcement.fields import AMOUNT, DATE, LIST, TEXT, get_field_names
from carewalk.plans.crosswalk_store import CROSSWALK_FORMAT
from carewalk.plans.study import DRUG_PLAN, STATEWIDE_MARKERS, TERMINATED
from carewalk.sources.inputs import SCHEMAS, resolve_table_location
from tests.support import data_dir

CONTRACTS = ["H1", "H1", "H2", "H5", "H10", "S1", "S2", "h1", "", None]
PLAN_IDS = ["001", "001", "002", "003", "1", None]
COUNTIES = ["Ash", "Ash", "Birch", "Cedar", None]
STATUSES = ["Renewal", "Renewal", "Split", TERMINATED, TERMINATED.upper(), None]
PARENTS = ["Alpha Health", "Beta Care", " beta care ", "Émile Mutual", None]
URLS = [
    f"https://example.org/{name}"
    for name in [*map(str, range(36)), "A", "a", "a/", "é", "😀", "ｚ"]
]

NAMES = [
    "Ann Roe",
    " ANN ROE",
    "Bo Doe",
    "Cy Poe",
    "Di Loe",
    "Ed Moe; Fay Noe",
    "Alpha Health",
    "Beta Care",
    "Zoë",
    "",
]
DATES = [
    *[
        "2021-03-05",
        "2021-3",
        "2019",
        2020,
        "3/5/2021",
        "12/31/2019",
        "March 5, 2021",
        " mar 2022 ",
        "MAY 01, 2020",
    ],
    *[
        "2019-02-30",
        "2019-2021",
        "Sept 2020",
        "2021-03-05T10:00",
        "13/1/2020",
        "21-03-05",
        "",
        99,
        ["2020"],
        True,
    ],
]
AMOUNTS = [
    *[
        0,
        1250.5,
        -3,
        "$1,250.50",
        " 40000 ",
        "1.2e6",
        "+7",
        ["900", "1000"],
        [3, None, "x"],
        [["5"]],
        [],
    ],
    *["1.2 million", "5d", "nan", "Infinity", "", "١٢", {"total": 5}, True],
]
TERMS = [
    *[
        "2 years and 6 months",
        "2.5 Years",
        "36-month term",
        "twenty-one months",
        "someone years",
        "3 yearly",
        18,
    ],
    *[
        "life",
        "",
        ["90 days", "Eleven months"],
        ["one year", "5 months, 5 months"],
        "2  years",
    ],
]
REPLY_VALUES = {
    **dict.fromkeys(
        get_field_names(TEXT),
        [" X ", "", 7, False, [], ["a", None, 0, "0", False, {}, [], "a"], {"k": [1]}],
    ),
    **dict.fromkeys(
        get_field_names(LIST),
        ["fraud", ["Fraud ", "fraud", None], ["kickbacks", "", "fraud"], [], [1, True]],
    ),
    **dict.fromkeys(get_field_names(AMOUNT), AMOUNTS),
    **dict.fromkeys(get_field_names(DATE), DATES),
    "subject_name": [*NAMES, NAMES[2:4], NAMES[6:8]],
    "case_status": [
        "Settlement",
        "Arrest",
        "Sentencing",
        "settlement",
        ["Arrest", "Indictment"],
    ],
    "location_city": ["Ashford", " ASHFORD ", "Nowhere", " "],
    "location_state": ["TX", "tx", "Ohio ", ["texas", "Ohio"], "Atlantis"],
    "prison_term": TERMS,
    "probation_term": TERMS,
    "article_id": [5],
    "co.defendants": [[], {"a": 1}],
    "Case_Status": ["Arrest"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to `output_dir` and return its path."""
    rng = Random(seed)
    tables = {
        "state_codes": [("TX", "Texas"), ("OH", "Ohio")],
        "plan_enrollment": _with_duplicates(
            rng, [_random_enrollment_row(rng) for _ in range(900)]
        ),
        "plan_landscape": _with_duplicates(
            rng, [_random_landscape_row(rng) for _ in range(700)]
        ),
        "plan_crosswalk": _with_duplicates(rng, _random_crosswalk_rows(rng)),
        "crosswalk_files": [
            (f"_file {i}+%.gz", _random_crosswalk_file(rng)) for i in range(8)
        ],
        "enforcement_articles": _with_duplicates(rng, _random_article_rows(rng)),
        "model_replies": _with_duplicates(
            rng, [_random_reply_row(rng, reply_id) for reply_id in range(130)]
        ),
        "shared_catalogs": [
            (
                "public/providers.xml",
                "public",
                _random_catalog_xml(rng, ["NPI", "npi", "gndr", "tot_benes", "gone"]),
            ),
            ("public/broken.xml", "public", "<dataset>"),
            *[
                (f"{kind}/{n}.xml", kind, _random_catalog_xml(rng))
                for kind in ("public", "standard")
                for n in "bAé"
            ],
        ],
        "org_catalogs": [
            _random_upload_row(rng, file_id) for file_id in rng.sample(range(100), 50)
        ],
        "org_profiles": [_random_profile_row(rng, org_id) for org_id in range(1, 12)],
        "providers": [_random_provider_row(rng, i) for i in range(80)],
    }
    fetch_replies = [
        _random_fetch_reply_row(rng, i, rng.choice(tables["enforcement_articles"]))
        for i in range(150)
    ]
    return _write(
        output_dir, {**tables, "fetch_replies": _with_duplicates(rng, fetch_replies)}
    )


def write_empty_tables(output_dir: Path) -> str:
    """Write all input tables to `output_dir` with no rows and return its path."""
    return _write(output_dir, {table: [] for table in SCHEMAS})


def _read_schema(table: str) -> pa.Schema:
    return pq.read_schema(resolve_table_location(data_dir("sf0.001"), table))


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        schema = _read_schema(table)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(arrow_table, resolve_table_location(str(output_dir), table))
    return str(output_dir)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_values(rng: Random, *choices: list) -> tuple:
    return tuple(map(rng.choice, choices))


def _random_enrollment_row(rng: Random) -> tuple:
    return _random_values(
        rng,
        CONTRACTS,
        PLAN_IDS,
        ["TX", "TX", "TX", "OH", "tx", "PR", None],
        [*COUNTIES * 4, "Elm County", "Föhr", "Oak", "Yew", "7", "All Counties"],
        ["HMO", "HMO", DRUG_PLAN, None],
        ["Yes", "No", None],
        PARENTS,
        ["Zoë", "Brand", "", None],
        [None, 0, 11, 20, 20, 350],
        [
            date(2023, 10, 1),
            date(2023, 12, 1),
            date(2024, 1, 1),
            date(2024, 10, 1),
            date(2024, 10, 1),
        ],
        [
            datetime(2024, *month_day_hour, 30)
            for month_day_hour in [(3, 10, 2), (3, 10, 3), (8, 1, 0), (11, 3, 1)]
        ],
    )


def _random_landscape_row(rng: Random) -> tuple:
    return _random_values(
        rng,
        CONTRACTS[:6] + [None],
        PLAN_IDS,
        ["Texas", "Texas", "Texas", "Ohio", "Unknown", None],
        [
            *COUNTIES * 4,
            *STATEWIDE_MARKERS * 3,
            " ELM ",
            "Elms",
            "Föhr county",
            "Oaks",
            "Oat",
            "Ye",
            "Q",
        ],
        [0.0, 0.0, 100.0, 250.5, 590.0, None],
        [
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 6, 1),
        ],
    )


def _random_crosswalk_entry(rng: Random) -> tuple:
    old_key = _random_values(rng, CONTRACTS, PLAN_IDS)
    new_key = _random_values(rng, CONTRACTS, PLAN_IDS)
    return *old_key, *rng.choice([old_key, new_key]), rng.choice(STATUSES)


def _random_crosswalk_rows(rng: Random) -> list[tuple]:
    terminated = [
        (contract, "001", None, None, TERMINATED, year)
        for contract in ("H2", "S1")
        for year in (2023, 2024)
    ]
    return terminated + [
        (*_random_crosswalk_entry(rng), rng.randint(2020, 2024)) for _ in range(190)
    ]


def _random_crosswalk_file(rng: Random) -> bytes:
    columns = [*CROSSWALK_FORMAT.columns, "REMARK"]
    header = rng.sample(columns, rng.choice([6, 7, 7, 7]))
    lines = ["\t".join(header)]
    for _ in range(12):
        plan_name = rng.choice(
            ['"tab\there"', '"say ""hi"""', "Côte ½ ", '"NA"', 'in "side"', '""']
        )
        values = dict(zip(columns, [*_random_crosswalk_entry(rng), plan_name, "x"]))
        fields = [
            rng.choice(["", "NA", "N/A"]) if values[name] is None else values[name]
            for name in header
        ]
        lines.append(
            "\t".join(
                rng.choice([fields, fields, fields, fields[:3], [*fields, ""], []])
            )
        )
    return (rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])).encode(
        "latin-1"
    )


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp from a range that spans midnight and a daylight saving time gap."""
    offset = timedelta(minutes=30 * rng.randint(0, 10), microseconds=rng.randint(0, 1))
    return datetime(2025, 3, 8, 22, 30) + offset


def _random_article_rows(rng: Random) -> list[tuple]:
    fetches = {
        (
            rng.choice(URLS[2:]),
            _random_timestamp(rng) - timedelta(rng.choice([0, 0, 60])),
        )
        for _ in range(110)
    }
    titles = ["Ann Roe Settles", "{content} %s \\n", "", None]
    contents = [
        "ASHFORD – Bo Doe pays $1,300, or $1.2 million.",
        "Zoë owes $0 and $41,000.00.",
        " ",
        "",
        None,
    ]
    date_strings = [value for value in DATES if isinstance(value, str)] + [None]
    return [
        (url, *_random_values(rng, titles, contents, date_strings), fetched_at)
        for url, fetched_at in sorted(fetches)
    ]


def _random_reply_row(rng: Random, reply_id: int) -> tuple:
    keys = rng.sample(list(REPLY_VALUES), len(REPLY_VALUES) - 2) + rng.sample(
        list(REPLY_VALUES), 1
    )
    members = ", ".join(
        f'"{key}": {json.dumps(rng.choice([*REPLY_VALUES[key], None]))}' for key in keys
    )
    valid = f"{{{members}}}"
    malformed = [
        None,
        "",
        "} no {",
        valid[:-1],
        f"{{{members},}}",
        f"{valid} {valid}",
        f"{valid},{{}}",
        '{"a": NaN}',
    ]
    reply = rng.choice(
        [valid] * 12 + [f"Sure:\n```json\n{valid}\n```", f"[{valid}]", "{}"] + malformed
    )
    received_at = _random_timestamp(rng) - timedelta(rng.choice([0, 0, 60]))
    return (
        reply_id,
        rng.choice(URLS),
        received_at,
        reply,
        *_random_values(rng, *[[None, 0, 7, 120]] * 3),
    )


def _random_fetch_reply_row(rng: Random, reply_id: int, article_row: tuple) -> tuple:
    return (
        reply_id,
        article_row[0],
        article_row[-1],
        *_random_reply_row(rng, reply_id)[2:],
    )


def _random_catalog_xml(rng: Random, names: list[str] | None = None) -> str:
    names = names or [
        "npi",
        "NPI",
        "state",
        "zip_code",
        "claims_paid",
        "drug_dose",
        "nurse",
        "",
    ]
    descriptions = [
        "Dose of a drug",
        "Claims &amp; costs",
        " Région nurse ",
        "audit",
        "",
    ]

    def random_attr(name: str, values: list[str]) -> str:
        return rng.choice([f" {name}='{value}'" for value in values] + [""])

    def random_category() -> str:
        fields = [
            f"<field{random_attr('name', names)}{random_attr('description', descriptions)}/>"
            for _ in range(4)
        ]
        content = "<!-- <field name='retired'/> -->".join(
            fields[: rng.choice([0, 2, 4])]
        )
        return f"<category{random_attr('name', ['keys', 'facts'])}>{content}</category>"

    categories = "".join(random_category() for _ in range(rng.choice([0, 2, 2, 3])))
    return f"<dataset{random_attr('name', ['d'])}>{categories}</dataset>"


def _random_upload_row(rng: Random, file_id: int) -> tuple:
    valid = _random_catalog_xml(rng)
    bodies = [valid] * 9 + [
        f'<?xml version="1.0"?>\n{valid}<!-- 😀 -->',
        None,
        "",
        valid[:-2],
        f"{valid}x",
        "<notes/>",
    ]
    upload_times = [datetime(2024, 7, day) for day in (1, 2, 3)]
    return file_id, *_random_values(
        rng, [1, 1, 1, 2, 3, 4, 99], ["b.xml", "A.xml"], upload_times, bodies
    )


def _random_profile_row(rng: Random, org_id: int) -> tuple:
    texts = [
        "Drug CLAIMS, claims",
        "nurse-audit dose costs",
        "{catalogs} $1 %s",
        "state code paid",
        "",
        None,
    ]
    return org_id, *_random_values(rng, texts, texts, texts)


def _random_provider_row(rng: Random, index: int) -> tuple:
    choices_by_type = {
        pa.string(): ["a", "A", "01", None],
        pa.int64(): [0, 11, 40, None],
        pa.float64(): [0.0, 0.0, 12.5, 12.5, 30.0, 60.0, 75.0, 75.0, None],
        pa.decimal128(18, 2): [Decimal("0.00"), Decimal("1000.01"), None],
    }
    values = {
        field.name: rng.choice(choices_by_type[field.type])
        for field in _read_schema("providers").remove(0)
    }
    facility_names = [
        "Beta-Care",
        "beta cares",
        "Alpha Wealth",
        "ZOE",
        "Ann Ore",
        "",
        None,
    ]
    return (
        f"{index:010d}",
        *(
            values | {"facility_name": facility_names[index % len(facility_names)]}
        ).values(),
    )
