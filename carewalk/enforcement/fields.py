"""Extraction schema. A single field list defines the system prompt, output columns and cleaning rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from carewalk.functions.dates import DATE_FORMATS, date_example
from carewalk.functions.json_values import (
    as_amount,
    as_date,
    as_text,
    as_text_list,
    get_member,
)
from carewalk.functions.text import distinct_terms

TEXT = "text"
LIST = "list"
AMOUNT = "number"
DATE = "date"
_JSON_TYPES = {
    TEXT: "string",
    LIST: "array of strings",
    AMOUNT: "number",
    DATE: "date string",
}

# Values suggested in the prompt. Replies with other values are still accepted.
CASE_STATUSES = [
    "Settlement",
    "Criminal Charges",
    "Guilty Plea",
    "Sentencing",
    "Indictment",
    "Arrest",
]
SUBJECT_TYPES = ["Individual", "Organization"]
VIOLATIONS = [
    "fraud",
    "kickbacks",
    "false claims",
    "documentation fraud",
    "drug diversion",
    "patient abuse",
]


@dataclass(frozen=True)
class Field:
    """A column to extract. Cleaning depends only on `kind`. `key` is its JSON key, if different from `name`."""

    name: str
    kind: str
    meaning: str = "as the notice gives it"
    key: str | None = None


@dataclass(frozen=True)
class RecordSpec:
    """The fields to extract and the accepted date formats (see `parse_date`). Validated on construction."""

    fields: Sequence[Field]
    date_forms: Sequence[str] = DATE_FORMATS
    echo_article_id: bool = False

    def __post_init__(self) -> None:
        errors = {
            "unknown kinds": [
                field.kind for field in self.fields if field.kind not in _JSON_TYPES
            ],
            "repeated columns": [
                name
                for name, count in Counter(map(str.lower, self.names)).items()
                if count > 1
            ],
            "unusable column names": [
                name for name in self.names if not re.fullmatch(r"\w+", name)
            ],
        }
        for error, invalid_values in errors.items():
            if invalid_values:
                raise ValueError(
                    f"The field list has {error}: {', '.join(map(str, invalid_values))}"
                )
        for date_format in self.date_forms:
            date_example(date_format)

    @property
    def names(self) -> list[str]:
        """The column names, in field order."""
        return [field.name for field in self.fields]

    @property
    def system_prompt(self) -> str:
        """The system prompt requesting exactly these fields. It is the same for every page."""
        id_fields = (
            [Field("article_id", AMOUNT, "the id that precedes the notice")]
            if self.echo_article_id
            else []
        )
        return "\n".join(
            [
                "You turn notices of health-care enforcement actions into rows of a database. A program reads your",
                "answer, so reply with a single JSON object and nothing else. It has these keys:",
                "",
                *[
                    f"- {field.key or field.name} ({_JSON_TYPES[field.kind]}): {field.meaning}"
                    for field in [*id_fields, *self.fields]
                ],
                "",
                "Write amounts as plain numbers, without currency signs or separators. Write each date as precisely as",
                f"the notice gives it, in one of these forms: {'; '.join(map(date_example, self.date_forms))}.",
                "Where the notice is silent or unclear, write null; do not guess.",
            ]
        )

    def cleaned(
        self, names: Iterable[str], source_columns: Collection[str] = ()
    ) -> list[Column]:
        """Extract the named fields from the variant column `record` and convert each to its declared type.

        A field that also appears in `source_columns` is read from that column instead, even when it is null,
        because source data takes precedence over model output.
        """
        cleaners = {
            TEXT: as_text,
            LIST: as_text_list,
            AMOUNT: as_amount,
            DATE: partial(as_date, forms=self.date_forms),
        }
        fields_by_name = {field.name: field for field in self.fields}

        def get_raw_value(field: Field) -> Column:
            if field.name in source_columns:
                return F.col(field.name).cast("variant")
            return get_member(F.col("record"), field.key or field.name)

        return [
            cleaners[fields_by_name[name].kind](
                get_raw_value(fields_by_name[name])
            ).alias(name)
            for name in names
        ]


# Default schema for an enforcement action. The article ID echoed by the model is ignored.
CASE_RECORD = RecordSpec(
    [
        Field(
            "case_status",
            TEXT,
            f"the stage that the case has reached, one of: {', '.join(CASE_STATUSES)}",
        ),
        Field("subject_name", TEXT, "the people or firms that the action is against"),
        Field("subject_type", TEXT, " or ".join(SUBJECT_TYPES)),
        Field("subject_role", TEXT, "the subject's job or function"),
        Field("location_city", TEXT, "the city of the case"),
        Field("location_state", TEXT, "the state of the case"),
        Field("settlement_amount", AMOUNT, "US dollars agreed in a settlement"),
        Field("restitution_amount", AMOUNT, "US dollars ordered to be repaid"),
        Field(
            "violation_types",
            LIST,
            f"the kinds of misconduct, where they fit as: {', '.join(VIOLATIONS)}",
        ),
        Field("violation_start_date", DATE, "when the misconduct began"),
        Field("violation_end_date", DATE, "when the misconduct ended"),
        Field("affected_programs", LIST, "the health programs that were harmed"),
        Field("resolution_type", TEXT, "how the matter was concluded"),
        Field("resolution_date", DATE, "when the reported step was taken"),
        Field("prison_term", TEXT, "the length of any prison sentence"),
        Field("probation_term", TEXT, "the length of any probation"),
        Field("victims_affected", AMOUNT, "how many people were harmed"),
        Field("victim_type", TEXT, "what kind of people were harmed"),
    ],
    echo_article_id=True,
)
REQUESTED_KEYS = ["article_id", *CASE_RECORD.names]


def get_field_names(*kinds: str) -> list[str]:
    """Return the names of the `CASE_RECORD` fields of the given kinds, grouped by kind."""
    return [
        field.name
        for kind in kinds
        for field in CASE_RECORD.fields
        if field.kind == kind
    ]


def cleaned(names: Iterable[str], source_columns: Collection[str] = ()) -> list[Column]:
    """Return typed columns for the named `CASE_RECORD` fields. See `RecordSpec.cleaned`."""
    return CASE_RECORD.cleaned(names, source_columns)


def subjects() -> Column:
    """Split `subject_name` into an array of distinct, trimmed, lowercase person and organization names."""
    return distinct_terms(F.split("subject_name", ";"))
