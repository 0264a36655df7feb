"""Coercion of inconsistently typed JSON values to fixed types, using Spark's variant type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carewalk.functions.dates import DATE_FORMATS, parse_date
from carewalk.functions.numbers import parse_amount

# Variants do not preserve number formatting: 18.0 would round-trip as 18. All numbers except short integers are
# therefore encoded as strings, prefixed with a sentinel (a Unicode noncharacter reserved for internal use).
_NUMBER_SENTINEL = "\ufdd0"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{{0,17}}+)(?![0-9.eE]))*+)({_NUMBER})(?!\s*:)'
_MARKED_NUMBER = f'"?{_NUMBER_SENTINEL}({_NUMBER})"?'
# Matches falsy array elements (null, "", false, [], {} and zero) as Spark serializes them to JSON.
_EMPTY_ITEM = rf'^(?:null|""|false|\[]|\{{}}|(?:"{_NUMBER_SENTINEL})?-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?"?)\z'


def extract_json_object(text: Column) -> Column:
    """Extract the text from the first '{' through the last '}', or null. Strips surrounding prose and code fences."""
    return F.get(F.regexp_extract_all(text, F.lit(r"(?s)^[^{]*+(\{.*\})"), 1), 0)


def parse_single_value(text: Column) -> Column:
    """Parse exactly one strict JSON value into a variant, or return null. Read the result with the functions below.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as `[<text>,<checksum>]`:
    the checksum is the second and last element only if nothing else follows the value.
    """
    checksum = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), marked, F.lit(","), checksum, F.lit("]"))
    )
    candidates = F.array(wrapped.try_cast("array<variant>"))
    valid = F.filter(
        candidates,
        lambda items: (F.size(items) == 2)
        & (F.get(items, 1).cast("string") == checksum),
    )
    return F.get(F.get(valid, 0), 0)


def get_member(value: Column, key: str) -> Column:
    """Return a JSON object's value for `key` (exact match), or null."""
    if key.isascii() and key.isidentifier():
        return F.try_variant_get(value, f"$.{key}", "variant")
    return F.try_element_at(value.try_cast("map<string, variant>"), F.lit(key))


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    variant_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(
            (variant_type == "string")
            & value.cast("string").startswith(_NUMBER_SENTINEL),
            "number",
        )
        .when(variant_type.isin("string", "boolean", "array", "object"), variant_type)
        .when(variant_type == "void", "null")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Convert a variant to a string, preserving the original formatting of numbers.

    Strings are unchanged, arrays have their truthy elements joined with '; ', and other values become compact JSON.
    """
    items = F.filter(
        value.try_cast("array<variant>"),
        lambda item: ~F.to_json(item).rlike(_EMPTY_ITEM),
    )
    return _strip_sentinels(
        F.coalesce(
            F.array_join(items.cast("array<string>"), "; "), value.cast("string")
        )
    )


def as_text_list(value: Column) -> Column:
    """Convert a variant to an array of strings, wrapping a non-array value in a single-element array."""
    text = value.cast("string")
    return F.transform(
        F.coalesce(
            value.try_cast("array<string>"), F.when(text.isNotNull(), F.array(text))
        ),
        _strip_sentinels,
    )


def as_amount(value: Column) -> Column:
    """Convert a number or dollar string to a double. For an array, return the largest parsable element."""
    return F.array_max(F.transform(as_text_list(value), parse_amount))


def as_date(value: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Convert a string or an integer year to a date."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"),
        parse_date(value.cast("string"), forms),
    )


def _strip_sentinels(text: Column) -> Column:
    return F.regexp_replace(text, _MARKED_NUMBER, "$1")
