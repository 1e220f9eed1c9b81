"""Strict CSV and JSON parsers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    md5,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row, regardless of downstream references.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline generator output. Use this for expensive parsing, as a top-level column in ``select``.
    """
    return explode(array(value))


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if its quoting is malformed.

    ``from_csv`` is unsuitable: it requires a schema and does not expose a line's field count.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` from ``text``, returning null unless it is exactly one JSON object.

    Keys not in ``fields`` are ignored, even if duplicated. If a requested key is duplicated, its
    last value is used.

    Spark stops parsing after the first value and would accept trailing content. To reject it, the
    text is wrapped in an array, followed by a sentinel holding its digest that must also be parsed.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"_digest":"'), digest, lit('"}]'))
    elements = from_json(
        wrapped, f"array<struct<{fields}, _digest: string>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(elements), lambda pair: get(pair, 1)["_digest"] == digest
    )
    return get(get(validated, 0), 0)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))
