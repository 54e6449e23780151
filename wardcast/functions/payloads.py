"""JSON serialisation and parsing for dead-letter records, audit images and model metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    regexp_extract,
    struct,
    timestamp_add,
    to_json,
    to_variant_object,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?|[ T]\d\d:\d\d)?\z"
_UTC_OFFSET_PATTERN = r":\d\d(?:\.\d+)?([+-])(\d\d):?(\d\d)?\z"


def to_payload(*columns: Column | str) -> Column:
    """Serialise the columns as a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), _JSON_WRITE_OPTIONS)


def parse_object(payload_col: str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a variant; null if the payload is not a JSON object.

    Other fields are skipped and may have duplicate keys. A duplicated requested field takes its
    last value.
    """
    schema = ", ".join(
        [*(f"{name} variant" for name in field_names), "_unparsed string"]
    )
    parsed = from_json(payload_col, schema, _JSON_READ_OPTIONS)
    is_object = col(payload_col).rlike(r"^\s*\{") & parsed["_unparsed"].isNull()
    return when(is_object, to_variant_object(parsed))


def get_text_field(payload_col: str, field_name: str) -> Column:
    """Extract a top-level field as text; null if missing or the payload is not a JSON object."""
    is_object = parse_object(payload_col, []).isNotNull()
    return when(is_object, get_json_object(payload_col, f"$.{field_name}"))


def has_field(document: Column, field_name: str) -> Column:
    """Check whether a parsed document has a non-null value for the top-level field."""
    return try_variant_get(document, f"$.{field_name}", "string").isNotNull()


def get_typed_field(document: Column, field_name: str, data_type: DataType) -> Column:
    """Extract a top-level field of a parsed document as ``data_type``; null if conversion fails.

    Numeric types require JSON numbers, which must be whole for integral types. Timestamps require
    ISO 8601 strings. Objects and arrays always return null.
    """
    text = try_variant_get(document, f"$.{field_name}", "string")
    json_text = to_json(try_variant_get(document, f"$.{field_name}", "variant"))
    if isinstance(data_type, StringType):
        return when(~json_text.rlike(r"^[\[{]"), text)
    if isinstance(data_type, TimestampNTZType):
        return _parse_utc_timestamp(text)
    # Strings keep their quotes when serialised back to JSON, so only numbers cast successfully.
    number = json_text.try_cast("double")
    if isinstance(data_type, DoubleType):
        return number
    if isinstance(data_type, IntegralType):
        return when(number % 1 == 0, number.try_cast(data_type))
    raise TypeError(
        f"payload field {field_name} has the unsupported type {data_type.simpleString()}"
    )


def _parse_utc_timestamp(text: Column) -> Column:
    sign, hours, minutes = (
        regexp_extract(text, _UTC_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    offset_minutes = zeroifnull(hours.try_cast("int")) * 60 + zeroifnull(
        minutes.try_cast("int")
    )
    minutes_to_utc = when(sign == "+", -offset_minutes).otherwise(offset_minutes)
    local_ts = when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return timestamp_add("MINUTE", minutes_to_utc, local_ts)
