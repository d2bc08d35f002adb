"""Strict parsing of untrusted JSON.

A field declared as `variant` keeps its JSON type, so missing, null and mistyped values can be distinguished.
The functions below convert such a field to a typed value, or to null on a type mismatch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_variant_get,
    when,
    xxhash64,
)

_CORRUPT_RECORD_COLUMN = "flawed_text"
_SENTINEL_FIELD = "frame_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown, which would re-evaluate it in each later filter."""
    return explode(array(value))


def with_json_object(df: DataFrame, name: str, json_col: str, schema: str) -> DataFrame:
    """Parse `json_col` into the struct column `name`; null unless the text is exactly one complete JSON object."""
    # from_json ignores anything after the first value, so wrap the text in an array between two sentinels. Each
    # sentinel holds the hash of the text itself, so the input cannot forge one to close the array early.
    sentinel = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), xxhash64(json_col).cast("string"), lit("}")
    )
    wrapped_json = concat(
        lit('{"content":['),
        sentinel,
        lit(","),
        col(json_col),
        lit(","),
        sentinel,
        lit("]}"),
    )
    wrapper_schema = f"content array<struct<{schema}, {_SENTINEL_FIELD} long>>, {_CORRUPT_RECORD_COLUMN} string"
    parsed_df = df.withColumn(
        name, from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    content = col(name)["content"]
    corrupt_record = col(name)[_CORRUPT_RECORD_COLUMN]
    sentinel_matches = [
        get(content, index)[_SENTINEL_FIELD] == xxhash64(json_col) for index in (0, 2)
    ]
    # from_json treats syntax errors and type mismatches alike, so reparse without data fields to tell them apart.
    is_well_formed = (
        corrupt_record.isNull()
        | from_json(
            corrupt_record, f"{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
        )[_CORRUPT_RECORD_COLUMN].isNull()
    )
    is_valid = (
        (size(content) == 3)
        & sentinel_matches[0]
        & sentinel_matches[1]
        & is_well_formed
    )
    return parsed_df.withColumn(
        name, evaluate_once(when(is_valid, get(content, 1).dropFields(_SENTINEL_FIELD)))
    )


def get_json_field(field: Column, key: str) -> Column:
    """Extract `key` from a JSON object as a variant; SQL null only if the key is missing."""
    return try_variant_get(field, f"$.{key}", "variant")


def text(field: Column) -> Column:
    """Extract a JSON string. Strings are the only JSON type that can be cast to binary, so others yield null."""
    return field.try_cast("binary").cast("string")


def integer(field: Column) -> Column:
    """Extract a JSON number written without a fractional part as a long."""
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("long"))


def number(field: Column) -> Column:
    """Extract any JSON number as a double. Quoted numbers yield null."""
    return when(
        schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        field.try_cast("double"),
    )


def is_object(field: Column) -> Column:
    """Return whether the field holds a JSON object."""
    return field.try_cast("struct<>").isNotNull()


def lenient_number(raw_value: Column, number_type: str = "double") -> Column:
    """Parse a JSON number or a quoted decimal number from a field declared as a string."""
    return when(raw_value.rlike(_DECIMAL_NUMBER), raw_value.try_cast(number_type))


def lenient_count(raw_value: Column) -> Column:
    """Parse a value with `lenient_number` and truncate it to a long."""
    return lenient_number(raw_value, "decimal(38, 18)").try_cast("long")
