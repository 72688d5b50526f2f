"""Type validation against the network's relational schema, and lenient string parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.times import is_valid_time

MAX_TEXT_LENGTH = 255

# Bit width of each feed column that is stored as a signed integer.
INTEGER_BITS = {
    "agency_id": 32,
    "stop_sequence": 32,
    "monday": 8,
    "sunday": 8,
    "direction_id": 8,
}

WINDOW_TIME_COLUMNS = ("start_time", "end_time")
STOP_TIME_COLUMNS = ("arrival_time", "departure_time")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PRICE_PATTERN = r"\A *[+-]?[0-9]{1,8}(\.[0-9]{1,2})? *\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(10,2)": _PRICE_PATTERN,
}


def parse_value(text: Column, data_type: str) -> Column:
    """Cast a string to the Spark type ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    value = F.trim(text).try_cast(data_type)
    return (
        F.when(text.rlike(_PATTERNS_BY_TYPE[data_type]), value)
        if data_type in _PATTERNS_BY_TYPE
        else value
    )


def parse_values(column_types: Mapping[str, str]) -> dict[str, Column]:
    """Return a ``parse_value`` expression for each non-string column."""
    non_string_columns = (
        (name, data_type)
        for name, data_type in column_types.items()
        if data_type != "string"
    )
    return {
        name: parse_value(F.col(name), data_type)
        for name, data_type in non_string_columns
    }


def fits_signed_bits(number: Column, bits: int) -> Column:
    return number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def fits_max_text_length(text: Column) -> Column:
    return F.length(text) <= MAX_TEXT_LENGTH


def fits_declared_type(column_name: Column, text: Column) -> Column:
    """Check whether a raw CSV value is valid for its column's declared type. Nulls always pass."""
    is_valid = F.when(text.isNull(), True)
    for name, bits in INTEGER_BITS.items():
        in_range = fits_signed_bits(parse_value(text, "bigint"), bits)
        is_valid = is_valid.when(
            column_name == name, F.coalesce(in_range, F.lit(False))
        )
    return (
        is_valid.when(column_name == "price", text.rlike(_PRICE_PATTERN))
        .when(column_name.isin(*WINDOW_TIME_COLUMNS), is_valid_time(text))
        .otherwise(fits_max_text_length(text))
    )
