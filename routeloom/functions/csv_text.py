"""Splitting CSV text with built-in expressions.

A field that starts with a quote runs to its closing quote, and may hold commas, doubled quotes and
line breaks. Any other quote is plain text, and so is a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'

# One record without its line end. Java and Python read this pattern alike.
RECORD_PATTERN = rf"(?=[^\r\n]){_QUOTED_FIELD_PATTERN}[^,\r\n]*+(?:,{_QUOTED_FIELD_PATTERN}[^,\r\n]*+)*+"


def split_records(text: Column) -> Column:
    """The records of text that starts at one. Blank lines give none."""
    plain = F.regexp_extract_all(text, F.lit(r"[^\r\n]++"), 0)
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    ).otherwise(plain)


def split_fields(record: Column) -> Column:
    """The fields of a record, still in their quotes."""
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_QUOTED_FIELD_PATTERN}[^,]*+),"), 1
    )
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def unquote_field(field: Column) -> Column:
    """A field without its quotes; null if that leaves nothing."""
    inside, after = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Whether the break after a line lies within a quoted field."""
    opened = F.concat(F.lit('"'), line) if starts_inside else line
    pattern = rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
    return F.when(line.contains('"'), opened.rlike(pattern)).otherwise(starts_inside)
