"""Text normalization and matching that ignores case, accents and surrounding whitespace."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_BMP_CODE_POINTS = range(0x10000)

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, _BMP_CODE_POINTS)))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def clean_search_term(text: Column | str) -> Column:
    """Trim a search term, returning null if it is blank."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def fold(text: Column | str) -> Column:
    """Lowercase text and strip its accents, whether precomposed or combining.

    The result is a plain string, so it can be hashed, joined on, stored and compared by edit
    distance, which a collation does not offer.
    """
    accented, unaccented = _build_accent_table()
    return F.lower(
        F.regexp_replace(F.translate(text, accented, unaccented), r"\p{Mn}+", "")
    )


def get_fold_sql_wrapper() -> tuple[str, str]:
    """Return the SQL prefix and suffix that apply ``fold`` to an expression of any collation."""
    accented, unaccented = _build_accent_table()
    return (
        " lower(regexp_replace(translate(collate(string(",
        f"), 'UTF8_BINARY'), '{accented}', '{unaccented}'), r'\\p{{Mn}}+', '')) ",
    )


def matches_term(text: Column | str, term: str) -> Column:
    """Check whether ``text`` equals the search term, ignoring case and accents.

    The term is trimmed and matched literally, never as a pattern.
    """
    if not term.strip():
        raise ValueError("the search term is blank")
    return fold(text) == fold(F.lit(term.strip()))


def has_prefix(text: Column | str, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case and accents."""
    return fold(text).startswith(fold(F.lit(prefix)))


@functools.cache
def _build_accent_table() -> tuple[str, str]:
    """Return the accented BMP letters and their NFD base letters as two aligned strings."""
    base_by_letter = {}
    for letter in filter(str.isalpha, map(chr, _BMP_CODE_POINTS)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if base != letter and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())
