"""Normalise texts into templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeloom.llm.arrays import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_strings,
    segment_sums,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)

# Placeholder symbols. Any other symbol is a word hash.
NUMBER, NAME, UNIT = 1, 2, 3

# Text representations, used as ``TokenView.form``.
VERBATIM, TEMPLATE, OUTLINE = range(3)

# English number and unit words that vary between re-parameterised versions of a question.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    second minute hour day week month year millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre yard mile acre milligram gram kilogram ounce pound ton tonne milliliter
    millilitre liter litre cup pint gallon cent dollar euro degree watt volt calorie
""".split()
UNIT_WORDS = """
    $ € £ ¥ % ° percent yen inch inches foot feet mm cm km ft mg kg oz lb lbs ml mph kph sec min hr
""".split() + [noun + plural for noun in UNIT_NOUNS for plural in ("", "s")]

# Words that are capitalised because they start a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute each every find for from given he her
    his how i if in it its let of on she so solve suppose that the their then there these they this
    to we what when where which while who why with you
""".split()

# Pronouns change when a name is substituted, so they all map to the same symbol.
PRONOUNS = "he she they him her them his hers their".split()

# Arithmetic operators, which outlines keep as literal symbols, and their Unicode variants.
OPERATOR_CHARS = "-+*/^=<>"
OPERATOR_VARIANTS = {"−": "-", "×": "*", "÷": "/"}

_SEPARATORS = (set(string.punctuation) | set(map(chr, range(32)))) - set("$%")


class TokenView(NamedTuple):
    """A batch of texts encoded as a flat ``symbols`` array, with per-text offsets in ``bounds``.

    ``values`` holds the hash of each symbol's original word. ``places`` holds that word's index
    across all texts in the batch, followed by an end sentinel.
    """

    form: int
    symbols: np.ndarray
    values: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def build_views(texts: pa.Array) -> tuple[TokenView, TokenView]:
    """Build the verbatim and template views of the texts. Both ignore punctuation and whitespace.

    The verbatim view is also case-insensitive, while the template view uses case to detect names.
    Adjacent placeholders of the same type, as in "New York" or "twenty one", are merged.
    """
    words = split_words(_pretokenize(texts))
    symbols, values = _encode_symbols_and_values(words)
    positions = _get_kept_indices(
        run_start_mask(symbols) | (symbols > UNIT), words.bounds
    )
    starts = positions[:-1]
    return (
        TokenView(VERBATIM, ~values, values, np.arange(len(values) + 1), words.bounds),
        TokenView(
            TEMPLATE,
            symbols[starts],
            values[starts],
            positions,
            np.searchsorted(positions, words.bounds),
        ),
    )


def build_outlines(texts: pa.Array) -> TokenView:
    """Build stricter templates for texts with little prose, keeping operators and each numeral.

    The value of a multi-word placeholder combines the hashes of all its words.
    """
    # Remove hyphens, as in "twenty-one", so they are not parsed as minus signs.
    texts = pc.replace_substring_regex(texts, r"(\pL)-(\pL\pL)", r"\1 \2")
    for variant, ascii_operator in OPERATOR_VARIANTS.items():
        texts = pc.replace_substring(texts, variant, ascii_operator)
    words = split_words(_pretokenize(texts, OPERATOR_CHARS))
    symbols, values = _encode_symbols_and_values(words)
    is_numeral = np.asarray(pc.utf8_is_decimal(words.spellings)).take(words.codes)
    is_word = ~_isin(words.spellings, list(OPERATOR_CHARS)).take(words.codes)
    starts = _get_kept_indices(
        run_start_mask(symbols) | (symbols > UNIT) | is_numeral, words.bounds
    )
    index_in_run = np.arange(len(values)) - starts[offsets_to_parent_indices(starts)]
    values = segment_sums(
        values * (2 * index_in_run + 1).astype(np.uint64), starts, np.uint64
    )
    positions = lengths_to_offsets(is_word)[starts]
    offsets = np.searchsorted(starts, words.bounds)
    return TokenView(OUTLINE, symbols[starts[:-1]], values, positions, offsets)


def _isin(spellings: pa.Array, value_set: list[str]) -> np.ndarray:
    return pc.is_in(spellings, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _encode_symbols_and_values(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(words.spellings)
    values = hash_strings(lowercased)
    symbols = values.copy()
    is_title = np.asarray(pc.utf8_is_title(words.spellings))
    symbols[is_title & ~_isin(lowercased, SENTENCE_OPENERS)] = NAME
    symbols[_isin(lowercased, PRONOUNS)] = hash_strings(pa.array(PRONOUNS))[0]
    symbols[_isin(lowercased, UNIT_WORDS)] = UNIT
    symbols[
        np.asarray(pc.utf8_is_numeric(lowercased)) | _isin(lowercased, NUMBER_WORDS)
    ] = NUMBER
    return symbols.take(words.codes), values.take(words.codes)


def _get_kept_indices(keep_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that are set in ``keep_mask`` or start a text, plus an end sentinel."""
    keep_mask = np.append(keep_mask, True)
    keep_mask[offsets] = True
    return np.flatnonzero(keep_mask)


def _pretokenize(texts: pa.Array, operators: str = "") -> pa.Array:
    """Replace punctuation with spaces, and pad numbers, unit symbols and Han or kana characters.

    Characters in ``operators`` also become standalone tokens instead of counting as punctuation.
    """
    texts = pc.replace_substring_regex(texts, r"([0-9])[.,]([0-9])", r"\1\2")
    standalone_pattern = (
        rf"[0-9]+|[{re.escape(operators)}$€£¥%°\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]"
    )
    texts = pc.replace_substring_regex(
        texts, rf"({standalone_pattern})|[^\x00-\x7F\pL\pM\pN]", r" \1 "
    )
    data, offsets = flatten_bytes(texts)
    separators = "".join(_SEPARATORS - set(operators)).encode()
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    return to_binary_array(translated, offsets).view(pa.string())
