"""Finding and replacing spans of text with built-in expressions only.

A span is a struct with ``start`` and ``end``, in code points from 0, the end excluded. No helper
takes time in the square of a text's length or of its number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.columns import integer_divide

PAGE_LENGTH = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as spans with their ``value``.

    The pattern must not match the empty string. Positions follow from the lengths of the matches
    and of the gaps between them.
    """

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(
            F.size(values) > 0,
            let(steps, lambda each: _prefix_scan(each, operator.add)),
        )
        return F.zip_with(
            values,
            F.coalesce(ends, F.array()),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def split_into_pages(text: Column) -> Column:
    """A text as pages for ``excerpt``. A plain substring would walk the text from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_LENGTH}}}"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """The text from ``start``, which is not negative, up to ``end``; empty if that is no later."""
    end = F.greatest(start, end)
    numbers = F.sequence(
        integer_divide(start, PAGE_LENGTH), integer_divide(end, PAGE_LENGTH)
    )
    around = F.array_join(
        F.transform(numbers, lambda page: F.get(pages, page.cast("int"))), ""
    )
    return F.substring(around, start % PAGE_LENGTH + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Put ``replacement(span)`` in place of each span. Overlapping spans go as one: the first."""

    def rebuilt(ordered: Column, pages: Column, reached: Column) -> Column:
        def up_to(span: Column, place: Column) -> Column:
            done = F.coalesce(F.get(reached, place - 1), F.lit(0))
            piece = F.concat(
                paged_substring(pages, done, span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= done, piece)

        rest = F.substr(text, F.element_at(reached, -1) + 1)
        return F.concat(F.array_join(F.transform(ordered, up_to), ""), rest)

    def replaced(ordered: Column) -> Column:
        reached = let(ordered["end"], lambda ends: _prefix_scan(ends, F.greatest))
        return let(
            split_into_pages(text),
            lambda pages: let(reached, lambda r: rebuilt(ordered, pages, r)),
        )

    edits = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["end"].alias("end"),
            replacement(span).alias("replacement"),
        ),
    )
    return F.when(F.size(spans) > 0, let(F.sort_array(edits), replaced)).otherwise(text)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    each = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(each, ",")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of a list of numbers that is not empty.

    Appending copies a list, so the results are built in blocks of the square root of its length.
    """
    width = F.ceil(F.sqrt(F.size(values))).cast("int")

    def block(first: Column) -> Column:
        before = F.aggregate(
            F.slice(values, 1, first), F.lit(0), lambda a, b: combine(a, b)
        )
        return F.aggregate(
            F.slice(values, first + 1, width),
            F.array(before),
            lambda run, value: F.concat(
                run, F.array(combine(F.element_at(run, -1), value))
            ),
            lambda run: F.slice(run, 2, width),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(values) - 1, width), block)
    )
