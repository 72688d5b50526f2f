"""Display strings for the dashboard, following Brazilian formatting conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.columns import as_column, integer_divide
from routeloom.functions.text import fold

# Display names keyed by route type, lowercased and with accents stripped.
ROUTE_TYPE_LABELS = {
    "regular": "Regular",
    "brt": "BRT",
    "700": "Especial",
    "frescao": "Frescão",
}


def route_type_label(route_type: Column | str) -> Column:
    """Map a route type to its display name, ignoring case and accents. Unknown types pass through."""
    labels = F.create_map(
        *(F.lit(text) for pair in ROUTE_TYPE_LABELS.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(labels, fold(route_type)), route_type)


def format_currency(amount: Column | str) -> Column:
    """Format as ``R$ 1280,50``: two decimals, rounded half up, no thousands separator."""
    amount_str = as_column(amount).cast("decimal(20,2)").cast("string")
    return F.concat(F.lit("R$ "), F.translate(amount_str, ".", ","))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal.

    Returns null if ``total`` is zero. Integer arithmetic avoids floating-point errors on ties.
    """
    part, total = (as_column(count).cast("decimal(20,0)") for count in (part, total))
    pct_times_20 = integer_divide(part * 2000, F.nullif(total, F.lit(0)))
    return integer_divide(pct_times_20 + 1, 2) / 10


def format_percentage(pct: Column | str) -> Column:
    """Format as ``66.7%``, always with one decimal."""
    return F.concat(as_column(pct).cast("decimal(20,1)").cast("string"), F.lit("%"))


def format_count_with_percentage(
    count: Column | str, pct_label: Column | str, grouped: bool = False
) -> Column:
    """Format a count with its percentage in parentheses on the next line.

    Set ``grouped`` to use dots as thousands separators.
    """
    if grouped:
        count_str = F.translate(F.format_number(count, 0), ",", ".")
    else:
        count_str = as_column(count).cast("string")
    return F.concat(count_str, F.lit("\n("), blank_if_null(pct_label), F.lit(")"))


def blank_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
