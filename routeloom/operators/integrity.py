"""Data quality checks. Parquet enforces no constraints, so these report the violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.times import is_valid_time
from routeloom.functions.values import (
    STOP_TIME_COLUMNS,
    INTEGER_BITS,
    WINDOW_TIME_COLUMNS,
    fits_signed_bits,
    fits_declared_type,
    fits_max_text_length,
    parse_value,
)
from routeloom.model import FEED_FILES, TABLES, Feed, Network
from routeloom.operators.normalize import build_network, route_type_lookup
from routeloom.scale.batches import union_all
from routeloom.scale.skew import repartition_by_row_count, salted_join


def check_primary_keys(net: Network) -> DataFrame:
    """Return duplicate or null primary keys as table_name, key_1, key_2 and row_count."""
    return union_all(_find_primary_key_violations(net, table) for table in TABLES)


def check_unique_names(net: Network) -> DataFrame:
    """Return duplicate agency names, ignoring nulls."""
    grouped = net.consorcio.where(filled("nome_consorcio")).groupBy("nome_consorcio")
    return grouped.agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)


def check_foreign_keys(net: Network) -> DataFrame:
    """Return orphaned non-null foreign keys as table_name, column_name, value and row_count."""
    child_tables = [name for name, table in TABLES.items() if table.foreign_keys]
    parent_tables = sorted(
        {
            parent
            for name in child_tables
            for parent in TABLES[name].foreign_keys.values()
        }
    )
    foreign_keys = (
        union_all(_unpivot_foreign_keys(net, name) for name in child_tables)
        .where(filled("value"))
        .groupBy("table_name", "column_name", "parent", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    parent_keys = union_all(
        _select_key_values(net, name) for name in parent_tables
    ).distinct()
    # Most key values are trip and stop ids, so size the partitions from those tables' row counts.
    row_count = sum(df.count() for df in (net.trip_list(), net.pontos_de_onibus))
    foreign_keys, parent_keys = (
        repartition_by_row_count(df, row_count, "parent", "value")
        for df in (foreign_keys, parent_keys)
    )
    orphans = foreign_keys.join(parent_keys, ["parent", "value"], "left_anti")
    return orphans.select("table_name", "column_name", "value", "row_count")


def check_value_limits(feed: Feed) -> DataFrame:
    """Count overlong strings, integer overflows and invalid times per column of a typed feed."""
    counts = union_all(
        _count_limit_violations(name, df) for name, df in feed.frames().items()
    )
    return counts.where(F.col("bad_values") > 0)


def check_column_types(cells: DataFrame) -> DataFrame:
    """Return the number of type mismatches and the first failing record for each CSV column.

    ``cells`` has ``record_no``, ``value``, ``column_name`` and any columns that identify the file.
    """
    return (
        cells.where(~fits_declared_type(F.col("column_name"), F.col("value")))
        .groupBy(*cells.drop("record_no", "value").columns)
        .agg(F.count("*").alias("bad_values"), F.min("record_no").alias("first_record"))
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Return the record, non-null and distinct counts and the maximum value per CSV column."""
    group_cols = cells.drop("record_no", "value").columns
    value_counts = cells.groupBy(*group_cols, "value").agg(
        F.count("record_no").alias("records")
    )
    return value_counts.groupBy(*group_cols).agg(
        F.sum("records").alias("records"),
        F.sum(F.when(filled("value"), F.col("records")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.max("value").alias("max_value"),
    )


def unparsable_values(raw_feed: Feed) -> DataFrame:
    """Return the values in an untyped feed that cannot be parsed.

    On load, unparsable numbers become null, unparsable times become 00:00, and invalid UTF-8 bytes
    are replaced with U+FFFD. Readers flag invalid UTF-8 through the ``is_utf8`` column.
    """
    error_dfs = []
    for name, file_spec in FEED_FILES.items():
        error_exprs = [
            F.when(
                ~_is_parsable(column, dtype),
                _named_struct(column_name=F.lit(column), value=F.col(column)),
            )
            for column, dtype in file_spec.required.items()
            if dtype != "string"
            or column in WINDOW_TIME_COLUMNS
            or "is_utf8" in raw_feed[name].columns
        ]
        if error_exprs:
            file_name = F.lit(file_spec.file_name).alias("file_name")
            error_cols = F.inline(F.array(*error_exprs))
            error_dfs.append(
                raw_feed[name].select(*raw_feed.scope, file_name, "line_no", error_cols)
            )
    return union_all(error_dfs).where(filled("value"))


def unparsable_report(raw_feed: Feed) -> DataFrame:
    """Report ``unparsable_values`` with ``record_no``, ``raw_value`` and the fallback for times."""
    return (
        unparsable_values(raw_feed)
        .withColumnsRenamed({"line_no": "record_no", "value": "raw_value"})
        .withColumn(
            "replacement",
            F.when(F.col("column_name").isin(*WINDOW_TIME_COLUMNS), "00:00"),
        )
    )


def route_fanout_report(feed: Feed) -> DataFrame:
    """Report the join fan-out causes and inflated trip count of each duplicate ``linha`` route."""
    net = build_network(feed)
    duplicate_routes = (
        net.counted_routes()
        .where(filled("id_linha"))
        .groupBy(F.col("id_linha").alias("route_id"))
        .agg(F.sum("row_count").alias("route_rows"))
        .where(F.col("route_rows") > 1)
    )
    route_numbers = feed.routes.select(
        "route_id", F.col("route_short_name").alias("servico")
    )
    route_types = salted_join(route_numbers, route_type_lookup(feed), "servico").select(
        "route_id", "tipo_rota"
    )
    causes = {
        "listings": feed.routes,
        "rule_rows": feed.fare_rules,
        "type_count": route_types.distinct(),
    }
    cause_counts = (
        union_all(
            df.select("route_id", F.lit(name).alias("cause"))
            for name, df in causes.items()
        )
        .groupBy("route_id")
        .agg(*(F.count_if(F.col("cause") == name).alias(name) for name in causes))
    )
    trip_counts = (
        net.counted_trips()
        .where(filled("id_viagem"))
        .groupBy(F.col("fk_id_linha").alias("route_id"))
        .agg(
            F.count_distinct("id_viagem").alias("distinct_trips"),
            F.sum("row_count").alias("trip_rows"),
        )
    )
    report = (
        duplicate_routes.join(cause_counts, "route_id")
        .join(trip_counts, "route_id", "left")
        .fillna(0)
    )
    counted_trips = (F.col("route_rows") * F.col("trip_rows")).alias("counted_trips")
    return report.select(
        "route_id", *causes, "route_rows", "distinct_trips", counted_trips
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _is_parsable(column: str, dtype: str) -> Column:
    if column in WINDOW_TIME_COLUMNS:
        return is_valid_time(column)
    if dtype == "string":
        return F.col("is_utf8") | ~F.col(column).contains("\N{REPLACEMENT CHARACTER}")
    return parse_value(F.col(column), dtype).isNotNull()


def _with_row_counts(net: Network, table: str) -> DataFrame:
    views = {"linha": net.counted_routes, "viagem": net.counted_trips}
    return (
        views[table]()
        if table in views
        else net[table].withColumn("row_count", F.lit(1))
    )


def _find_primary_key_violations(net: Network, table: str) -> DataFrame:
    key_cols = TABLES[table].key
    key_1, key_2 = [*map(F.col, key_cols), F.lit(None)][:2]
    df = _with_row_counts(net, table)
    candidates = df.where(~filled(*key_cols)) if table in net.unique_by_key else df
    return (
        candidates.groupBy(*key_cols)
        .agg(F.sum("row_count").alias("row_count"))
        .where((F.col("row_count") > 1) | ~filled(*key_cols))
        .select(
            F.lit(table).alias("table_name"),
            key_1.cast("string").alias("key_1"),
            key_2.cast("string").alias("key_2"),
            "row_count",
        )
    )


def _unpivot_foreign_keys(net: Network, table: str) -> DataFrame:
    """Unpivot the foreign key columns into rows so that one table scan covers all of them."""
    key_structs = (
        _named_struct(
            column_name=F.lit(column),
            parent=F.lit(parent),
            value=F.col(column).cast("string"),
        )
        for column, parent in TABLES[table].foreign_keys.items()
    )
    table_name = F.lit(table).alias("table_name")
    return _with_row_counts(net, table).select(
        table_name, F.inline(F.array(*key_structs)), "row_count"
    )


def _select_key_values(net: Network, table: str) -> DataFrame:
    views = {"linha": net.route_list, "viagem": net.trip_list}
    df = views[table]() if table in views else net[table]
    (key_col,) = TABLES[table].key
    return df.select(
        F.lit(table).alias("parent"), F.col(key_col).cast("string").alias("value")
    )


def _count_limit_violations(table: str, df: DataFrame) -> DataFrame:
    rules = {}
    for column, dtype in df.dtypes:
        if column in WINDOW_TIME_COLUMNS + STOP_TIME_COLUMNS:
            rules[column] = is_valid_time(column)
        elif dtype == "string":
            rules[column] = fits_max_text_length(F.col(column))
        elif column in INTEGER_BITS:
            rules[column] = fits_signed_bits(F.col(column), INTEGER_BITS[column])
    count_exprs = (
        _named_struct(
            column_name=F.lit(column),
            bad_values=F.count_if(~is_valid),
            checked_values=F.count(column),
        )
        for column, is_valid in rules.items()
    )
    totals = df.agg(F.array(*count_exprs).alias("counts"))
    return totals.select(F.lit(table).alias("table_name"), F.inline("counts"))
