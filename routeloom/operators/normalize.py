"""Normalize the ten files of a feed into the eight tables of a network.

No data cleaning is applied: null, duplicate and orphaned ids all load, and ``integrity`` reports
them. Ids are joined by exact string match within the feed's scope, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions.times import format_clock_time, is_valid_time
from routeloom.functions.values import WINDOW_TIME_COLUMNS
from routeloom.model import FEED_FILES, TABLES, Feed, Network
from routeloom.scale.batches import run_concurrently
from routeloom.scale.ordered import top_n_per_group
from routeloom.scale.skew import (
    is_balanced,
    repartition_by_row_count,
    estimate_num_partitions,
    salted_join,
)
from routeloom.scale.workspace import materialize

# Per-table mapping from target column to source column in the feed.
SOURCE_COLUMNS = {
    "consorcio": {
        "id_consorcio": "agency_id",
        "nome_consorcio": "agency_name",
        "site": "agency_url",
    },
    "escala": {"id_escala": "service_id", "seg_sex": "monday", "sab_dom": "weekend"},
    "pontos_de_onibus": {
        "id_ponto": "stop_id",
        "nome_ponto": "stop_name",
        "ponto_mais_proximo": "parent_station",
        "cod_plataforma": "platform_code",
    },
    "tarifa": {"id_tarifa": "fare_id", "valor": "price"},
    "linha": {
        "id_linha": "route_id",
        "numero_linha": "route_short_name",
        "nome_linha": "route_long_name",
        "descricao": "route_desc",
        "tipo": "route_type",
        "fk_id_consorcio": "agency_id",
        "fk_id_tarifa": "fare_id",
    },
    "viagem": {
        "id_viagem": "trip_id",
        "nome_destino": "trip_headsign",
        "sentido": "direction_id",
        "fk_id_linha": "route_id",
        "fk_id_escala": "service_id",
        "hora_inicio": "start_time",
        "hora_fim": "end_time",
    },
    "pontos_de_parada": {
        "fk_id_viagem": "trip_id",
        "fk_id_ponto": "stop_id",
        "sequencia": "stop_sequence",
    },
    "tarifa_consorcio": {"fk_id_consorcio": "agency_id", "fk_id_tarifa": "fare_id"},
}

WEEKEND_RULES = ("second_row", "saturday_or_sunday")


def require_columns(spark: SparkSession, feed: Feed) -> None:
    """Open all ten feed files and raise a ``ValueError`` listing any missing required columns."""
    dfs_by_name = run_concurrently(spark, feed.__getitem__, feed.names)
    missing_columns = [
        f"{name}.{column}"
        for name, file_spec in FEED_FILES.items()
        for column in (
            *file_spec.required,
            *(["line_no"] if file_spec.order_matters else []),
        )
        if column not in dfs_by_name[name].columns
    ]
    if missing_columns:
        raise ValueError(f"the feed lacks the columns {', '.join(missing_columns)}")


def build_network(feed: Feed, weekend: str = "second_row") -> Network:
    """Build all eight tables as lazy views of the feed. See ``flag_weekends`` for ``weekend``."""
    return _DerivedNetwork(feed, weekend)


def build_shared_network(feed: Feed, weekend: str = "second_row") -> Network:
    """Build a network for reuse across queries, materializing ``linha`` since most read it."""
    return _DerivedNetwork(feed, weekend, routes=materialize(build_routes(feed)))


def make_batch_network_builder(
    feed: Feed, weekend: str = "second_row"
) -> Callable[[DataFrame], Network]:
    """Return a network builder for trip batches. Routes and window counts are materialized once."""
    routes = materialize(build_routes(feed))
    window_counts = materialize(_count_windows_per_trip(feed))
    return lambda trips: _DerivedNetwork(
        feed.replacing(trips=trips), weekend, routes, window_counts
    )


def build_agencies(feed: Feed) -> DataFrame:
    """Build ``consorcio``, with one row per source agency row."""
    return _conform_to_table(feed.agency, "consorcio", feed.scope)


def build_stops(feed: Feed) -> DataFrame:
    """Build ``pontos_de_onibus``, with one row per stop or station."""
    return _conform_to_table(feed.stops, "pontos_de_onibus", feed.scope)


def build_fares(feed: Feed) -> DataFrame:
    """Build ``tarifa``, with one row per source fare row."""
    return _conform_to_table(feed.fare_attributes, "tarifa", feed.scope)


def build_fare_agencies(feed: Feed) -> DataFrame:
    """Build ``tarifa_consorcio``, the bridge table between agencies and their fares."""
    return _conform_to_table(feed.fare_attributes, "tarifa_consorcio", feed.scope)


def build_calendar(feed: Feed, weekend: str = "second_row") -> DataFrame:
    """Build ``escala``, using ``monday`` as the weekday flag. See also ``flag_weekends``."""
    return _conform_to_table(flag_weekends(feed, weekend), "escala", feed.scope)


def flag_weekends(feed: Feed, rule: str = "second_row") -> DataFrame:
    """Return the calendar with a ``weekend`` flag: 1 for Saturday services, otherwise ``sunday``.

    ``second_row`` is for publishers that list their only Saturday service second, and does not need
    a ``saturday`` column. ``saturday_or_sunday`` reads that column instead.
    """
    if rule not in WEEKEND_RULES:
        raise ValueError(
            f"the weekend rule is one of {', '.join(WEEKEND_RULES)}, not {rule!r}"
        )
    calendar = feed.calendar
    line_numbers = calendar.select(*feed.scope, "line_no")
    if rule == "saturday_or_sunday":
        runs_on_saturday = F.col("saturday") == 1
    elif feed.scope:
        first_two_rows = top_n_per_group(line_numbers, feed.scope, ["line_no"], 2)
        calendar = calendar.join(first_two_rows, [*feed.scope, "line_no"], "left")
        runs_on_saturday = F.col("row_no") == 2
    else:
        first_two_rows = line_numbers.orderBy("line_no").limit(2)
        second_line_no = first_two_rows.agg(F.when(F.count("*") == 2, F.max("line_no")))
        runs_on_saturday = F.col("line_no") == second_line_no.scalar()
    weekend_flag = F.when(runs_on_saturday, 1).otherwise(F.col("sunday"))
    return calendar.withColumn("weekend", weekend_flag).drop("row_no")


def attach_route_fares(
    routes: DataFrame, fare_rules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join routes to their fare rules, replacing each route's stale ``fare_id`` with the rule's."""
    return salted_join(
        fare_rules, routes.drop("fare_id"), [*scope, "route_id"], "right"
    )


def route_type_lookup(feed: Feed) -> DataFrame:
    """Return the distinct route types, including null, per route number in ``itinerario``."""
    return feed.itinerario.select(*feed.scope, "servico", "tipo_rota").distinct()


def build_routes(feed: Feed) -> DataFrame:
    """Build ``linha``, with one row per route, fare rule and ``itinerario`` route type.

    The ``itinerario`` type takes precedence over the route's own ``route_type``.
    """
    fare_rules = feed.fare_rules.select(*feed.scope, "route_id", "fare_id")
    return _conform_to_table(_build_route_rows(feed, fare_rules), "linha", feed.scope)


def build_trips(feed: Feed) -> DataFrame:
    """Build ``viagem``: one row per trip and operating window, or one at 00:00 if it has none."""
    return _conform_to_table(_build_trip_rows(feed), "viagem", feed.scope)


def invalid_window_times(feed: Feed) -> DataFrame:
    """Return the non-null but malformed window times, which ``build_trips`` loads as 00:00."""
    window_times = feed.frequencies.unpivot(
        [*feed.scope, "line_no", "trip_id"],
        list(WINDOW_TIME_COLUMNS),
        "column_name",
        "value",
    )
    return window_times.where(~is_valid_time("value"))


def preview_trips(feed: Feed, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` rows of ``viagem`` in file order, numbered by ``row_no``."""
    # Every trip yields at least one row, so later trips cannot appear in the preview. Materializing
    # the first few gives them a known size, so they are broadcast and the windows avoid a shuffle.
    first_trips = materialize(feed.trips.orderBy(*feed.scope, "line_no").limit(limit))
    trip_rows = _build_trip_rows(feed.replacing(trips=first_trips))
    preview_rows = top_n_per_group(
        trip_rows, [], [*feed.scope, "line_no", "window_line_no"], limit
    )
    return _conform_to_table(preview_rows, "viagem", ["row_no", *feed.scope])


def build_stop_visits(feed: Feed) -> DataFrame:
    """Return every ``stop_times`` row in the ``pontos_de_parada`` schema, plus ``line_no``."""
    return _conform_to_table(
        feed.stop_times, "pontos_de_parada", [*feed.scope, "line_no"]
    )


def dedupe_stop_visits(visits: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate visits by trip and stop, keeping the first in file order.

    This drops the return visit of a loop trip. Partial results can be unioned and deduplicated
    again, in any order, with the same result.
    """
    return visits.groupBy(*scope, "fk_id_viagem", "fk_id_ponto").agg(
        F.min_by("sequencia", "line_no").alias("sequencia"),
        F.min("line_no").alias("line_no"),
    )


class _DerivedNetwork(Network):
    """A network derived from a feed, whose narrow views read only the files they need.

    ``routes`` and ``window_counts`` optionally supply the already materialized ``linha`` table and
    per-trip window counts.
    """

    unique_by_key = ("pontos_de_parada",)

    def __init__(
        self,
        feed: Feed,
        weekend: str,
        routes: DataFrame | None = None,
        window_counts: DataFrame | None = None,
    ):
        builders = {
            "consorcio": build_agencies,
            "escala": lambda source_feed: build_calendar(source_feed, weekend),
            "pontos_de_onibus": build_stops,
            "tarifa": build_fares,
            "linha": build_routes if routes is None else lambda _: routes,
            "viagem": build_trips,
            "pontos_de_parada": self._build_visits,
            "tarifa_consorcio": build_fare_agencies,
        }
        super().__init__(lambda table: builders[table](feed), feed.scope)
        self._feed = feed
        self._routes_are_stored = routes is not None
        self._windows = window_counts

    def route_list(self) -> DataFrame:
        if self._routes_are_stored:
            return super().route_list()
        return _conform_to_table(
            self._feed.routes, "linha", self.scope, without=("route_type", "fare_id")
        )

    def trip_list(self) -> DataFrame:
        return _conform_to_table(
            self._feed.trips, "viagem", self.scope, without=WINDOW_TIME_COLUMNS
        )

    def visit_list(self) -> DataFrame:
        return build_stop_visits(self._feed).drop("line_no", "sequencia")

    def counted_routes(self) -> DataFrame:
        if self._routes_are_stored:
            return super().counted_routes()
        rule_counts = self._feed.fare_rules.groupBy(
            *self.scope, "route_id", "fare_id"
        ).count()
        routes = _build_route_rows(self._feed, rule_counts)
        return _conform_to_table(
            _with_default_row_count(routes), "linha", [*self.scope, "row_count"]
        )

    def counted_trips(self) -> DataFrame:
        window_counts = (
            _count_windows_per_trip(self._feed)
            if self._windows is None
            else self._windows
        )
        trips = salted_join(
            self._feed.trips, window_counts, [*self.scope, "trip_id"], "left"
        )
        return _conform_to_table(
            _with_default_row_count(trips),
            "viagem",
            [*self.scope, "row_count"],
            WINDOW_TIME_COLUMNS,
        )

    def _build_visits(self, feed: Feed) -> DataFrame:
        """Build one row per trip and stop. Partitioning by trip saves later joins a shuffle."""
        visits = build_stop_visits(feed)
        row_count = self.visit_load.row_count
        partition_keys = [*feed.scope, "fk_id_viagem"]
        if not self.balanced_by_trip:
            partition_keys.append("fk_id_ponto")
            if not is_balanced(visits, *partition_keys):
                visits = _dedupe_hot_keys(visits, row_count, feed.scope)
        return dedupe_stop_visits(
            repartition_by_row_count(visits, row_count, *partition_keys), feed.scope
        ).drop("line_no")


def _dedupe_hot_keys(
    visits: DataFrame, row_count: int, scope: Sequence[str]
) -> DataFrame:
    """Deduplicate within salt buckets to shrink (trip, stop) keys too large for a single task."""
    num_buckets = estimate_num_partitions(visits.sparkSession, row_count)
    salted = visits.withColumn(
        "_slice", F.pmod(F.xxhash64("line_no"), F.lit(num_buckets))
    )
    salted_scope = [*scope, "_slice"]
    repartitioned = repartition_by_row_count(
        salted, row_count, *salted_scope, "fk_id_viagem", "fk_id_ponto"
    )
    return dedupe_stop_visits(repartitioned, salted_scope).drop("_slice")


def _count_windows_per_trip(feed: Feed) -> DataFrame:
    return feed.frequencies.groupBy(*feed.scope, "trip_id").count()


def _with_default_row_count(df: DataFrame) -> DataFrame:
    return df.withColumn("row_count", F.coalesce("count", F.lit(1)))


def _build_route_rows(feed: Feed, fare_rules: DataFrame) -> DataFrame:
    route_types = route_type_lookup(feed).withColumnRenamed(
        "servico", "route_short_name"
    )
    typed_routes = feed.routes.join(
        route_types, [*feed.scope, "route_short_name"], "left"
    )
    typed_routes = typed_routes.withColumn(
        "route_type", F.coalesce("tipo_rota", F.col("route_type").cast("string"))
    )
    return attach_route_fares(typed_routes, fare_rules, feed.scope)


def _build_trip_rows(feed: Feed) -> DataFrame:
    join_keys = [*feed.scope, "trip_id"]
    windows = feed.frequencies.select(
        *join_keys, *WINDOW_TIME_COLUMNS, F.col("line_no").alias("window_line_no")
    )
    trip_rows = salted_join(windows, feed.trips, join_keys, "right")
    return trip_rows.withColumns(
        {column: format_clock_time(column) for column in WINDOW_TIME_COLUMNS}
    )


def _conform_to_table(
    df: DataFrame,
    table: str,
    passthrough_columns: Sequence[str],
    without: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_columns``, then the source columns renamed and cast to the schema."""
    column_types = TABLES[table].columns
    cast_exprs = (
        f"CAST({source} AS {column_types[column]}) AS {column}"
        for column, source in SOURCE_COLUMNS[table].items()
        if source not in without
    )
    return df.selectExpr(*passthrough_columns, *cast_exprs)
