"""Schemas and declared keys for the ten feed files and the eight network tables."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.scale.skew import ShuffleLoad, measure_load


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class FeedFile:
    """Schema of one feed CSV file: its required columns and any extra supported columns."""

    file_name: str
    required: Mapping[str, str]
    extra: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False
    order_matters: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.extra}


FEED_FILES = {
    "agency": FeedFile(
        "agency.txt",
        required={
            "agency_id": "bigint",
            "agency_name": "string",
            "agency_url": "string",
        },
        extra={"agency_timezone": "string", "agency_lang": "string"},
    ),
    "calendar": FeedFile(
        "calendar.txt",
        required={"service_id": "string", "monday": "int", "sunday": "int"},
        extra={
            "tuesday": "int",
            "wednesday": "int",
            "thursday": "int",
            "friday": "int",
            "saturday": "int",
            "start_date": "string",
            "end_date": "string",
        },
        order_matters=True,
    ),
    "fare_attributes": FeedFile(
        "fare_attributes.txt",
        required={"fare_id": "string", "price": "decimal(10,2)", "agency_id": "bigint"},
        extra={"currency_type": "string", "payment_method": "int"},
    ),
    "routes": FeedFile(
        "routes.txt",
        required={
            "route_id": "string",
            "agency_id": "bigint",
            "route_short_name": "string",
            "route_long_name": "string",
            "route_desc": "string",
            "route_type": "string",
        },
        extra={"fare_id": "string"},
    ),
    "fare_rules": FeedFile(
        "fare_rules.txt",
        required={"fare_id": "string", "route_id": "string"},
        optional=True,
    ),
    "itinerario": FeedFile(
        "itinerario.csv",
        required={"servico": "string", "tipo_rota": "string"},
        extra={"direcao": "int", "destino": "string", "extensao": "int"},
        optional=True,
    ),
    "stops": FeedFile(
        "stops.txt",
        required={
            "stop_id": "string",
            "stop_name": "string",
            "parent_station": "string",
            "platform_code": "string",
        },
        extra={"stop_lat": "double", "stop_lon": "double", "location_type": "int"},
    ),
    "trips": FeedFile(
        "trips.txt",
        required={
            "trip_id": "string",
            "route_id": "string",
            "service_id": "string",
            "trip_headsign": "string",
            "direction_id": "int",
        },
        order_matters=True,
    ),
    "frequencies": FeedFile(
        "frequencies.txt",
        required={"trip_id": "string", "start_time": "string", "end_time": "string"},
        extra={"headway_secs": "int"},
        optional=True,
        order_matters=True,
    ),
    "stop_times": FeedFile(
        "stop_times.txt",
        required={"trip_id": "string", "stop_id": "string", "stop_sequence": "int"},
        extra={
            "arrival_time": "string",
            "departure_time": "string",
            "shape_dist_traveled": "double",
        },
        order_matters=True,
    ),
}


@dataclass(frozen=True)
class Table:
    """Schema of one network table. ``foreign_keys`` maps a column to the table it references."""

    columns: Mapping[str, str]
    key: tuple[str, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    unique_name: str | None = None


# In load order: every table comes after its parents. Keys are declared, not enforced.
TABLES = {
    "consorcio": Table(
        {"id_consorcio": "bigint", "nome_consorcio": "string", "site": "string"},
        key=("id_consorcio",),
        unique_name="nome_consorcio",
    ),
    "escala": Table(
        {"id_escala": "string", "seg_sex": "int", "sab_dom": "int"},
        key=("id_escala",),
    ),
    "pontos_de_onibus": Table(
        {
            "id_ponto": "string",
            "nome_ponto": "string",
            "ponto_mais_proximo": "string",
            "cod_plataforma": "string",
        },
        key=("id_ponto",),
    ),
    "tarifa": Table(
        {"id_tarifa": "string", "valor": "decimal(10,2)"},
        key=("id_tarifa",),
    ),
    "linha": Table(
        {
            "id_linha": "string",
            "numero_linha": "string",
            "nome_linha": "string",
            "descricao": "string",
            "tipo": "string",
            "fk_id_consorcio": "bigint",
            "fk_id_tarifa": "string",
        },
        key=("id_linha",),
        foreign_keys={"fk_id_consorcio": "consorcio", "fk_id_tarifa": "tarifa"},
    ),
    "viagem": Table(
        {
            "id_viagem": "string",
            "nome_destino": "string",
            "sentido": "int",
            "fk_id_linha": "string",
            "fk_id_escala": "string",
            "hora_inicio": "string",
            "hora_fim": "string",
        },
        key=("id_viagem",),
        foreign_keys={"fk_id_linha": "linha", "fk_id_escala": "escala"},
    ),
    "pontos_de_parada": Table(
        {"fk_id_viagem": "string", "fk_id_ponto": "string", "sequencia": "int"},
        key=("fk_id_viagem", "fk_id_ponto"),
        foreign_keys={"fk_id_viagem": "viagem", "fk_id_ponto": "pontos_de_onibus"},
    ),
    "tarifa_consorcio": Table(
        {"fk_id_consorcio": "bigint", "fk_id_tarifa": "string"},
        key=("fk_id_consorcio", "fk_id_tarifa"),
        foreign_keys={"fk_id_consorcio": "consorcio", "fk_id_tarifa": "tarifa"},
    ),
}


class _NamedFrames:
    """A fixed set of DataFrames, each loaded lazily once and accessible by key or attribute.

    ``scope`` lists columns that are present in every DataFrame and namespace its ids. This lets one
    set of DataFrames hold feeds from multiple publishers.
    """

    names: tuple[str, ...] = ()

    def __init__(self, loader: Callable[[str], DataFrame], scope: tuple[str, ...] = ()):
        self.scope = scope
        self._open_frame = loader
        self._frames: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in self.names}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(f"{name!r} is not one of {', '.join(self.names)}")
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self._open_frame(name)
            return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise AttributeError(name)
        return self[name]

    def frames(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in self.names}


class Feed(_NamedFrames):
    """The raw files of a feed. ``line_no`` records row order in files where order matters."""

    names = tuple(FEED_FILES)

    agency: DataFrame
    calendar: DataFrame
    fare_attributes: DataFrame
    routes: DataFrame
    fare_rules: DataFrame
    itinerario: DataFrame
    stops: DataFrame
    trips: DataFrame
    frequencies: DataFrame
    stop_times: DataFrame

    @classmethod
    def of(cls, **frames: DataFrame) -> Feed:
        """Build a partial feed from the given DataFrames, for operators that read only those."""
        return cls(frames.__getitem__)

    def replacing(self, **frames: DataFrame) -> Feed:
        """Return a copy of this feed with the given DataFrames replaced."""
        return Feed(
            lambda name: frames[name] if name in frames else self[name], self.scope
        )


class Network(_NamedFrames):
    """The eight network tables that queries run against.

    ``linha`` has one row per route, fare rule and type, and ``viagem`` has one row per trip and
    operating window, so neither id is unique. The methods provide narrower views for queries that
    ignore those duplicates or only count them. A network derived from a feed on the fly computes
    these views without the joins and shuffle that the full tables require.
    """

    names = tuple(TABLES)

    # Tables guaranteed to have one row per key, so callers can skip uniqueness checks.
    unique_by_key: tuple[str, ...] = ()

    consorcio: DataFrame
    escala: DataFrame
    pontos_de_onibus: DataFrame
    tarifa: DataFrame
    linha: DataFrame
    viagem: DataFrame
    pontos_de_parada: DataFrame
    tarifa_consorcio: DataFrame

    def own_tables(self) -> dict[str, str]:
        """Return the catalog names of user-created tables and views."""
        return {}

    def route_list(self) -> DataFrame:
        """Return ``linha`` without type and fare. Duplicate counts are not meaningful."""
        return self.linha.drop("tipo", "fk_id_tarifa")

    def trip_list(self) -> DataFrame:
        """Return ``viagem`` without operating windows. Duplicate counts are not meaningful."""
        return self.viagem.drop("hora_inicio", "hora_fim")

    def visit_list(self) -> DataFrame:
        """Return ``pontos_de_parada`` without ``sequencia``. Duplicate counts are not meaningful."""
        return self.pontos_de_parada.drop("sequencia")

    @functools.cached_property
    def visit_load(self) -> ShuffleLoad:
        """The shuffle load of partitioning visits by trip. Computed once and cached."""
        return measure_load(self.visit_list(), *self.scope, "fk_id_viagem")

    @property
    def balanced_by_trip(self) -> bool:
        """Whether visits can be partitioned by trip without skew overloading a task."""
        return self.visit_load.is_balanced

    def counted_routes(self) -> DataFrame:
        """Return ``linha`` rows, each representing ``row_count`` identical rows."""
        return self.linha.withColumn("row_count", F.lit(1).cast("bigint"))

    def counted_trips(self) -> DataFrame:
        """Return ``trip_list`` rows, each representing ``row_count`` rows of ``viagem``."""
        trips = self.viagem.drop("hora_inicio", "hora_fim")
        return trips.withColumn("row_count", F.lit(1).cast("bigint"))
