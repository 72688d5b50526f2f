"""Ad hoc SQL over the eight network tables: queries and changes to stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from routeloom.functions.sql_text import split_statements, wrap_like_operands
from routeloom.functions.text import get_fold_sql_wrapper
from routeloom.model import TABLES, Network
from routeloom.scale.workspace import store
from routeloom.sources.warehouse import Warehouse


class StatementError(ValueError):
    """Raised when a statement in a script fails. The message identifies the statement."""


def run_sql(
    network: Network,
    query: str,
    /,
    *,
    ignore_case_and_accents: bool = False,
    **parameters: Any,
) -> DataFrame:
    """Run a Spark SQL SELECT against the network tables, binding ``:name`` parameters as values.

    DataFrame parameters and tables created by ``run_statement`` are also available as tables. All
    tables are scoped to this query, so it leaves session views untouched and can run concurrently
    with queries on other networks. Statements other than queries are rejected.

    String comparison is exact unless ``ignore_case_and_accents`` is set. The option applies to
    ``=``, ``IN``, ``LIKE``, joins, grouping and ordering; returned strings are not normalized.
    """

    def is_referenced(name: str) -> bool:
        return re.search(rf"\b{name}\b", query, re.IGNORECASE) is not None

    df_params = {
        name: value
        for name, value in parameters.items()
        if isinstance(value, DataFrame)
    }
    bind_values = {
        name: value for name, value in parameters.items() if name not in df_params
    }
    user_tables = {
        name: fqn for name, fqn in network.own_tables().items() if is_referenced(name)
    }
    tables = {name: network[name] for name in TABLES if is_referenced(name)}
    tables |= {
        name: SparkSession.active().table(fqn) for name, fqn in user_tables.items()
    }
    tables = (tables | df_params) or network.frames()
    spark = next(iter(tables.values())).sparkSession
    body = query.rstrip().removesuffix(";")
    if ignore_case_and_accents:
        tables = {
            name: _apply_collation(table, "UNICODE_CI_AI")
            for name, table in tables.items()
        }
        # Spark's LIKE does not support accent-insensitive collations.
        body = wrap_like_operands(spark, body, *get_fold_sql_wrapper())
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = body.replace("{", "{{").replace("}", "}}")
    result = spark.sql(f"WITH {ctes} (\n{body}\n)", bind_values, **tables)
    return (
        _apply_collation(result, "UTF8_BINARY") if ignore_case_and_accents else result
    )


def run_script(
    network: Network, script: str, target: str, /, **options: Any
) -> list[DataFrame]:
    """Run each SELECT in a script with ``run_sql`` and write its result to ``<target>/<n>``.

    Statements are numbered from 1. Duplicate column names are suffixed with their 1-based position.
    """
    results = []
    for number, statement in enumerate(split_statements(script), 1):
        try:
            df = run_sql(network, statement, **options)
            lowercase_names = [name.lower() for name in df.columns]
            unique_names = (
                (
                    name
                    if lowercase_names.index(name.lower()) == index
                    else f"{name}_{index + 1}"
                )
                for index, name in enumerate(df.columns)
            )
            results.append(store(df.toDF(*unique_names), f"{target}/{number}"))
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(
                f"statement {number} failed: {error}\n{statement}"
            ) from error
    return results


@dataclass(frozen=True)
class Delete:
    """Delete the rows that match the SQL predicate ``where``."""

    table: str
    where: str = "TRUE"


@dataclass(frozen=True)
class Update:
    """Set columns to SQL expressions, evaluated on the original row, in rows matching ``where``.

    ``among`` is a pre-filter: rows that do not match it are excluded from any joins in ``where``.
    """

    table: str
    values: Mapping[str, str]
    where: str = "TRUE"
    among: str = "TRUE"


@dataclass(frozen=True)
class Insert:
    """Insert the rows of a SELECT. Columns are matched by name, and omitted columns are null."""

    table: str
    select: str


def run_statement(
    warehouse: Warehouse,
    statement: Delete | Update | Insert | str,
    /,
    **parameters: Any,
) -> None:
    """Apply one statement to a stored table. On failure, raise and leave the table unchanged.

    Predicates and expressions may use ``:name`` parameters and subqueries over all eight tables,
    which see the data from before the change. Pass a string for statements that Spark SQL supports
    natively, such as CREATE, INSERT and DROP; see ``Warehouse.execute``.
    """
    warehouse.recover()
    network = warehouse.network()
    match statement:
        case Insert(table, select):
            df = run_sql(network, select, **parameters)
            missing_cols = [
                column for column in TABLES[table].columns if column not in df.columns
            ]
            warehouse.append_table(
                table, df.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
            )
        case Delete(table, where):
            remaining_rows_sql = f"SELECT * FROM {table} WHERE ({where}\n) IS NOT TRUE"
            warehouse.rewrite_table(
                table, run_sql(network, remaining_rows_sql, **parameters)
            )
        case Update(table):
            warehouse.rewrite_table(
                table, run_sql(network, _build_update_sql(statement), **parameters)
            )
        case str():
            warehouse.execute(statement, parameters)
        case _:
            raise TypeError(f"not a statement: {statement!r}")


def _build_update_sql(update: Update) -> str:
    columns = TABLES[update.table].columns
    if unknown_cols := sorted(set(update.values) - set(columns)):
        raise ValueError(f"{update.table} has no column {', '.join(unknown_cols)}")
    update_exprs = {
        name: f"IF(_chosen, CAST(({value}\n) AS {columns[name]}), {name}) AS {name}"
        for name, value in update.values.items()
    }
    select_list = ", ".join(update_exprs.get(name, name) for name in columns)
    from_clause = f"FROM {update.table} WHERE ({update.among}\n)"
    flagged_sql = f"SELECT *, ({update.where}\n) AS _chosen {from_clause} IS TRUE"
    excluded_sql = f"SELECT * {from_clause} IS NOT TRUE"
    return f"SELECT {select_list} FROM ({flagged_sql}) AS {update.table} UNION ALL {excluded_sql}"


def _apply_collation(df: DataFrame, collation: str) -> DataFrame:
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    string_cols = (
        field.name for field in renamed.schema if isinstance(field.dataType, StringType)
    )
    casts = {name: F.col(name).cast(StringType(collation)) for name in string_cols}
    return renamed.withColumns(casts).toDF(*df.columns)
