"""Exports results as flat JSON Lines records for a web front end to serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.scale.workspace import replacing


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as JSON, keeping null fields, and read the result back."""
    replacing(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def count_nulls_per_record(spark: SparkSession, path: str) -> DataFrame:
    """Count the explicit ``nulls`` in each stored record. Missing keys are not counted."""
    values = F.map_values(F.from_json("value", "map<string,string>"))
    return spark.read.text(path).select(
        F.size(F.filter(values, F.isnull)).alias("nulls")
    )
