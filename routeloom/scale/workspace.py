"""Intermediate tables stored in the shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from routeloom.scale.folders import Folder, ScratchFolder

_scratch_folders: weakref.WeakKeyDictionary[DataFrame, ScratchFolder] = (
    weakref.WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routeloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, target: str | None, job_name: str
) -> str:
    """Return ``target`` if given, otherwise a unique path for this job run."""
    return (
        str(target)
        if target
        else f"{get_checkpoint_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage like a checkpoint, gives the optimizer accurate size statistics and
    enables column pruning.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_folder(spark))
    rows.write.parquet(folder.uri, mode="append", partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def materialize_measured(
    rows: DataFrame, measure: Column, partition_by: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the ``measure`` aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, measure.alias("measure")), partition_by
    )
    return materialized_df, observation.get["measure"]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the tables backing DataFrames returned by ``materialize``, ignoring any others."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.remove()


def replacing(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` contains anything but Spark output."""
    if not Folder(rows.sparkSession, path).holds_only_spark_output():
        raise FileExistsError(f"{path} holds files that are not an earlier result")
    return rows.write.mode("overwrite")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    replacing(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
