"""Readers for input tables landed as Parquet at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.model import FEED_FILES, Feed, to_ddl
from routeloom.scale.skew import estimate_split_bytes

SCHEMAS = {
    **{
        name: to_ddl(
            {"line_no": "bigint", **file.columns}
            if file.order_matters
            else file.columns
        )
        for name, file in FEED_FILES.items()
    },
    "searches": (
        "search_id bigint, searched_at timestamp_ntz, visitor_id bigint, kind string, "
        "term string, direction_id int"
    ),
    "feed_archives": (
        "archive_id bigint, feed_name string, fetched_at timestamp_ntz, zip_bytes binary, "
        "itinerary_csv binary"
    ),
    "feed_csv": "piece_no bigint, file_name string, content binary",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def open_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table. For very high row counts, size splits by rows rather than bytes."""
    df = spark.read.load(path, "parquet", schema)
    split_bytes = estimate_split_bytes(df)
    if split_bytes is None:
        return df
    # A relation takes its split size from the session that created it. Use a cloned session so
    # the setting does not affect the caller's other tables and threads.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    plan = (
        cloned_session.read.load(path, "parquet", df.schema)
        ._jdf.queryExecution()
        .analyzed()
    )
    return DataFrame(
        spark._jsparkSession.baseRelationToDataFrame(plan.relation()), spark
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return open_parquet(spark, table_path(folder, name), SCHEMAS[name])


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def read_parquet_feed(
    spark: SparkSession, folder: str, infer_schema: bool = False
) -> Feed:
    """Read the ten feed tables in ``folder``.

    Using the declared schema avoids reading file footers, but fills missing columns with nulls.
    Set ``infer_schema`` in jobs that need to detect missing columns.
    """
    if infer_schema:
        return Feed(lambda name: open_parquet(spark, table_path(folder, name)))
    return Feed(lambda name: read_table(spark, folder, name))
