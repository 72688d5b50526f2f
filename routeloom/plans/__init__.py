"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one Parquet table per feed file (``routes.parquet``, ``trips.parquet``, ...),
plus ``searches.parquet`` or ``feed_archives.parquet`` for the jobs that need them. Jobs that write
output also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with reference queries in plain DuckDB SQL. The
tests compare job output against these queries.
"""
