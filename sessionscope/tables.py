"""Reading the lake's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with a fixed schema, or no rows where nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


#: Scans of fewer splits are small enough to be dealt out anew: at most 1 GB at Spark's split size.
SMALL_SPLITS = 8


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread the scan of a small table over the session's cores.

    A Parquet split is at least one row group; a small table written as one row group
    is read by a single task, and every per-line parse and regular expression after it
    runs on one core. Only such a table is dealt out anew, so what moves is bounded by
    ``SMALL_SPLITS`` splits, however many cores there are. Filters and column pruning
    still reach the scan below the exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, SMALL_SPLITS):
        return df
    return df.repartition(cores)
