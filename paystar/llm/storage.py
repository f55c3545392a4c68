"""Intermediate tables in the shared checkpoint folder.

A table written there survives the loss of executors and cuts the lineage of
what follows, so no finished step is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and return the table read from it."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
