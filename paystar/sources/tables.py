"""Reading the landed tables.

The warehouse keeps its landed inputs as one Parquet dataset per table under a
base folder. Reads are lazy, so Catalyst prunes columns and pushes filters down
to the Parquet scan of whichever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table (pay_records, employees, ...) from ``base``."""
    return spark.read.parquet(table_path(base, name))


def pay_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pay_records")


def employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def agencies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "agencies")


def job_titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "job_titles")


def pay_file_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pay_file_lines")
