"""Warehouse loads: truncate-and-load, append by name, append by position.

Targets are catalog tables (``database.table``); each database is created at a
location the caller chooses. The three write modes mirror three kinds of
warehouse loaders:

* ``replace``  - truncate and load; the table is created if absent;
* ``append``   - append matching columns by name; created if absent;
* ``position`` - append into an existing table matching columns by position
  (a bulk copy of a headerless column sequence).

Rows loaded are counted with an :class:`~pyspark.sql.Observation` on the
write itself, so counting never re-reads the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MODES = ("replace", "append", "position")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_empty_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create ``name`` with ``schema`` and no rows, if it does not exist yet."""
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.saveAsTable(name)


def load_table(df: DataFrame, name: str, mode: str) -> int:
    """Load ``df`` into table ``name`` with one of :data:`MODES`; return rows written."""
    spark = df.sparkSession
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "replace":
        observed.write.mode("overwrite").saveAsTable(name)
    elif mode == "append":
        if table_exists(spark, name):
            target_cols = spark.table(name).columns
            observed.select(*target_cols).write.mode("append").saveAsTable(name)
        else:
            observed.write.mode("append").saveAsTable(name)
    elif mode == "position":
        if not table_exists(spark, name):
            raise ValueError(f"table {name} must exist for a load by position")
        observed.write.insertInto(name)
    else:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    return int(obs.get["rows"])


@dataclass(frozen=True)
class StagingTarget:
    """A staging target: a database and the write mode its loader uses."""
    name: str
    mode: str
    database: str

    def table(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def truncate(spark: SparkSession, name: str) -> None:
    """Remove every row of an existing table, keeping its definition."""
    if table_exists(spark, name):
        spark.sql(f"TRUNCATE TABLE {name}")
