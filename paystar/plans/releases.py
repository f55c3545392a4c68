"""Whole releases of the star tables for readers.

A release is built in a folder of its own, which nobody reads yet. Appending its number to
the list of releases, as one file, publishes all its tables at once. Readers look up the
current release first and then read that folder, so they never mix tables of two loads.
A failure or stop before that step leaves the earlier release current and whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.columns import sum_or_zero
from paystar.plans.etl import PayrollInputs, build_star_schema
from paystar.plans.versioned import append_log, read_log
from paystar.schemas import AGGREGATE_TABLE, FACT_TABLE, STAR_TABLES

_RELEASES = "release int, published_at timestamp"


class ReportingLayer:
    """Published releases of the star tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def releases(self) -> DataFrame:
        """Number and time of each published release; the highest number is current."""
        return read_log(self.spark, f"{self.root}/_releases", _RELEASES)

    def current(self) -> int | None:
        return self.releases().agg(F.max("release")).first()[0]

    def published(self, release: int) -> bool:
        return not self.releases().where(F.col("release") == release).isEmpty()

    def read(self, release: int | None = None) -> dict[str, DataFrame]:
        """All star tables of one release, by default the current one."""
        number = self.current() if release is None else release
        if number is None or not self.published(number):
            raise LookupError(f"{self.root} has no release {number or 'yet'}")
        return {name: self.spark.read.parquet(f"{self.root}/release={number}/{name}") for name in STAR_TABLES}

    def publish(self, inputs: PayrollInputs, release: int | None = None) -> int:
        """Build the star from ``inputs`` and make it the current release; return its number.

        A ``release`` that is already published is left as it is, so a job that publishes
        numbered releases can be run again. Without a number the next one is taken.
        """
        current = self.current() or 0
        number = current + 1 if release is None else release
        if not self.published(number):
            if number < current:
                raise ValueError(f"release {number} can't follow release {current}")
            build_star_schema(self.spark, inputs, f"{self.root}/release={number}")
            append_log(self.spark.range(1).select(F.lit(number).cast("int").alias("release"),
                                                  F.current_timestamp().alias("published_at")), f"{self.root}/_releases")
        return number

    def contents(self) -> DataFrame:
        """Rows and regular gross pay of each table (null for dimensions) in every release."""
        current, parts = self.current(), []
        for row in self.releases().select("release").distinct().collect():
            for name, table in self.read(row.release).items():
                paid = name in (FACT_TABLE, AGGREGATE_TABLE)
                gross = sum_or_zero("RegularGrossPaid") if paid else F.max(F.lit(None)).cast("decimal(38,2)")
                parts.append(table.agg(F.count(F.lit(1)).alias("row_count"), gross.alias("regular_gross"))
                             .select(F.lit(row.release).alias("release"), F.lit(name).alias("table_name"), "row_count",
                                     "regular_gross", F.lit(row.release == current).alias("is_current")))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def _release_sql(release: int, rows: str) -> str:
    current = "true" if release == 2 else "false"
    return f"""
SELECT {release} AS release, table_name, n AS row_count, CAST(gross AS DECIMAL(38,2)) AS regular_gross, {current} AS is_current
FROM (SELECT 'FactPayroll_Table' AS table_name, COUNT(*) AS n, COALESCE(SUM(RegularGrossPaid), 0) AS gross
      FROM pay_records WHERE {rows}
      UNION ALL SELECT 'DimEmployee', COUNT(*), NULL FROM employees
      UNION ALL SELECT 'DimAgency', COUNT(*), NULL FROM agencies
      UNION ALL SELECT 'DimTitle', COUNT(*), NULL FROM job_titles
      UNION ALL SELECT 'PayrollAggregate', COUNT(*), COALESCE(SUM(g), 0) FROM (
        SELECT SUM(RegularGrossPaid) AS g FROM pay_records
        WHERE {rows} AND AgencyID IS NOT NULL AND TitleCode IS NOT NULL GROUP BY AgencyID, TitleCode))"""


PUBLISH_REPORTING_RELEASES_SQL = (_release_sql(1, "LandedAt < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
                                  + "\nUNION ALL" + _release_sql(2, "true"))
