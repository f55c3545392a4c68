"""The employee dimension with its past: which names each employee had, and when.

Master extracts are merged into one stored table of versions. A version also keeps the
times of the extracts that showed it, so an extract that arrives late can split it, or
join two versions, exactly as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.columns import CLEAN_ID_SQL
from paystar.operators.records import names_by_extract
from paystar.plans.versioned import VersionedTable

HISTORY_COLUMNS = ["EmployeeID", "LastName", "FirstName", "valid_from", "valid_to", "is_current"]


def employee_versions(seen: DataFrame) -> DataFrame:
    """Versions from rows of :func:`paystar.operators.records.names_by_extract`, each with the times it was ``seen_at``.

    Neighbouring extracts with equal names form one version, which ends where the next one
    begins. A group of the windows holds one row per extract at most.
    """
    in_time = Window.partitionBy("EmployeeID").orderBy("ExtractedAt")
    names = F.struct("LastName", "FirstName")
    changed = F.coalesce(~names.eqNullSafe(F.lag(names).over(in_time)), F.lit(True))
    versions = (seen.withColumn("version", F.sum(changed.cast("int")).over(in_time))
                .groupBy("EmployeeID", "version")
                .agg(F.first("LastName").alias("LastName"), F.first("FirstName").alias("FirstName"),
                     F.min("ExtractedAt").alias("valid_from"), F.collect_list("ExtractedAt").alias("seen_at")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("EmployeeID").orderBy("valid_from"))
    return (versions.withColumn("valid_to", valid_to).withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS, "seen_at"))


def merge_employee_extracts(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Merge one or more master extracts into the history stored under ``root``; return it.

    Extracts may come in any order and more than once: the table is the same in the end.
    If they hold nothing new, nothing is written. A stop before the new version is
    committed leaves the table as it was.
    """
    table = VersionedTable(spark, root)
    new, stored = names_by_extract(extracts), table.read()
    if stored is not None:
        known = stored.select("EmployeeID", F.explode("seen_at").alias("ExtractedAt"), "LastName", "FirstName")
        new = names_by_extract(known.unionByName(new))
        if new.subtract(known).isEmpty():
            return stored.select(*HISTORY_COLUMNS)
    table.commit(employee_versions(new))
    return table.read().select(*HISTORY_COLUMNS)


DIM_EMPLOYEE_HISTORY_SQL = f"""
WITH e AS (SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, LastName, FirstName, ExtractedAt FROM employees),
seen AS (SELECT * FROM e WHERE EmployeeID IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY EmployeeID, ExtractedAt
                                    ORDER BY LastName NULLS LAST, FirstName NULLS LAST) = 1),
first_seen AS (SELECT * FROM seen
               WINDOW w AS (PARTITION BY EmployeeID ORDER BY ExtractedAt)
               QUALIFY lag(ExtractedAt) OVER w IS NULL OR lag(LastName) OVER w IS DISTINCT FROM LastName
                    OR lag(FirstName) OVER w IS DISTINCT FROM FirstName)
SELECT EmployeeID, LastName, FirstName, ExtractedAt AS valid_from, lead(ExtractedAt) OVER w AS valid_to,
       lead(ExtractedAt) OVER w IS NULL AS is_current
FROM first_seen WINDOW w AS (PARTITION BY EmployeeID ORDER BY ExtractedAt)
"""
