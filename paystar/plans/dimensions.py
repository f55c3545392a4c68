"""Dimensions that fit the fact: one row per key, and a row for every key that payroll uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.columns import CLEAN_ID_SQL, clean_id
from paystar.operators import star
from paystar.operators.records import latest_employees
from paystar.plans.concurrent import run_all
from paystar.schemas import DIM_AGENCY_TABLE, DIM_EMPLOYEE_TABLE, DIM_TITLE_TABLE

KEYS = {DIM_EMPLOYEE_TABLE: "EmployeeID", DIM_AGENCY_TABLE: "AgencyID", DIM_TITLE_TABLE: "TitleCode"}


def _conformed(master: DataFrame, payroll: DataFrame, key: str, names: list[str]) -> DataFrame:
    """All keys of two tables with one row per key each; ``names`` come from the master if it has the key."""
    listed = F.col("m.listed").isNotNull()
    others = [c for c in payroll.columns if c != key and c not in names]
    return (master.withColumn("listed", F.lit(True)).alias("m").join(payroll.alias("p"), key, "full")
            .select(key, *[F.when(listed, F.col(f"m.{n}")).otherwise(F.col(f"p.{n}")).alias(n) for n in names],
                    *others, F.when(listed, "master").otherwise("payroll").alias("origin")))


def conformed_dimensions(pay: DataFrame, employees: DataFrame, agencies: DataFrame,
                         titles: DataFrame) -> dict[str, DataFrame]:
    """DimEmployee, DimAgency and DimTitle with unique, non-null keys and the ``origin`` of each row.

    An agency or title listed more than once takes its smallest name, an employee the
    names of the latest extract. A key that no master lists takes its first names in
    payroll. Start dates and boroughs always come from payroll.
    """
    def smallest(master: DataFrame, key: str, name: str) -> DataFrame:
        return master.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))

    return {
        DIM_EMPLOYEE_TABLE: _conformed(latest_employees(employees).drop("ExtractedAt"),
                                       star.dim_employee_from_payroll(pay), "EmployeeID", ["LastName", "FirstName"]),
        DIM_AGENCY_TABLE: _conformed(smallest(agencies, "AgencyID", "AgencyName"),
                                     star.dim_agency_from_payroll(pay), "AgencyID", ["AgencyName"]),
        DIM_TITLE_TABLE: _conformed(smallest(titles, "TitleCode", "TitleDescription"),
                                    star.dim_title_from_payroll(pay), "TitleCode", ["TitleDescription"]),
    }


def check_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise unless every non-null key of the fact matches exactly one row of its dimension.

    The fact is read once: its distinct keys of all dimensions are found together.
    """
    wanted = fact.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key")) for name, key in KEYS.items()
    ])).alias("k")).select("k.*").where(F.col("key").isNotNull()).distinct()
    held = None
    for name, key in KEYS.items():
        keys = dimensions[name].select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"))
        held = keys if held is None else held.unionByName(keys)
    held = held.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("rows"))
    wrong = (wanted.join(held, ["dimension", "key"], "left").fillna(0, "rows").where("rows != 1")
             .orderBy("dimension", "key").limit(5).collect())
    if wrong:
        raise ValueError("keys that don't match exactly one dimension row: " + ", ".join(
            f"{r.dimension} {r.key} ({r['rows']} rows)" for r in wrong))


def conform_star_dimensions(spark: SparkSession, pay: DataFrame, employees: DataFrame, agencies: DataFrame,
                            titles: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the three conformed dimensions under ``root``, check them against payroll, and return them."""
    folder = root.rstrip("/")
    tables = conformed_dimensions(pay, employees, agencies, titles)
    run_all({name: (lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{folder}/{n}"))
             for name, df in tables.items()})
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    check_keys(pay.select(clean_id("EmployeeID").alias("EmployeeID"), "AgencyID", "TitleCode"), written)
    return written


def dimension_members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """The rows of all three dimensions in one shape: dimension, member_key, origin, name, first_name."""
    names = {DIM_EMPLOYEE_TABLE: ("LastName", F.col("FirstName")), DIM_AGENCY_TABLE: ("AgencyName", F.lit(None)),
             DIM_TITLE_TABLE: ("TitleDescription", F.lit(None))}
    parts = [df.select(F.lit(table).alias("dimension"), F.col(KEYS[table]).cast("string").alias("member_key"), "origin",
                       F.col(names[table][0]).alias("name"), names[table][1].cast("string").alias("first_name"))
             for table, df in dimensions.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _plain_dimension_sql(table: str, master: str, key: str, name: str) -> str:
    return f"""
SELECT '{table}' AS dimension, CAST(k AS VARCHAR) AS member_key, CASE WHEN listed THEN 'master' ELSE 'payroll' END AS origin,
       CASE WHEN listed THEN mname ELSE pname END AS name, NULL AS first_name
FROM (SELECT {key} AS k, true AS listed, min({name}) AS mname FROM {master} WHERE {key} IS NOT NULL GROUP BY {key}) m
FULL JOIN (SELECT {key} AS k, arg_min({name}, (LandedAt, SourceFile, SourceLine)) FILTER (WHERE {name} IS NOT NULL) AS pname
           FROM pay_records WHERE {key} IS NOT NULL GROUP BY {key}) p USING (k)"""


_ID = CLEAN_ID_SQL.format(c="EmployeeID")
CONFORM_STAR_DIMENSIONS_SQL = f"""
WITH m AS (SELECT {_ID} AS k, LastName, FirstName, true AS listed FROM employees WHERE {_ID} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY ExtractedAt DESC, LastName NULLS LAST, FirstName NULLS LAST) = 1),
p AS (SELECT {_ID} AS k, LastName, FirstName FROM pay_records WHERE {_ID} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {_ID} ORDER BY LandedAt, SourceFile, SourceLine) = 1)
SELECT 'DimEmployee' AS dimension, k AS member_key, CASE WHEN listed THEN 'master' ELSE 'payroll' END AS origin,
       CASE WHEN listed THEN m.LastName ELSE p.LastName END AS name,
       CASE WHEN listed THEN m.FirstName ELSE p.FirstName END AS first_name
FROM m FULL JOIN p USING (k)
UNION ALL {_plain_dimension_sql(DIM_AGENCY_TABLE, 'agencies', 'AgencyID', 'AgencyName')}
UNION ALL {_plain_dimension_sql(DIM_TITLE_TABLE, 'job_titles', 'TitleCode', 'TitleDescription')}
"""
