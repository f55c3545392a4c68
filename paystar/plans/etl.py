"""The payroll ETL as Spark jobs: ingest, star build, export, load, promote.

Every job takes its inputs as DataFrames or paths and writes to locations the
caller names, so the same code runs on a laptop folder or on shared cluster
storage. Each write is an overwrite (or a commit of a new version), so rerunning
a job gives the same tables, and a job that dies part-way is simply rerun.
Intermediate results are written once as Parquet and read back, which both
cuts lineage and lets later steps scan only the columns they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paystar.operators import quality, star
from paystar.plans.concurrent import run_all
from paystar.schemas import (AGENCIES_SCHEMA, AGGREGATE_TABLE, DIM_AGENCY_TABLE,
                             DIM_EMPLOYEE_TABLE, DIM_TITLE_TABLE, EMPLOYEES_SCHEMA,
                             FACT_COLUMNS, FACT_TABLE, PAY_RECORDS_SCHEMA,
                             RAW_TABLES, STAR_TABLES, TITLES_SCHEMA)
from paystar.sinks.csv import (read_csv_in_file_order, write_csv,
                               write_single_sorted_csv)
from paystar.sinks.warehouse import (StagingTarget, create_empty_table,
                                     ensure_database, load_table, truncate)
from paystar.sources import tables
from paystar.sources.csv_tables import read_csv_table


@dataclass
class PayrollInputs:
    """The four landed inputs of the warehouse."""
    pay_records: DataFrame
    employees: DataFrame
    agencies: DataFrame
    job_titles: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "PayrollInputs":
        return cls(*(tables.read_table(spark, base, n) for n in RAW_TABLES))

    @classmethod
    def read_csv(cls, spark: SparkSession, root: str) -> "PayrollInputs":
        """The inputs from CSV files in the folders ``<root>/<table>``."""
        schemas = [PAY_RECORDS_SCHEMA, EMPLOYEES_SCHEMA, AGENCIES_SCHEMA, TITLES_SCHEMA]
        return cls(*(read_csv_table(spark, f"{root.rstrip('/')}/{name}", schema)
                     for name, schema in zip(RAW_TABLES, schemas)))

    def items(self) -> list[tuple[str, DataFrame]]:
        return [("pay_records", self.pay_records), ("employees", self.employees),
                ("agencies", self.agencies), ("job_titles", self.job_titles)]


def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def _report(spark: SparkSession, rows: list[tuple], fields: list[tuple[str, object]]) -> DataFrame:
    schema = StructType([StructField(n, t) for n, t in fields])
    return spark.createDataFrame(rows, schema)


# ----------------------------------------------------------------- ingest

def ingest_raw_zone(spark: SparkSession, inputs: PayrollInputs, raw_root: str,
                    export_csv: bool = True) -> DataFrame:
    """Copy the four inputs unchanged into the raw zone; return the raw payroll rows.

    Each table is written as Parquet under ``<raw_root>/parquet/<name>`` and
    (unless ``export_csv`` is False) as compressed CSV with a header under
    ``<raw_root>/csv/<name>``. Payroll rows keep SourceFile and SourceLine,
    so file order survives the write. A rerun replaces the zone.
    """
    root = raw_root.rstrip("/")
    run_all({name: (lambda n=name, df=df: df.write.mode("overwrite").parquet(
        f"{root}/parquet/{n}")) for name, df in inputs.items()})
    if export_csv:
        export_raw_csv(spark, root)
    return spark.read.parquet(f"{root}/parquet/pay_records")


def export_raw_csv(spark: SparkSession, raw_root: str) -> None:
    """Write a CSV copy (with a header, gzip-compressed) of each raw Parquet table."""
    root = raw_root.rstrip("/")
    run_all({name: (lambda n=name: write_csv(spark.read.parquet(f"{root}/parquet/{n}"),
                                             f"{root}/csv/{n}", compression="gzip"))
             for name in RAW_TABLES})


def read_raw_zone(spark: SparkSession, raw_root: str) -> PayrollInputs:
    return PayrollInputs(*(spark.read.parquet(f"{raw_root.rstrip('/')}/parquet/{n}")
                           for n in RAW_TABLES))


# ------------------------------------------------------------------- star

def build_star_schema(spark: SparkSession, inputs: PayrollInputs, star_root: str) -> DataFrame:
    """Write the five star tables under ``star_root``; return (table_name, row_count).

    The fact is written first and the aggregate is computed from the written
    fact, so the wide payroll rows are scanned once for the fact and once for
    the employee attributes.
    """
    root = star_root.rstrip("/")
    tables_to_write = {
        FACT_TABLE: star.fact_payroll(inputs.pay_records),
        DIM_EMPLOYEE_TABLE: star.dim_employee(inputs.employees, inputs.pay_records),
        DIM_AGENCY_TABLE: star.dim_agency(inputs.agencies),
        DIM_TITLE_TABLE: star.dim_title(inputs.job_titles),
    }
    counts = run_all({name: (lambda n=name, df=df: _write_counted(df, f"{root}/{n}"))
                      for name, df in tables_to_write.items()})
    fact = spark.read.parquet(f"{root}/{FACT_TABLE}")
    counts[AGGREGATE_TABLE] = _write_counted(star.payroll_aggregate(fact),
                                             f"{root}/{AGGREGATE_TABLE}")
    return _report(spark, [(t, counts[t]) for t in STAR_TABLES],
                   [("table_name", StringType()), ("row_count", LongType())])


def read_star(spark: SparkSession, star_root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{star_root.rstrip('/')}/{t}") for t in STAR_TABLES}


def export_star_csv(spark: SparkSession, star_tables: dict[str, DataFrame],
                    csv_root: str) -> DataFrame:
    """Write each star table as CSV with a header under ``csv_root``; return counts."""
    def export(name: str):
        def step() -> int:
            obs = Observation()
            write_csv(star_tables[name].observe(obs, F.count(F.lit(1)).alias("rows")),
                      f"{csv_root.rstrip('/')}/{name}")
            return int(obs.get["rows"])
        return step
    counts = run_all({name: export(name) for name in STAR_TABLES})
    return _report(spark, [(n, counts[n]) for n in STAR_TABLES],
                   [("table_name", StringType()), ("rows_written", LongType())])


def export_aggregate_sorted(spark: SparkSession, pay: DataFrame, path: str) -> DataFrame:
    """Write PayrollAggregate as one CSV file in (AgencyID, TitleCode) order.

    Returns the rows read back from the file with ``row_number`` 1..n in
    file order.
    """
    agg = star.payroll_aggregate(pay)
    write_single_sorted_csv(agg, path, ["AgencyID", "TitleCode"])
    return read_csv_in_file_order(spark, path, agg.schema)


def partition_fact_by_year(spark: SparkSession, pay: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by FiscalYear (null years in their own
    partition); return the rows per year read back from the table.

    Reading one year, ``spark.read.parquet(path).where(FiscalYear == y)``,
    touches only that year's folder.
    """
    fact = star.fact_payroll(pay)
    fact.write.mode("overwrite").partitionBy("FiscalYear").parquet(path)
    return (spark.read.parquet(path).groupBy("FiscalYear")
            .agg(F.count(F.lit(1)).alias("rows")))


def read_fact_year(spark: SparkSession, path: str, fiscal_year: int | None) -> DataFrame:
    """The fact rows of one fiscal year (None for the null year) from a table
    written by :func:`partition_fact_by_year`; only that year's folder is read."""
    fact = spark.read.parquet(path)
    year = F.col("FiscalYear")
    rows = fact.where(year.isNull() if fiscal_year is None else year == F.lit(fiscal_year))
    return rows.select(*FACT_COLUMNS)


def quarantine_invalid_rows(spark: SparkSession, pay: DataFrame, root: str,
                            from_year: int = quality.DEFAULT_FROM_YEAR,
                            to_year: int = quality.DEFAULT_TO_YEAR) -> tuple[DataFrame, DataFrame]:
    """Check every row and write all of them, apart by whether they failed; return
    (valid rows, failing rows with their ``reasons``).

    They lie in ``<root>/rejected=0`` and ``<root>/rejected=1``. Each is written on its own,
    since one write of both would first sort every task's rows by whether they failed.
    """
    root = root.rstrip("/")
    tagged = quality.with_rejection_reasons(pay, from_year, to_year)
    failed = F.size("reasons") > 0
    parts = {f"{root}/rejected=0": tagged.where(~failed).drop("reasons"), f"{root}/rejected=1": tagged.where(failed)}
    run_all({path: (lambda p=path, df=df: df.write.mode("overwrite").parquet(p)) for path, df in parts.items()})
    valid, rejected = (spark.read.schema(df.schema).parquet(path) for path, df in parts.items())
    return valid, rejected


# ----------------------------------------------------------------- staging

def staging_targets(namespace: str) -> list[StagingTarget]:
    """The three staging targets, one per loader kind, in databases named
    ``<namespace>_stg_<mode>``."""
    return [StagingTarget(mode, mode, f"{namespace}_stg_{mode}")
            for mode in ("replace", "append", "position")]


def load_star_staging(spark: SparkSession, star_tables: dict[str, DataFrame],
                      targets: list[StagingTarget], warehouse_root: str,
                      continue_on_error: bool = False,
                      truncate_first: bool = False) -> DataFrame:
    """Load every star table into every target; return one report row per load.

    Report columns: target, table_name, rows_loaded, status ('OK' or
    'FAILED'). A failure raises unless ``continue_on_error``, in which case it
    is reported with 0 rows and the other loads go on. Tables of a
    'position' target are created empty first when missing, as a bulk copy
    needs an existing table. ``truncate_first`` empties append-style targets
    so that a rerun loads into empty tables.
    """
    for target in targets:
        ensure_database(spark, target.database,
                        f"{warehouse_root.rstrip('/')}/{target.database}")

    def load_one(target: StagingTarget, name: str):
        def step() -> tuple:
            full = target.table(name)
            try:
                df = star_tables[name]
                if target.mode == "position":
                    create_empty_table(spark, full, df.schema)
                if truncate_first and target.mode != "replace":
                    truncate(spark, full)
                return (target.name, name, load_table(df, full, target.mode), "OK")
            except Exception:
                if not continue_on_error:
                    raise
                return (target.name, name, 0, "FAILED")
        return step
    loaded = run_all({(t.name, n): load_one(t, n) for t in targets for n in STAR_TABLES},
                     max_workers=6)
    rows = [loaded[(t.name, n)] for t in targets for n in STAR_TABLES]
    return _report(spark, rows, [("target", StringType()), ("table_name", StringType()),
                                 ("rows_loaded", LongType()), ("status", StringType())])


# --------------------------------------------------------------- promotion

def promote_to_edw(spark: SparkSession, target: StagingTarget, edw_database: str,
                   edw_location: str, load_report: DataFrame | None = None) -> DataFrame:
    """Replace the reporting dimensions and fact with the staged tables, then
    recompute PayrollAggregate from the promoted fact; return that aggregate.

    A target with a FAILED load in ``load_report`` is not promoted; the error names the
    tables that failed. Nothing is deduplicated: the fact has no key.
    """
    if load_report is not None:
        failed = load_report.where((F.col("target") == target.name) & (F.col("status") != "OK")).collect()
        if failed:
            raise RuntimeError(f"{target.name} is not promoted, since loads failed: "
                               + ", ".join(sorted(row.table_name for row in failed)))
    ensure_database(spark, edw_database, edw_location)
    edw = StagingTarget("edw", "replace", edw_database)
    run_all({name: (lambda n=name: spark.table(target.table(n)).write.mode("overwrite")
                     .saveAsTable(edw.table(n)))
             for name in [DIM_EMPLOYEE_TABLE, DIM_AGENCY_TABLE, DIM_TITLE_TABLE, FACT_TABLE]})
    aggregate = star.payroll_aggregate(spark.table(edw.table(FACT_TABLE)))
    aggregate.write.mode("overwrite").saveAsTable(edw.table(AGGREGATE_TABLE))
    return spark.table(edw.table(AGGREGATE_TABLE))


# ------------------------------------------------------------- end to end

def run_payroll_etl(spark: SparkSession, inputs: PayrollInputs, root: str, namespace: str,
                    promote_from: str = "replace") -> DataFrame:
    """Ingest, build the star, load three staging targets and promote, in order.

    Everything is overwritten (append-style staging tables are emptied before
    loading), so a second run leaves identical tables. Any failure stops the
    run with an error before promotion. Returns (layer, table_name,
    row_count) for every table written, counted after the run.
    """
    root = root.rstrip("/")
    ingest_raw_zone(spark, inputs, f"{root}/raw", export_csv=False)
    raw = read_raw_zone(spark, f"{root}/raw")
    # the CSV copies of the raw zone feed nothing downstream: write them
    # while the star is built
    run_all({"raw_csv": lambda: export_raw_csv(spark, f"{root}/raw"),
             "star": lambda: build_star_schema(spark, raw, f"{root}/star")}, max_workers=2)
    star_tables = read_star(spark, f"{root}/star")
    targets = staging_targets(namespace)
    load_star_staging(spark, star_tables, targets, f"{root}/warehouse", truncate_first=True)
    source = next(t for t in targets if t.name == promote_from)
    edw_db = f"{namespace}_edw"
    promote_to_edw(spark, source, edw_db, f"{root}/warehouse/{edw_db}")

    counted = []
    for name in RAW_TABLES:
        counted.append(("raw", name, spark.read.parquet(f"{root}/raw/parquet/{name}")))
    for name in STAR_TABLES:
        counted.append(("star", name, spark.read.parquet(f"{root}/star/{name}")))
    for t in targets:
        for name in STAR_TABLES:
            counted.append(("staging", f"{t.name}.{name}", spark.table(t.table(name))))
    for name in STAR_TABLES:
        counted.append(("reporting", name, spark.table(f"`{edw_db}`.`{name}`")))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name, df in counted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- SQL checks
# What the jobs above report, computed directly from the landed tables.
_STAR_COUNTS_SQL = """
SELECT 'FactPayroll_Table' AS table_name, COUNT(*) AS n FROM pay_records
UNION ALL SELECT 'DimEmployee', COUNT(*) FROM employees
UNION ALL SELECT 'DimAgency', COUNT(*) FROM agencies
UNION ALL SELECT 'DimTitle', COUNT(*) FROM job_titles
UNION ALL SELECT 'PayrollAggregate', COUNT(*) FROM (
  SELECT DISTINCT AgencyID, TitleCode FROM pay_records
  WHERE AgencyID IS NOT NULL AND TitleCode IS NOT NULL)
"""
BUILD_STAR_SCHEMA_SQL = f"SELECT table_name, n AS row_count FROM ({_STAR_COUNTS_SQL})"
EXPORT_STAR_CSV_SQL = f"SELECT table_name, n AS rows_written FROM ({_STAR_COUNTS_SQL})"
LOAD_STAR_STAGING_SQL = f"""
SELECT t.target, s.table_name, s.n AS rows_loaded, 'OK' AS status
FROM ({_STAR_COUNTS_SQL}) s, (VALUES ('replace'), ('append'), ('position')) t(target)
"""
RUN_PAYROLL_ETL_SQL = f"""
SELECT 'raw' AS layer, 'pay_records' AS table_name, COUNT(*) AS row_count FROM pay_records
UNION ALL SELECT 'raw', 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'raw', 'agencies', COUNT(*) FROM agencies
UNION ALL SELECT 'raw', 'job_titles', COUNT(*) FROM job_titles
UNION ALL SELECT 'star', table_name, n FROM ({_STAR_COUNTS_SQL})
UNION ALL SELECT 'staging', t.target || '.' || s.table_name, s.n
  FROM ({_STAR_COUNTS_SQL}) s, (VALUES ('replace'), ('append'), ('position')) t(target)
UNION ALL SELECT 'reporting', table_name, n FROM ({_STAR_COUNTS_SQL})
"""
PARTITION_FACT_BY_YEAR_SQL = "SELECT FiscalYear, COUNT(*) AS rows FROM pay_records GROUP BY FiscalYear"
EXPORT_AGGREGATE_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY AgencyID, TitleCode) AS row_number, *
FROM ({star.PAYROLL_AGGREGATE_SQL})
"""
