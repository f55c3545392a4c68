"""Runnable tasks: each reads the landed tables from a folder and returns a DataFrame.

``base`` is the folder holding ``pay_records.parquet``, ``pay_file_lines.parquet``,
``employees.parquet``, ``agencies.parquet`` and ``job_titles.parquet``. Tasks
that write tables take an ``out`` folder; without one they write under a new
folder in the session's shared checkpoint folder (``spark.checkpoint.dir``).
Every task reads the whole of its input tables.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paystar.operators import (careers, changes, names_in_time, quality, records, reports,
                               star)
from paystar.plans import (aggregate_upkeep, dimensions, employee_history, etl,
                           fact_by_employee, headcount, upserts, withdrawals)
from paystar.plans.releases import ReportingLayer
from paystar.schemas import FACT_SCHEMA, FACT_TABLE
from paystar.session import scratch_path
from paystar.sinks import csv as csv_sink
from paystar.sinks.warehouse import (create_empty_table, ensure_database,
                                     load_table)
from paystar.sources import csv_lines
from paystar.sources import tables as t

DEFAULT_UPLOAD_PREFIX = "incoming/payroll/2025/payroll_upload"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else scratch_path(spark, name)


def _namespace(out: str | None = None) -> str:
    """Database name prefix: always the same for one output folder, new without one."""
    return "ps" + (hashlib.sha256(out.rstrip("/").encode()).hexdigest() if out else uuid.uuid4().hex)[:10]


# ----------------------------------------------------------------- star

def fact_payroll(spark, base):
    """The payroll fact: one row per payroll row, clean employee key, six measures."""
    return star.fact_payroll(t.pay_records(spark, base))


def payroll_aggregate(spark, base):
    """Five payroll measures summed per agency and job title over all years."""
    return star.payroll_aggregate(star.fact_payroll(t.pay_records(spark, base)))


def payroll_totals(spark, base):
    """The agency-by-title totals under their documented Total* names."""
    return star.payroll_totals(t.pay_records(spark, base))


def dim_agency(spark, base):
    """The agency master published unchanged as the agency dimension."""
    return star.dim_agency(t.agencies(spark, base))


def dim_title(spark, base):
    """The job title master published unchanged as the title dimension."""
    return star.dim_title(t.job_titles(spark, base))


def dim_employee(spark, base):
    """Employee master rows with earliest start date and first known borough."""
    return star.dim_employee(t.employees(spark, base), t.pay_records(spark, base))


def dim_employee_text_min(spark, base):
    """Employee dimension with the start date as the smallest raw text."""
    return star.dim_employee(t.employees(spark, base), t.pay_records(spark, base), text_min=True)


def employee_earliest_start_date(spark, base):
    """Earliest valid start date per employee in payroll."""
    return star.employee_earliest_start_date(t.pay_records(spark, base))


def employee_first_borough(spark, base):
    """First non-null work borough per employee in source order."""
    return star.employee_first_borough(t.pay_records(spark, base))


def distinct_employee_fields(spark, base):
    """Distinct (employee, start date, borough) triples as stored."""
    return star.distinct_employee_fields(t.pay_records(spark, base))


def dim_agency_from_payroll(spark, base):
    """Agency dimension derived from payroll rows."""
    return star.dim_agency_from_payroll(t.pay_records(spark, base))


def dim_title_from_payroll(spark, base):
    """Title dimension derived from payroll rows."""
    return star.dim_title_from_payroll(t.pay_records(spark, base))


def dim_employee_from_payroll(spark, base):
    """Employee dimension derived from payroll rows alone."""
    return star.dim_employee_from_payroll(t.pay_records(spark, base))


def preview_first_rows(spark, base):
    """The first five fact rows in source order."""
    return star.preview_first_rows(t.pay_records(spark, base))


# -------------------------------------------------------------- reports

def spend_by_agency(spark, base):
    """Spend and share of total spend per agency, with the master name."""
    return reports.spend_by_agency(t.pay_records(spark, base), t.agencies(spark, base))


def spend_by_title(spark, base):
    """Spend and share of total spend per title, with the master description."""
    return reports.spend_by_title(t.pay_records(spark, base), t.job_titles(spark, base))


def borough_spend_share(spark, base):
    """Spend and share of total spend per work borough."""
    return reports.borough_spend_share(t.pay_records(spark, base))


def spend_by_agency_year(spark, base):
    """Rows, employees, spend and overtime pay per agency and year."""
    return reports.spend_by_agency_year(t.pay_records(spark, base))


def spend_change_by_agency_year(spark, base):
    """Year-over-year spend change per agency."""
    return reports.spend_change_by_agency_year(t.pay_records(spark, base))


def pay_rollup_agency_title_year(spark, base):
    """Spend rolled up from agency-title-year to the grand total."""
    return reports.pay_rollup_agency_title_year(t.pay_records(spark, base))


def overtime_by_borough_year(spark, base):
    """Overtime hours, pay and employees per borough and year."""
    return reports.overtime_by_borough_year(t.pay_records(spark, base))


def top_overtime_earners(spark, base):
    """Ten highest overtime earners per agency and year, ties kept."""
    return reports.top_overtime_earners(t.pay_records(spark, base))


def negative_adjustments_by_agency(spark, base):
    """Negative overtime and other-pay adjustments per agency."""
    return reports.negative_adjustments_by_agency(t.pay_records(spark, base))


def multi_agency_employees(spark, base):
    """Employees paid by several agencies within one year."""
    return reports.multi_agency_employees(t.pay_records(spark, base))


def employee_pay_history(spark, base):
    """Per-employee, per-year pay totals across agencies."""
    return reports.employee_pay_history(t.pay_records(spark, base))


def agency_transfers(spark, base):
    """Employees moving between agencies from one year to the next."""
    return reports.agency_transfers(t.pay_records(spark, base))


def pay_basis_mix_by_title(spark, base):
    """Rows per pay basis per title, flagging mixed rate units."""
    return reports.pay_basis_mix_by_title(t.pay_records(spark, base))


def salary_percentiles_by_title(spark, base):
    """Exact median and 90th percentile annual salary per title."""
    return reports.salary_percentiles_by_title(t.pay_records(spark, base))


def approx_pay_quantiles_by_title(spark, base):
    """Approximate median and 90th percentile annual salary per title."""
    return reports.approx_pay_quantiles_by_title(t.pay_records(spark, base))


def approx_distinct_employees_by_agency(spark, base):
    """Approximate distinct employees per agency."""
    return reports.approx_distinct_employees_by_agency(t.pay_records(spark, base))


def leave_status_by_agency_year(spark, base):
    """Rows per leave status, pivoted per agency and year."""
    return reports.leave_status_by_agency_year(t.pay_records(spark, base))


def late_arriving_records(spark, base):
    """Rows per fiscal year landing more than a year after it closed."""
    return reports.late_arriving_records(t.pay_records(spark, base))


def year_from_period(spark, base):
    """Calendar year of each row's pay period end date."""
    return reports.year_from_period(t.pay_records(spark, base))


def fact_enriched(spark, base):
    """The fact with agency, title and employee names looked up."""
    return reports.fact_enriched(t.pay_records(spark, base), t.employees(spark, base),
                                 t.agencies(spark, base), t.job_titles(spark, base))


def sample_pay_records_for_audit(spark, base, fraction: float = 0.01, seed: int = 20240701):
    """A reproducible 1% sample of payroll rows for audit."""
    return reports.sample_pay_records_for_audit(t.pay_records(spark, base), fraction, seed)


def overtime_share_by_title_year(spark, base):
    """Overtime share of gross pay per title and year."""
    return reports.overtime_share_by_title_year(t.pay_records(spark, base))


def employee_tenure_by_agency_year(spark, base):
    """Employees, average tenure and new hires per agency and year."""
    return reports.employee_tenure_by_agency_year(t.pay_records(spark, base))


def overtime_anomaly_flags(spark, base):
    """Rows scored for unusual overtime against their peers."""
    return reports.overtime_anomaly_flags(t.pay_records(spark, base))


# -------------------------------------------------------------- quality

def pay_period_spend_by_agency(spark, base):
    """Agency spend by month of pay-period end, with the fiscal year's running total."""
    return changes.pay_period_spend_by_agency(t.pay_records(spark, base))


def restatement_impact_by_agency_year(spark, base):
    """How much corrections changed each agency's spend."""
    return changes.restatement_impact_by_agency_year(t.pay_records(spark, base))


def spend_change_drivers_by_agency_year(spark, base):
    """Yearly spend change by employees who joined, left or stayed."""
    return changes.spend_change_drivers_by_agency_year(t.pay_records(spark, base))


def payroll_validation_report(spark, base, from_year: int = 2015, to_year: int = 2024):
    """Payroll rows failing each data-quality rule."""
    return quality.payroll_validation_report(
        t.pay_records(spark, base), t.employees(spark, base), t.agencies(spark, base),
        t.job_titles(spark, base), from_year, to_year)


def quarantine_invalid_pay_rows(spark, base, out: str | None = None):
    """Write clean and quarantined rows; return the quarantined ones."""
    root = _out(spark, out, "quarantine")
    return etl.quarantine_invalid_rows(spark, t.pay_records(spark, base), f"{root}/checked_rows")[1]


def duplicate_pay_rows(spark, base):
    """Payroll rows landed more than once."""
    return quality.duplicate_pay_rows(t.pay_records(spark, base))


def fact_orphan_keys(spark, base):
    """Fact key values missing from their master."""
    return quality.fact_orphan_keys(t.pay_records(spark, base), t.employees(spark, base),
                                    t.agencies(spark, base), t.job_titles(spark, base))


def dimension_duplicate_keys(spark, base):
    """Dimension keys held by more than one row."""
    return quality.dimension_duplicate_keys(t.employees(spark, base), t.agencies(spark, base),
                                            t.job_titles(spark, base))


def master_coverage(spark, base):
    """Employees paid but not in the master, and the reverse."""
    return quality.master_coverage(t.pay_records(spark, base), t.employees(spark, base))


def unparseable_start_dates(spark, base):
    """Start-date texts that are not valid dates."""
    return quality.unparseable_start_dates(t.pay_records(spark, base))


def agency_name_mismatches(spark, base):
    """Payroll agency names differing from the master's."""
    return quality.agency_name_mismatches(t.pay_records(spark, base), t.agencies(spark, base))


def aggregate_fact_reconciliation(spark, base):
    """The aggregate reconciled with the fact per measure."""
    return quality.aggregate_fact_reconciliation(t.pay_records(spark, base))


# ------------------------------------------------------- record versions

def latest_pay_records(spark, base):
    """The latest version of each pay record."""
    return records.latest_pay_records(t.pay_records(spark, base))


def merge_pay_records_into_fact(spark, base, out: str | None = None,
                                max_files_per_merge: int | None = None):
    """Merge every landed file into the fact, then merge again (a no-op)."""
    root = _out(spark, out, "merge-fact")
    pay = t.pay_records(spark, base)
    upserts.merge_pay_files_into_fact(spark, pay, root, max_files_per_merge)
    return upserts.merge_pay_files_into_fact(spark, pay, root, max_files_per_merge)


def maintain_payroll_aggregate(spark, base, out: str | None = None):
    """Keep the agency-by-title aggregate through two arrivals: the earlier half of the
    landed files, then all of them."""
    root = _out(spark, out, "payroll-aggregate")
    pay = t.pay_records(spark, base)
    middle = pay.agg(F.percentile_approx("LandedAt", 0.5)).first()[0]
    aggregate_upkeep.maintain_payroll_aggregate(spark, pay.where(F.col("LandedAt") < middle), root)
    return aggregate_upkeep.maintain_payroll_aggregate(spark, pay, root)


def upsert_dim_employee(spark, base, out: str | None = None):
    """Merge the employee extracts into the dimension, then merge them again (a no-op)."""
    root = _out(spark, out, "dim-employee")
    extract = t.employees(spark, base)
    upserts.upsert_dim_employee(spark, extract, root)
    return upserts.upsert_dim_employee(spark, extract, root)


def dim_employee_history(spark, base, out: str | None = None):
    """Merge the employee extracts into the stored history, then merge them again (a no-op)."""
    root = _out(spark, out, "employee-history")
    extracts = t.employees(spark, base)
    employee_history.merge_employee_extracts(spark, extracts, root)
    return employee_history.merge_employee_extracts(spark, extracts, root)


def employee_names_at_pay_period(spark, base):
    """Every payroll row with the names its employee had when the pay period ended."""
    return names_in_time.employee_names_at_pay_period(t.pay_records(spark, base), t.employees(spark, base))


def conform_star_dimensions(spark, base, out: str | None = None):
    """Write the three dimensions with one row for every key in use; return their members."""
    written = dimensions.conform_star_dimensions(
        spark, t.pay_records(spark, base), t.employees(spark, base), t.agencies(spark, base),
        t.job_titles(spark, base), _out(spark, out, "conformed-dimensions"))
    return dimensions.dimension_members(written)


def incremental_ingest_new_files(spark, base, out: str | None = None):
    """Ingest all landed files, then run again with nothing new (a no-op)."""
    root = _out(spark, out, "incremental-raw")
    pay = t.pay_records(spark, base)
    upserts.ingest_new_files(spark, pay, root)
    return upserts.ingest_new_files(spark, pay, root)


# ------------------------------------------------------------- CSV text

def parse_payroll_files(spark, base, out: str | None = None):
    """Typed payroll rows parsed from the landed CSV lines; malformed lines go to a
    quarantine table in ``out``."""
    quarantine_malformed_lines(spark, base, out)
    return csv_lines.parse_payroll_lines(t.pay_file_lines(spark, base))


def quarantine_malformed_lines(spark, base, out: str | None = None):
    """Write the malformed lines to a quarantine table and return it."""
    path = f"{_out(spark, out, 'malformed-lines')}/quarantine"
    csv_lines.malformed_lines(t.pay_file_lines(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_file_validation_report(spark, base):
    """Header, line and strict-read checks per landed CSV file."""
    return csv_lines.csv_file_validation_report(t.pay_file_lines(spark, base))


def scan_payroll_files_by_prefix(spark, base, prefix: str = DEFAULT_UPLOAD_PREFIX):
    """Parsed rows of the CSV files under a path prefix."""
    return csv_lines.scan_payroll_files_by_prefix(t.pay_file_lines(spark, base), prefix)


# ----------------------------------------------------------------- jobs

def ingest_raw_zone(spark, base, out: str | None = None):
    """Copy the landed tables unchanged into a raw zone (Parquet and CSV)."""
    root = _out(spark, out, "raw-zone")
    return etl.ingest_raw_zone(spark, etl.PayrollInputs.read(spark, base), root)


def build_star_schema(spark, base, out: str | None = None):
    """Write the five star tables; report rows written per table."""
    root = _out(spark, out, "star")
    return etl.build_star_schema(spark, etl.PayrollInputs.read(spark, base), root)


def export_star_csv(spark, base, out: str | None = None):
    """Build the star and write each table as CSV; report rows written."""
    root = _out(spark, out, "export-star")
    etl.build_star_schema(spark, etl.PayrollInputs.read(spark, base), f"{root}/star")
    star_tables = etl.read_star(spark, f"{root}/star")
    return etl.export_star_csv(spark, star_tables, f"{root}/transformed")


def export_aggregate_sorted(spark, base, out: str | None = None):
    """Export the aggregate as one sorted CSV file; return its rows in file order."""
    root = _out(spark, out, "export-aggregate")
    return etl.export_aggregate_sorted(spark, t.pay_records(spark, base),
                                            f"{root}/PayrollAggregate")


def partition_fact_by_year(spark, base, out: str | None = None):
    """Write the fact partitioned by fiscal year; rows per year."""
    root = _out(spark, out, "fact-by-year")
    return etl.partition_fact_by_year(spark, t.pay_records(spark, base),
                                           f"{root}/FactPayroll_Table")


def _built_star(spark, base, root):
    etl.build_star_schema(spark, etl.PayrollInputs.read(spark, base), f"{root}/star")
    return etl.read_star(spark, f"{root}/star")


def load_star_staging(spark, base, out: str | None = None, continue_on_error: bool = False):
    """Load the star into the three staging targets; report every load."""
    root = _out(spark, out, "staging")
    star_tables = _built_star(spark, base, root)
    targets = etl.staging_targets(_namespace(out))
    return etl.load_star_staging(spark, star_tables, targets, f"{root}/warehouse",
                                      continue_on_error=continue_on_error)


def promote_to_edw(spark, base, out: str | None = None, target: str = "replace"):
    """Promote a staging target to the reporting layer; return the new aggregate."""
    root = _out(spark, out, "promote")
    star_tables = _built_star(spark, base, root)
    ns = _namespace()
    chosen = next(x for x in etl.staging_targets(ns) if x.name == target)
    report = etl.load_star_staging(spark, star_tables, [chosen], f"{root}/warehouse",
                                        continue_on_error=True)
    return etl.promote_to_edw(spark, chosen, f"{ns}_edw", f"{root}/warehouse/{ns}_edw",
                                   report)


def store_fact_by_employee(spark, base, out: str | None = None):
    """Store the fact and the employees by employee ID; return each employee's pay from them."""
    root, ns = _out(spark, out, "fact-by-employee"), _namespace(out)
    ensure_database(spark, ns, f"{root}/warehouse/{ns}")
    names = records.latest_employees(t.employees(spark, base)).drop("ExtractedAt")
    stored = fact_by_employee.store_fact_by_employee(spark, star.fact_payroll(t.pay_records(spark, base)), names, ns)
    return fact_by_employee.pay_by_employee(*stored)


def headcount_over_any_years(spark, base, out: str | None = None):
    """Store who was paid by agency and year as sketches, and estimate people over every span of years."""
    root = _out(spark, out, "headcounts")
    return headcount.headcount_over_any_years(headcount.update_headcounts(spark, t.pay_records(spark, base), root))


def withdraw_payroll_file(spark, base, out: str | None = None, file: str | None = None):
    """Merge all landed files, then withdraw one (by default the last to land); list the records that changed."""
    root = _out(spark, out, "withdrawal")
    pay = t.pay_records(spark, base)
    aggregate_upkeep.maintain_payroll_aggregate(spark, pay, root)
    if file is None:
        last = pay.agg(F.max(F.struct("LandedAt", "SourceFile")).alias("last")).first()["last"]
        file = last["SourceFile"] if last else ""
    return withdrawals.withdraw_payroll_file(spark, pay, file, root)


def spend_ledger_by_landing_year(spark, base):
    """Each agency's spend booked to the year in which it became known."""
    return careers.spend_ledger_by_landing_year(t.pay_records(spark, base))


def employee_career_spells(spark, base):
    """How long each employee held a title at an agency, and whether they then moved or left."""
    return careers.employee_career_spells(t.pay_records(spark, base))


def publish_reporting_releases(spark, base, out: str | None = None, cutoff: str = "2025-01-01T00:00:00Z"):
    """Publish the star of the rows landed before ``cutoff``, then that of all rows; list both releases."""
    layer = ReportingLayer(spark, _out(spark, out, "releases"))
    inputs = etl.PayrollInputs.read(spark, base)
    early = inputs.pay_records.where(F.col("LandedAt") < F.lit(cutoff).cast("timestamp"))
    layer.publish(replace(inputs, pay_records=early), 1)
    layer.publish(inputs, 2)
    return layer.contents()


def run_payroll_etl(spark, base, out: str | None = None, namespace: str | None = None):
    """Run the whole ETL into ``out``; rerunning with the same ``out`` rewrites the same
    tables (``namespace`` prefixes their databases, by default a name made from ``out``)."""
    root = _out(spark, out, "etl")
    inputs = etl.PayrollInputs.read(spark, base)
    return etl.run_payroll_etl(spark, inputs, root, namespace or _namespace(out))


# -------------------------------------------------------- staging loads

def _stage_fact(spark, base, out, name):
    root = _out(spark, out, name)
    ns = _namespace()
    ensure_database(spark, ns, f"{root}/warehouse/{ns}")
    return root, f"`{ns}`.`{FACT_TABLE}`"


def stage_load_overwrite(spark, base, out: str | None = None):
    """Truncate-and-load the fact twice; the table holds one copy."""
    _, table = _stage_fact(spark, base, out, "stage-overwrite")
    fact = star.fact_payroll(t.pay_records(spark, base))
    load_table(fact, table, "replace")
    load_table(fact, table, "replace")
    return spark.table(table)


def stage_load_append(spark, base, out: str | None = None):
    """Append the fact twice by column name (the first load creates the table)."""
    _, table = _stage_fact(spark, base, out, "stage-append")
    fact = star.fact_payroll(t.pay_records(spark, base))
    load_table(fact, table, "append")
    load_table(fact.select(*reversed(fact.columns)), table, "append")
    return spark.table(table)


def stage_load_by_position(spark, base, out: str | None = None):
    """Export the fact as CSV, then bulk-append that file twice by position
    into an existing empty table."""
    root, table = _stage_fact(spark, base, out, "stage-position")
    csv_sink.write_csv(star.fact_payroll(t.pay_records(spark, base)), f"{root}/{FACT_TABLE}")
    create_empty_table(spark, table, FACT_SCHEMA)
    exported = csv_sink.read_csv(spark, f"{root}/{FACT_TABLE}", FACT_SCHEMA)
    load_table(exported, table, "position")
    load_table(exported, table, "position")
    return spark.table(table)



# --------------------------------------------------------------- SQL checks
# A staged table after two loads: one copy of the fact when replacing, two
# when appending (by name or by position).
STAGE_LOAD_OVERWRITE_SQL = star.FACT_PAYROLL_SQL
STAGE_LOAD_APPEND_SQL = f"{star.FACT_PAYROLL_SQL}\nUNION ALL\n{star.FACT_PAYROLL_SQL}"
STAGE_LOAD_BY_POSITION_SQL = STAGE_LOAD_APPEND_SQL
