"""Read any landed table from CSV files, with columns matched by header name.

Files whose headers agree are read together by Spark's CSV reader; files with
reordered, missing or additional columns form scans of their own, which are then
united by name. Quoted fields may hold line breaks. Payroll files in which single
lines may be broken are better read by :mod:`paystar.sources.csv_files`, which sets
such lines aside.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegralType, NumericType, StringType,
                               StructField, StructType)

from paystar.sinks.csv import CSV_READ_OPTIONS
from paystar.sources.csv_files import number_in_file_order, scan_text, union_by_name


def _files_by_header(spark: SparkSession, paths: str | list[str],
                     recursive: bool) -> list[tuple[list[str], list[str]]]:
    """(column names, files) for each header that occurs. Only paths and headers reach the driver."""
    headers = (scan_text(spark.read.option("recursiveFileLookup", recursive), paths).filter("_block = 0")
               .groupBy("_file").agg(F.min_by("Line", "_id").alias("header")))
    groups = headers.groupBy("header").agg(F.collect_list("_file").alias("files")).collect()

    def literal(uri: str) -> str:  # a path in which no character acts as a wildcard
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))
    return [(next(csv.reader([row.header.lstrip("\ufeff")])), sorted(map(literal, row.files)))
            for row in groups]


def _typed(name: str, kind: DataType) -> Column:
    value = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(kind, NumericType):
        value = F.nullif(F.nullif(F.trim(value), F.lit("NA")), F.lit(""))
    if isinstance(kind, IntegralType):
        value = F.regexp_replace(value, r"\.0*$", "")
    return value.cast(kind)


def _read_alike(spark: SparkSession, names: list[str], files: list[str], schema: StructType) -> DataFrame:
    text = StructType([StructField(name, StringType()) for name in names])
    rows = (spark.read.options(**CSV_READ_OPTIONS).schema(text).csv(files)
            .select("*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.col("_metadata.file_modification_time").alias("_modified"),
                    F.monotonically_increasing_id().alias("_id")))
    if "SourceLine" in schema.fieldNames() and "SourceLine" not in names:
        rows = number_in_file_order(rows).withColumn("row_in_file", F.col("row_in_file") + 1)
    origin = {"SourceFile": "_file", "SourceLine": "row_in_file", "LandedAt": "_modified"}
    return rows.select(*[
        (_typed(field.name, field.dataType) if field.name in names
         else F.col(origin[field.name]).cast(field.dataType) if field.name in origin
         else F.lit(None).cast(field.dataType)).alias(field.name) for field in schema])


def read_csv_table(spark: SparkSession, paths: str | list[str], schema: StructType,
                   recursive: bool = False) -> DataFrame:
    """The columns of ``schema`` from CSV files, folders or globs.

    Empty fields are null, and so is ``NA`` in numeric columns; ``2021.0`` is a whole
    number. A column that a file lacks is null, except that SourceFile, SourceLine
    (records, counting the header as 1) and LandedAt (the file's modification time)
    then come from the file itself. Columns that ``schema`` does not name are ignored.
    With ``recursive`` the files of all folders below ``paths`` are read.
    """
    parts = [_read_alike(spark, names, files, schema) for names, files in _files_by_header(spark, paths, recursive)]
    return union_by_name(parts) if parts else spark.createDataFrame([], schema)


def read_csv_prefix(spark: SparkSession, storage: str, prefix: str, schema: StructType) -> DataFrame:
    """:func:`read_csv_table` for all files whose path below ``storage`` starts with ``prefix``.

    As in an object store, ``raw_`` takes ``raw_a.csv`` and ``raw_x/b.csv`` but not
    ``old/raw_a.csv``. Without such files the table is empty and has its types.
    """
    try:
        return read_csv_table(spark, f"{storage.rstrip('/')}/{prefix}*", schema, recursive=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
