"""Structured Streaming over landed payroll files.

Landed files arrive as Parquet files of payroll rows in a landing folder. Each
job reads them with the file source (new files are picked up in arrival
order, ``max_files_per_trigger`` at a time) and keeps its progress in a
checkpoint folder, so it can be stopped at any moment and restarted without
losing or repeating input:

* the Parquet file sink commits each micro-batch through its own metadata
  log, so appended rows are written exactly once;
* the aggregating jobs use ``complete`` output and publish each batch's
  result as a new committed version of a result table, which a replayed
  batch simply writes again.

By default a job processes everything available and stops
(``trigger(availableNow=True)``); pass ``continuous=True`` to get a running
:class:`~pyspark.sql.streaming.StreamingQuery` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystar.functions.columns import spend, sum_or_zero
from paystar.plans.versioned import VersionedTable
from paystar.schemas import PAY_RECORDS_SCHEMA


def landed_stream(spark: SparkSession, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of payroll rows from files landing in ``landing_dir``."""
    reader = spark.readStream.schema(PAY_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _finish(writer, continuous: bool, interval: str) -> StreamingQuery | None:
    if continuous:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


# ------------------------------------------------------------------ ingest

def ingest_landed_files(spark: SparkSession, landing_dir: str, raw_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        continuous: bool = False, interval: str = "1 minute"):
    """Append every landed row, unchanged, to the raw payroll table at ``raw_path``."""
    writer = (landed_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .format("parquet").option("path", raw_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _finish(writer, continuous, interval)


def dedup_landed_rows(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      continuous: bool = False, interval: str = "1 minute"):
    """Append only the first occurrence of each landed row to ``out_path``.

    A row's identity is its landing position (SourceFile, SourceLine): rows
    sharing it are copies, so the state keeps just those two columns per
    row seen, in the checkpointed (RocksDB) state store, across restarts.
    """
    deduped = (landed_stream(spark, landing_dir, max_files_per_trigger)
               .dropDuplicates(["SourceFile", "SourceLine"]))
    writer = (deduped.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _finish(writer, continuous, interval)


# ------------------------------------------------------------ aggregations

def _publish_versions(result_root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, result_root).commit(batch)
    return publish


def running_spend_by_agency_year(spark: SparkSession, landing_dir: str, result_root: str,
                                 checkpoint: str, max_files_per_trigger: int | None = None,
                                 continuous: bool = False, interval: str = "1 minute"):
    """Keep rows, spend and overtime pay per (agency, fiscal year) up to date.

    The result table at ``result_root`` (read it with
    :func:`read_result`) always equals the batch computation over every
    row landed so far.
    """
    totals = (landed_stream(spark, landing_dir, max_files_per_trigger)
              .where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
              .groupBy("AgencyID", "FiscalYear")
              .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero(spend()).alias("spend"),
                   sum_or_zero("TotalOTPaid").alias("ot_paid")))
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_versions(result_root)))
    return _finish(writer, continuous, interval)


def landing_volume_by_day(spark: SparkSession, landing_dir: str, result_root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          continuous: bool = False, interval: str = "1 minute"):
    """Rows and distinct files landed per UTC day, kept up to date.

    The stream keeps one count per (day, file), which makes the distinct
    file count exact; each batch folds those into one row per day. No
    watermark is set, so no row is ever dropped as late.
    """
    per_file = (landed_stream(spark, landing_dir, max_files_per_trigger)
                .groupBy(F.window("LandedAt", "1 day").alias("w"), "SourceFile")
                .agg(F.count(F.lit(1)).alias("rows")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_day = (batch.groupBy("w")
                   .agg(F.sum("rows").cast("long").alias("rows"),
                        F.count(F.lit(1)).alias("files"))
                   .select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "rows", "files"))
        VersionedTable(batch.sparkSession, result_root).commit(per_day)

    writer = (per_file.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _finish(writer, continuous, interval)


def read_result(spark: SparkSession, result_root: str) -> DataFrame | None:
    """The latest committed result of an aggregating stream."""
    return VersionedTable(spark, result_root).read()
