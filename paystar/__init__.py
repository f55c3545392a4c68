"""paystar: a Spark-native payroll warehouse.

Builds a payroll star schema (fact, employee / agency / title dimensions and an
agency-by-title aggregate) from landed payroll rows and master lists, checks
data quality, loads staging and reporting layers, and runs the same ingestion
continuously with Structured Streaming.

Every job is a function from DataFrames (or paths) to DataFrames; the heavy
lifting is planned by Catalyst and executed by Spark.
"""

__all__ = ["schemas", "session"]
