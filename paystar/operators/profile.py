"""How full and how varied each column of a table is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """column_name, rows, nulls and the exact number of distinct_values of every column.

    One scan finds all columns: each row gives one (column, value) pair per column, and equal
    pairs are counted before they are shuffled, so neither a column nor a common value
    meets in one task. Values compare as text, which tells apart all values of the plain
    types that CSV files can hold. An empty table has 0 in all its columns.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                       for c in df.columns])
    counted = (df.select(F.explode(values).alias("v")).select("v.*")
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"))
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return every.join(found, "column_name", "left").fillna(0)
