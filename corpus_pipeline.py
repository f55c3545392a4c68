"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.llm import stages
from paystar.llm.storage import stored

STAGES = [
    ("keep good documents", stages.keep_good_documents),
    ("delete repeated lines", stages.delete_repeated_lines),
    ("keep one of each near-duplicate group", stages.keep_one_of_each_group),
    ("mix domains to target weights", stages.mix_to_targets),
    ("pack into sequences", stages.pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
