"""The steps that turn raw documents into training sequences.

Each takes (spark, docs, folder of tables). All but the last return the columns of
``docs`` with the step's decisions carried out; texts, and their ``n_chars`` where
there is such a column, change only when lines are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import mixing, packing, quality, queries, repeated_lines, shingle_join

NEAR_COPY_WORDS = 5  # in a shingle
NEAR_COPY_PERCENT = 80  # of the shingles of two documents that both hold


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns called ``names`` renamed, so that a step can use these names,
    and the columns that bring back the original table."""
    own = {name: f"_own_{name}" for name in docs.columns if name in names}
    return docs.withColumnsRenamed(own), [F.col(f"`{own.get(name, name)}`").alias(name) for name in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, rejects."""
    model = quality.train(docs, queries.quality_labels(spark, folder))
    docs, columns = _set_aside(docs, "score")
    return quality.score(docs, model).filter(F.col("score") >= quality.ACCEPTED_FROM).select(*columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs; documents left without any text go too."""
    docs, columns = _set_aside(docs, "n_lines", "n_deleted")
    cleaned = repeated_lines.delete_repeated(spark, docs)
    cleaned = cleaned.filter((F.col("n_deleted") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_deleted") > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest doc_id of every near-duplicate group.

    Texts without words, and documents without an id, all stay. Rows that repeat an
    id and its text count as one; different texts of one id are judged on their own.
    """
    groups = shingle_join.near_duplicate_classes(spark, docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    gone = groups.filter("doc_id != component_id").select("doc_id", F.col("class").alias("_class")).distinct()
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    single = docs.join(repeated, "doc_id", "left_anti").join(gone, "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    once = shingle_join.with_classes(once, NEAR_COPY_WORDS).join(gone, ["doc_id", "_class"], "left_anti")
    return single.select(*docs.columns).union(once.select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that languages reach their target shares; none is thinned out."""
    docs, columns = _set_aside(docs, "n_tokens", "domains", "rate")
    mixed = mixing.mix(spark, docs, "lang", queries.LANGUAGE_TARGETS, least=1.0)
    return mixing.repeat_by_rate(mixed).select(*columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences."""
    return packing.pack_documents(spark, docs, queries.tokenizer_file(queries.PACKING_TOKENIZER), queries.SEQUENCE_TOKENS)
