"""Each corpus operation over a folder of tables, with production settings.

Every function takes (spark, folder) and returns the full result for the whole
table. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import (
    impact_search,
    language_model,
    license_notices,
    mixing,
    packing,
    prefix_forest,
    quality,
    repeated_lines,
    repeated_passages,
    shingle_join,
    token_counts,
    vector_codes,
    vectors,
    whitening,
)
from paystar.llm.storage import stored
from paystar.operators.joins import lookup_join

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The part of the corpus a document belongs to, by the CRC-32 of its id (null ids: 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file(COUNTING_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"),
                                  tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS)


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from: all but those of the held-out fifth of documents."""
    return _table(spark, folder, "labels").filter(_fold(5) != 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.train(docs, quality_labels(spark, folder)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED_FROM).cast("int").alias("predicted"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th embedding with all others."""
    return impact_search.largest_products(spark, _table(spark, folder, "embeddings"), "id % 50 = 0", 5)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """10 near neighbours of every 100th embedding among all others, by Euclidean distance."""
    return prefix_forest.nearest(spark, _table(spark, folder, "embeddings"), "id % 100 = 0", 10)


def mixed_languages(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that languages reach their shares of the tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return mixing.mix(spark, docs, "lang", LANGUAGE_TARGETS, keep_text=False).drop("lang")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its later copies of line runs found elsewhere in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.delete_repeated(spark, docs)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones hold in runs of 13 words, and a digest of the rest."""
    kept = repeated_passages.remove_repeated(_table(spark, folder, "documents"))
    removed = F.aggregate("paths", F.lit(0).cast("long"), lambda n, path: n + path[1] - path[0])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("learn", _fold(7) != 2)
    scored = language_model.score(spark, docs, "learn")
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicate_groups(spark, _table(spark, folder, "documents"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which license notices every document holds, and where the best-known phrases stand."""
    templates = [*license_notices.PHRASES, *license_notices.NOTICES]
    found = license_notices.find_notices(_table(spark, folder, "documents"), templates)
    names = F.array(*[F.lit(template.label) for template in templates])

    def labels(notices: Column) -> Column:
        named = F.transform(notices, lambda notice: F.element_at(names, notice["template"] + 1))
        return F.array_join(F.array_sort(F.array_distinct(named)), ",")

    phrases = F.filter("notices", lambda notice: notice["template"] < len(license_notices.PHRASES))
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its error and that of its label."""
    table = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    whole = stored(spark, vectors.whole_vectors(table, "vec_id", "embedding", 256, 16), "whole-vectors")
    books = vector_codes.learn(whole, 16)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(spark, vector_codes.encode(whole, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return lookup_join(coded, totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding whitened along the four leading principal components of all."""
    rows, fitted = whitening.whiten(spark, _table(spark, folder, "embeddings"))
    explained = fitted.eigenvalues / fitted.variance if fitted and fitted.variance else []
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, "place").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
