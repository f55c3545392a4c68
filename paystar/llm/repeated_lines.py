"""Deleting later copies of line runs that documents repeat.

The corpus is one long sequence of line ids. Prefix doubling names, for ever more
lines, which positions start with the same lines; positions of one name form
an interval of the suffix array whose common prefix has at least that length. Only
positions that still share their name with another go on to the next length, so
the work shrinks to the repeated parts of the corpus, and the number of steps is
the logarithm of the longest repeated run. Every run but its first copy, in order
of doc_id and line, is deleted.

Blank lines are no part of the sequence; those within a deleted run go with it. So each
line holds a word, and any run of ``min_words`` lines holds enough words to count.
Shorter runs are looked at length by length, and doubling begins there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.storage import stored

MIN_WORDS = 3
POSITION = ["doc_id", "_text", "_line"]


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that holds a word: its position among these, its name (a 128-bit hash of its
    text), its number of words, and where it stands among all lines."""
    words = F.regexp_count("_at.text", F.lit("[^ \\t-\\r]+"))
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(line.alias("text"), at.alias("line")))
    lines = F.filter(lines, lambda at: at["text"].rlike("[^ \\t-\\r]"))
    return (docs.select("doc_id", F.xxhash64("text").alias("_text"), F.posexplode(lines).alias("_line", "_at"))
            .select(*POSITION, F.unhex(F.md5("_at.text")).alias("_name"), words.alias("_words"),
                    F.col("_at.line").alias("_from"), F.col("_at.line").alias("_to")))


def _shared(names: DataFrame) -> DataFrame:
    """Positions whose name others have too; ``_later`` tells the first of them from the rest."""
    firsts = (names.groupBy("_name").agg(F.min(F.struct(*POSITION)).alias("_first"),
                                         F.max(F.struct(*POSITION)).alias("_last"))
              .filter("_first < _last"))
    return (names.join(firsts.drop("_last"), "_name")
            .withColumn("_later", ~F.struct(*POSITION).eqNullSafe(F.col("_first"))).drop("_first"))


def _joined(runs: DataFrame, more: DataFrame, length: int) -> DataFrame:
    """Each of ``runs``, which have ``length`` lines, with the one of ``more`` that follows it."""
    following = more.select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_same"),
                            (F.col("_line") - length).alias("_start"), F.col("_name").alias("_next"),
                            F.col("_words").alias("_more"), F.col("_to").alias("_end"))
    return (runs.join(following, F.col("doc_id").eqNullSafe(F.col("_doc"))
                      & (F.col("_text") == F.col("_same")) & (F.col("_line") == F.col("_start")))
            .select(*POSITION, F.unhex(F.md5(F.concat("_name", "_next"))).alias("_name"),
                    (F.col("_words") + F.col("_more")).alias("_words"), "_from", F.col("_end").alias("_to")))


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs that hold ``min_words`` words: doc_id, _text (hash of the
    text), first and last line. Together they cover every maximal run.

    Runs grow line by line up to ``min_words`` lines and double from there. They may
    overlap. Rows with equal id and text are one document.
    """
    lines = stored(spark, _shared(_lines(docs).dropDuplicates(POSITION)), "lines-1")
    shared, runs, length = lines, [], 1
    while True:
        runs.append(shared.filter(F.col("_later") & (F.col("_words") >= min_words))
                    .select("doc_id", "_text", F.col("_from").alias("first"), F.col("_to").alias("last")))
        more, step = (lines, 1) if length < min_words else (shared, length)
        longer = _joined(shared, more, length)
        length += step
        shared = stored(spark, _shared(longer), f"lines-{length}")
        if shared.isEmpty():
            break
    found = runs[0]
    for more in runs[1:]:
        found = found.union(more)
    return found


def delete_repeated(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    Adds ``n_lines`` and ``n_deleted``, in place of columns so named. All rows and other
    columns stay. A null text stays null with 0 lines; an empty one is one line. Lines end
    at a line feed and are compared exactly; a run is deleted if it holds ``min_words``
    words in all, with the blank lines inside it. Rows with equal doc_id and text are one document, so both
    keep their lines; a null doc_id comes first in order.
    """
    runs = repeated_runs(spark, docs.select("doc_id", "text").filter(F.col("text").isNotNull()), min_words)
    deleted = (runs.select("doc_id", "_text", F.explode(F.sequence("first", "last")).alias("_line"))
               .groupBy("doc_id", "_text").agg(F.collect_set("_line").alias("_gone"))
               .withColumnRenamed("doc_id", "_doc").withColumnRenamed("_text", "_same"))
    columns = [F.col(c) for c in docs.columns if c not in ("n_lines", "n_deleted")]
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n"))
    joined = docs.select(*columns).join(
        deleted, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_same")), "left")
    return (joined.withColumn("_lines", lines)
            .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("n_deleted", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn("text", text)
            .select(*columns, F.greatest("n_lines", F.lit(0)).alias("n_lines"),
                    F.greatest("n_deleted", F.lit(0)).alias("n_deleted")))
