"""Searches of a set of query vectors against all vectors of a table, block by block.

Vectors and queries are dealt into blocks of bounded size. Every pair of a vector
block and a query block is one group, which returns its best matches for each
query; the best of these are the result. No block ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 11

# (vectors, their ids, queries, their ids, k) -> for each match: query id, vector id, score
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(df: DataFrame, id_column: str, vector_column: str, zeros: bool = True) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the vectors that can be compared.

    Left out: null ids, null or empty vectors, vectors with null or non-finite
    components and, unless ``zeros``, vectors of zeros only. An id that occurs more
    than once stands for the smallest of its vectors.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (df.select(F.col(id_column).cast("long").alias("id"),
                      F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite))
    if not zeros:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors and ids of a group, by number of components."""
    vectors = table["vector"].combine_chunks()
    ids, sizes = table["id"].to_numpy(), vectors.value_lengths().to_numpy()
    found = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        found[size] = flat.reshape(len(rows), size), ids[rows]
    return found


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str,
                 descending: bool) -> DataFrame:
    """The ``k`` best vectors for each query: query_id, rank (from 1), vec_id, score.

    Both inputs have ``id`` and ``vector`` and should come from stored data. Ties go
    to the smaller id. Only vectors with as many components as the query compare; a
    vector with the query's own id never matches it.
    """
    blocks = max(-(-vectors.count() // VECTORS_PER_BLOCK), 1)
    query_blocks = max(-(-queries.count() // QUERIES_PER_BLOCK), 1)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .groupBy("block", "query_block"))

    def compare(data: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if data.num_rows and asked.num_rows:
            rows, wanted = _matrices(data), _matrices(asked)
            parts += [search(*rows[size], *wanted[size], k) for size in rows.keys() & wanted.keys()]
        query, vector, score = map(np.concatenate, zip(*parts))
        return pa.table({"query_id": query, "vec_id": vector,
                         "score": pa.array(score).cast(pa.int64() if score_type == "long" else pa.float64())})

    found = (dealt(vectors, "block", blocks, "query_block", query_blocks)
             .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks))
             .applyInArrow(compare, f"query_id long, vec_id long, score {score_type}"))
    order = F.col("score").desc() if descending else F.col("score")
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def first_k(query: np.ndarray, vector: np.ndarray, cost: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` matches of least cost for each query, ties to the smaller id."""
    order = np.lexsort((vector, cost, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int, parts: int = 1) -> DataFrame:
    """``df`` with its vectors as ``vector``, each component x as the long floor(``scale`` * x).

    Left out: null and empty vectors, those with null or non-finite components, and
    those without the usual number of components. That is the most common one that
    ``parts`` divides, the larger of equally common ones. Repeated rows and rows
    without an id stay. The id is ``id``; all other columns keep their names.
    """
    others = [F.col(f"`{name}`") for name in df.columns if name not in (id_column, vector_column, "id", "vector")]
    rows = df.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                     F.col(f"`{vector_column}`").cast("array<double>").alias("vector"), *others)
    rows = rows.filter((F.size("vector") > 0) & (F.size("vector") % parts == 0)
                       & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    size = F.size("vector").alias("size")
    usual = rows.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.filter(F.size("vector") == (usual["size"] if usual else 0))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))))


def matrix_of(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The column ``vector`` of equally long vectors as a matrix, one row each."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
