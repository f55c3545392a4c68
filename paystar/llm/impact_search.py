"""Exact search for the largest inner products by an impact-ordered index.

The index of a block lists, for each range of impacts (sizes of components), the
components in it as postings: which vector, which dimension, what value. Segments
are processed by descending impact, and each adds its postings to the scores.
After each, the length of what a vector has left bounds how far its score can
still move; a query stops when that proves all but a few vectors to be out, and
the vectors that may be in are scored exactly. Postings of later segments are
then never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import vectors
from paystar.llm.storage import stored

SEGMENTS = 12
MEMBERS_LEFT = 64  # possible members of a result at which exact scoring is cheaper


@dataclass(frozen=True)
class Segment:
    """Postings of one range of impacts, and the length that each vector has below it."""
    vector: np.ndarray
    dimension: np.ndarray
    value: np.ndarray
    left: np.ndarray


def impact_index(data: np.ndarray) -> list[Segment]:
    """All components that are not zero, in segments of similar size by descending impact."""
    impact, rest, high, segments = np.abs(data), (data ** 2).sum(1), np.inf, []
    bounds = np.unique(np.quantile(impact, np.linspace(1, 0, SEGMENTS + 1)[1:-1]))
    for low in [*bounds[bounds > 0][::-1], np.finfo(float).tiny]:
        vector, dimension = np.nonzero((impact >= low) & (impact < high))
        value = data[vector, dimension]
        rest = rest - np.bincount(vector, value ** 2, len(data))
        segments.append(Segment(vector, dimension, value, np.sqrt(np.maximum(rest, 0))))
        high = low
    return segments


def possible_members(segments: list[Segment], query: np.ndarray, other: np.ndarray,
                     k: int) -> tuple[np.ndarray, int]:
    """Vectors among ``other`` (a mask) that may have one of the ``k`` largest products
    with ``query``, and how many segments it took to rule out the rest."""
    length, score = np.sqrt((query ** 2).sum()), np.zeros(len(other))
    possible = other
    for read, segment in enumerate(segments, 1):
        score += np.bincount(segment.vector, query[segment.dimension] * segment.value, len(other))
        reach = length * segment.left * (1 + 1e-9)
        if k < len(other):
            least = np.where(other, score - reach, -np.inf)
            possible = other & (score + reach >= np.partition(least, -k)[-k])
        if np.count_nonzero(possible) <= max(MEMBERS_LEFT, k):
            break
    return np.flatnonzero(possible), read


def search(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query; all numbers are whole."""
    segments, found = impact_index(data), []
    for query, own in zip(queries, query_ids.tolist()):
        members, _ = possible_members(segments, query, ids != own, k)
        exact = data[members] @ query
        best = vectors.first_k(np.zeros(len(members)), ids[members], -exact, k)
        found.append((np.full(len(best), own), ids[members[best]], exact[best]))
    return tuple(map(np.concatenate, zip(*found)))


def largest_products(spark: SparkSession, table: DataFrame, is_query: str, k: int, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` (SQL over ``id``) holds, the ``k`` vectors of
    largest inner product after each component x becomes floor(``scale`` * x).

    See :func:`paystar.llm.vectors.usable` for rows that take no part. Fewer than
    ``k`` candidates are all returned; an empty table gives an empty result. Exact
    while scores stay below 2**53.
    """
    whole = vectors.usable(table, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    whole = stored(spark, whole, "vectors")
    return vectors.best_matches(whole, whole.filter(is_query), k, search, "long", descending=True)
