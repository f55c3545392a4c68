"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree of a block hashes every vector to a long string of bits, one for each
of the tree's random planes, and keeps the strings sorted. A query goes down to
the longest prefix it shares in each tree and then up in all trees at once,
dropping a bit at a time, until enough vectors share the prefixes. The eighth of
the block that shares them in most trees is compared exactly. All vectors are
indexed; nothing is fitted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from paystar.llm import vectors
from paystar.llm.storage import stored

TREES = 128
BITS = 32
MATCHES = 2  # matches over all trees to gather, as a multiple of the block's vectors
COMPARED_SHARE = 1 / 8  # of a block's vectors, for each query; ties at the cut are compared too
LEAST_COMPARED = 1000
QUERIES_AT_ONCE = 256


def _hash_strings(rows: np.ndarray, planes: np.ndarray, middle: np.ndarray) -> np.ndarray:
    bits = (rows - middle) @ planes > 0
    value = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    return (bits * value).sum(1, dtype=np.uint64)


class Forest:
    """The sorted hash strings of a block's vectors in every tree."""

    def __init__(self, data: np.ndarray):
        random, self.size = np.random.default_rng(11), len(data)
        self.middle = np.median(data, axis=0)
        self.planes = random.standard_normal((TREES, data.shape[1], BITS))
        self.orders, self.strings = [], []
        for planes in self.planes:
            strings = _hash_strings(data, planes, self.middle)
            order = np.argsort(strings)
            self.orders.append(order)
            self.strings.append(strings[order])

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the vectors that share its prefixes in most trees, more than ``k``."""
        cut = np.arange(BITS + 1, dtype=np.uint64)[:, None]  # bits dropped from the prefix
        lows, highs = [], []
        for planes, strings in zip(self.planes, self.strings):
            prefix = (_hash_strings(queries, planes, self.middle)[None, :] >> cut) << cut
            lows.append(np.searchsorted(strings, prefix))
            highs.append(np.searchsorted(strings, prefix + (np.uint64(1) << cut)))
        low, high = np.stack(lows), np.stack(highs)
        dropped = np.argmax((high - low).sum(0) >= MATCHES * self.size, axis=0)
        compared = min(max(int(COMPARED_SHARE * self.size), LEAST_COMPARED, k + 1), self.size)
        found = []
        for q, cut in enumerate(dropped.tolist()):
            ranges = zip(self.orders, low[:, cut, q].tolist(), high[:, cut, q].tolist())
            trees = np.bincount(np.concatenate([order[a:b] for order, a, b in ranges]), minlength=self.size)
            found.append(np.flatnonzero(trees >= np.partition(trees, -compared)[-compared]))
        return found


def search(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors found for each query and their Euclidean distances."""
    forest, found = Forest(data), []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        asked = queries[first:first + QUERIES_AT_ONCE]
        for query, own, near in zip(asked, query_ids[first:].tolist(), forest.candidates(asked, k)):
            near = near[ids[near] != own]
            distance = np.sqrt(((data[near] - query) ** 2).sum(1))
            best = vectors.first_k(np.zeros(len(near)), ids[near], distance, k)
            found.append((np.full(len(best), own), ids[near[best]], distance[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(spark: SparkSession, table: DataFrame, is_query: str, k: int,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` (SQL over ``id``) holds, ``k`` near vectors.

    Vectors of zeros take no part, nor do those that
    :func:`paystar.llm.vectors.usable` names. Fewer than ``k`` candidates are all
    returned; an empty table gives an empty result.
    """
    rows = stored(spark, vectors.usable(table, id_column, vector_column, zeros=False), "vectors")
    return vectors.best_matches(rows, rows.filter(is_query), k, search, "double", descending=False)
