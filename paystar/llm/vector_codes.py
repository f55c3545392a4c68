"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by an equal-average search. A codebook's entries are
sorted by the sum of their components. The search starts at the part's own sum and
goes outward; the squared gap between the sums, divided by the number of components,
never exceeds the squared distance. Once it exceeds the best distance found, no
entry further out can be nearer. All numbers are whole, so results don't depend on
how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from paystar.llm import vectors

ROWS_AT_ONCE = 1 << 12


class Codebooks:
    """Codebooks of whole numbers: ``entries[part, index]`` is an entry (at most 256 a part)."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.parts, self.size, self.width = entries.shape
        sums = entries.sum(2)
        self.order = np.argsort(sums, axis=1, kind="stable")
        self.sums = np.take_along_axis(sums, self.order, 1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and part, the index of the nearest entry (ties: the lower one)
        and its squared distance. Exact while squared distances stay below 2**62."""
        split = rows.reshape(-1, self.width)
        part = np.tile(np.arange(self.parts), len(rows))
        own = split.sum(1)
        above = np.empty(len(split), np.int64)  # the next entry to try with a sum of at least the part's own
        for p in range(self.parts):
            above[p::self.parts] = np.searchsorted(self.sums[p], own[p::self.parts])
        below = above - 1
        best = np.full(len(split), np.iinfo(np.int64).max)
        index = np.full(len(split), self.size)
        far = np.inf
        todo = np.arange(len(split))
        while len(todo):
            p, low, high = part[todo], below[todo], above[todo]
            down = np.where(low >= 0, own[todo] - self.sums[p, np.maximum(low, 0)], far)
            up = np.where(high < self.size, self.sums[p, np.minimum(high, self.size - 1)] - own[todo], far)
            gap = np.minimum(down, up)
            within = gap * gap / self.width <= best[todo]
            todo, p, lower = todo[within], p[within], (down <= up)[within]
            place = np.where(lower, below[todo], above[todo])
            below[todo] -= lower
            above[todo] += ~lower
            entry = self.order[p, place]
            distance = ((split[todo] - self.entries[p, entry]) ** 2).sum(1)
            nearer = (distance < best[todo]) | ((distance == best[todo]) & (entry < index[todo]))
            best[todo[nearer]], index[todo[nearer]] = distance[nearer], entry[nearer]
        return index.reshape(-1, self.parts), best.reshape(-1, self.parts)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that rows of entry numbers stand for."""
        return self.entries[np.arange(self.parts), codes].reshape(len(codes), -1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(first, ROWS_AT_ONCE)
            yield rows, vectors.matrix_of(rows)


def _improved(whole: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = books.parts * books.size
        count, total = np.zeros(cells, np.int64), np.zeros((cells, books.width), np.int64)
        for _, rows in _chunks(batches):
            index, _ = books.nearest(rows)
            cell = (index + np.arange(books.parts) * books.size).ravel()
            np.add.at(count, cell, 1)
            np.add.at(total, cell, rows.reshape(-1, books.width))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["cell", "count", "total"])

    sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(books.width)]
    found = (whole.select("vector").mapInArrow(add, "cell long, count long, total array<long>")
             .groupBy("cell").agg(F.sum("count").alias("count"), *sums).collect())  # one row for each entry
    entries = books.entries.reshape(-1, books.width).copy()
    for cell, count, *total in found:
        entries[cell] = np.array(total) // count
    return Codebooks(entries.reshape(books.entries.shape))


def learn(whole: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for the stored vectors of :func:`paystar.llm.vectors.whole_vectors`.

    They start as the parts of the ``size`` vectors of smallest id and are improved
    ``rounds`` times over all vectors. An entry that no part is nearest to stays as it
    is. None if there are no vectors; fewer than ``size`` vectors give as many entries.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(size).collect()
    if not first:
        return None
    rows = np.array([row["vector"] for row in first], np.int64)
    books = Codebooks(np.ascontiguousarray(rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _improved(whole, books)
    return books


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``whole`` with ``code`` (one byte for each part) and ``error`` (the squared distance
    to what the code stands for) in place of its vectors and of columns so named."""
    names = [name for name in whole.columns if name not in ("vector", "code", "error")]
    schema = StructType([*[whole.schema[name] for name in names],
                         StructField("code", BinaryType()), StructField("error", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _chunks(batches):
            index, distance = books.nearest(rows)
            codes = [row.tobytes() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(codes, pa.binary()),
                                              pa.array(distance.sum(1))], [*names, "code", "error"])

    return whole.select(*[f"`{name}`" for name in names], "vector").mapInArrow(add, schema)
