"""Corpus-wide facts about n-grams, brought to the documents that hold them.

Documents form blocks of bounded size by ranges of doc_id. Every block sends the
hashes of its n-grams, in packed arrays, to the buckets that own them; a bucket
sees what all blocks hold and answers each block, with one number for each of the
block's n-grams in ascending order of their hashes. A task then works on one block
with its answers. Memory depends on the sizes of blocks and buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm import text

BLOCK_BYTES = 4 << 20
SLICE_BYTES = 3 << 20

# (rows and texts of a slice) -> hash, count and document (position in the slice) of n-grams
Describe = Callable[[pa.RecordBatch, text.TextSlice], tuple[np.ndarray, np.ndarray, np.ndarray]]
# (hashes, counts, blocks) of a bucket, sorted -> an answer to each, and numbers about the
# whole bucket
Resolve = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]]
WHOLE_BUCKET = -1  # the block of rows that hold a bucket's numbers


@dataclass(frozen=True)
class Blocks:
    """Blocks by ascending doc_id; block i starts at ``bounds[i - 1]``."""
    bounds: np.ndarray

    @property
    def number(self) -> int:
        return len(self.bounds) + 1

    def of(self, ids: pa.Array) -> np.ndarray:
        """Each row's block; rows without an id go where id 0 would."""
        return np.searchsorted(self.bounds, ids.fill_null(0).to_numpy(), "right").astype(np.int32)


def plan_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Ranges of doc_id with about ``block_bytes`` of text each."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = -(-total // block_bytes)
    if wanted < 2:
        return Blocks(np.zeros(0, np.int64))
    shares = [i / wanted for i in range(1, wanted)]
    return Blocks(np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.2 / wanted), np.int64)))


def _packed(starts: np.ndarray, values: np.ndarray, kind: str) -> pa.Array:
    """One binary value for each run of ``values``; equal bytes of the numbers stand
    together, so the zeros of small numbers compress to almost nothing."""
    planes = values.astype(kind).view(np.uint8).reshape(len(values), np.dtype(kind).itemsize)
    ends = np.append(starts[1:], len(values))
    return pa.array([planes[a:b].T.tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All packed values and how many each row has."""
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T for x in column]
    values = np.concatenate([np.zeros((0, size), np.uint8), *rows])
    return values.view(kind).reshape(-1), np.array([len(x) for x in rows], np.int64)


def runs_of(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` begins in sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(new)


def answers(docs: DataFrame, blocks: Blocks, describe: Describe, resolve: Resolve) -> DataFrame:
    """What each block learns: rows of (bucket, block, facts), packed.

    ``docs`` has doc_id (long), text and what else ``describe`` needs. Rows of block
    WHOLE_BUCKET hold numbers about buckets instead.
    """
    buckets = blocks.number

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(part.first, part.last - part.first)
                hashes, counts, document = describe(rows, part)
                block = blocks.of(rows.column("doc_id"))[document]
                order = np.lexsort((hashes, block)) if len(np.unique(block)) > 1 else np.argsort(hashes)
                hashes, counts, block = hashes[order], counts[order], block[order]
                if not len(hashes):
                    continue
                first = runs_of(hashes, block)  # the same n-gram counts once for a block
                hashes, counts, block = hashes[first], np.add.reduceat(counts, first), block[first]
                bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # ascending in a block
                start = runs_of(bucket, block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[start].astype(np.int32)), pa.array(block[start]),
                     _packed(start, hashes, "<u8"), _packed(start, counts, "<u4")],
                    ["bucket", "block", "hashes", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        hashes, sizes = _unpacked(table["hashes"], "<u8")
        counts, _ = _unpacked(table["counts"], "<u4")
        block = np.repeat(table["block"].to_numpy(), sizes)
        order = np.lexsort((block, hashes))
        hashes, counts, block = hashes[order], counts[order].astype(np.int64), block[order]
        first = runs_of(hashes, block)
        hashes, counts, block = hashes[first], np.add.reduceat(counts, first), block[first]
        facts, numbers = resolve(hashes, counts, block)
        order = np.argsort(block, kind="stable")
        start = runs_of(block[order])
        bucket = table["bucket"][0].as_py()
        return pa.table({
            "bucket": pa.array([bucket] * (len(start) + 1), pa.int32()),
            "block": pa.array(np.append(block[order][start], WHOLE_BUCKET), pa.int32()),
            "facts": pa.concat_arrays([_packed(start, facts[order], "<u8"),
                                       _packed(np.zeros(1, np.int64), np.array(numbers), "<u8")])})

    return (docs.mapInArrow(send, "bucket int, block int, hashes binary, counts binary")
            .groupBy("bucket").applyInArrow(answer, "bucket int, block int, facts binary"))


def with_answers(docs: DataFrame, blocks: Blocks, told: DataFrame,
                 work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block's documents with the facts on its n-grams.

    ``docs`` are those that ``answers`` got. An empty block comes with no documents.
    """
    names = docs.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = pa.array(blocks.of(batch.column("doc_id")))
            yield pa.RecordBatch.from_arrays([*batch.columns, block], [*names, "block"])

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        return work(rows, _unpacked(known.sort_by("bucket")["facts"], "<u8")[0])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    placed = docs.mapInArrow(place, f"{fields}, block int")
    return placed.groupBy("block").cogroup(
        told.filter(F.col("block") != WHOLE_BUCKET).groupBy("block")).applyInArrow(run, schema)


def whole_numbers(told: DataFrame) -> np.ndarray:
    """The sums of the numbers that ``resolve`` gave for each bucket."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, sizes = _unpacked(pa.chunked_array([batch.column("facts")]), "<u8")
            rows = values.reshape(len(sizes), -1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([rows.sum(0).tolist()], pa.list_(pa.int64()))], ["numbers"])

    parts = (told.filter(F.col("block") == WHOLE_BUCKET).select("facts").mapInArrow(add, "numbers array<long>")
             .select(F.posexplode("numbers")).groupBy("pos").agg(F.sum("col").alias("n")))
    return np.array([r["n"] for r in parts.orderBy("pos").collect()])
