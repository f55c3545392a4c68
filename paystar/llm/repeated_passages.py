"""Removing passages that an earlier document already holds.

Runs of ``k`` neighbouring words are the edges of a De Bruijn graph, whose nodes
are the k - 1 words that two neighbours share. Edges that several documents hold
are found by exchanging hashes between blocks of documents, and joined back to
their documents. There neighbouring repeated edges compact into paths: stretches
of text, with their coordinates, that earlier documents hold. The first document
keeps its text, later ones lose every word of such a path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm import exchange, text

WORDS = 13


def _edges(part: text.TextSlice, k: int) -> tuple[text.Words, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's words, and each edge's hash, first word and document."""
    words = text.words(part)
    hashes = text.window_hashes(text.hash_spans(part.data, words.starts, words.ends), k)
    owner = np.repeat(np.arange(len(words.of) - 1), np.diff(words.of))
    first = np.flatnonzero(owner[:len(hashes)] == owner[k - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return words, hashes[first], first, owner[first]


def _held_earlier(hashes: np.ndarray, counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Whether an earlier block, and so an earlier document, has an edge's words."""
    start = exchange.runs_of(hashes)
    lowest = np.repeat(block[start], np.diff(np.append(start, len(block))))
    return (block > lowest).astype(np.int64), [len(start)]


def _paths(first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (in words) of the stretches that edges at ascending places cover."""
    if not len(first):
        return first, first
    apart = np.flatnonzero(np.diff(first) > k)
    return first[np.append(0, apart + 1)], first[np.append(apart, len(first) - 1)] + k


def _untouched(column: str) -> list[Column]:
    """What :func:`remove_repeated` returns for a text that is compared with nothing."""
    words = F.regexp_extract_all(column, F.lit("([^ \\t-\\r]+)"))
    return [F.size(words).cast("long").alias("n_words"), F.array().cast("array<array<bigint>>").alias("paths"),
            F.array_join(words, " ").alias("text")]


def remove_repeated(docs: DataFrame, k: int = WORDS, block_bytes: int = exchange.BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, ``n_words``, ``paths`` (first word and end of each
    removed stretch) and ``text``, the kept words joined by single spaces.

    A word goes when it lies in ``k`` neighbouring words that also stand in a
    document of smaller doc_id; repeats within one document stay. Decisions look at
    the input, not at what is left. Words are compared exactly, by 64-bit hashes. A
    null text has no words; rows of equal doc_id never remove each other's words; rows
    without a doc_id are compared with nothing and keep all their words.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.filter(F.col("doc_id").isNotNull())
    blocks = exchange.plan_blocks(known, block_bytes)

    def describe(_: pa.RecordBatch, part: text.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, hashes, _, owner = _edges(part, k)
        return hashes, np.ones(len(hashes), np.int64), owner

    def remove(table: pa.Table, earlier: np.ndarray) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        parts = list(text.slices(table["text"]))
        hashes, owner = [], []
        for part in parts:
            _, found, _, document = _edges(part, k)
            hashes.append(found)
            owner.append(ids[part.first + document])
        hashes, owner = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*owner, ids[:0]])
        _, first, edge = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = owner > owner[first][edge]  # documents are in order, so the first has the lowest id
        if len(earlier):
            repeated |= earlier[edge] > 0
        results, done = [], 0
        for part in parts:
            words, found, first, document = _edges(part, k)
            gone = repeated[done:done + len(found)]
            done += len(found)
            results += _without(part, words, first[gone], document[gone], k)
        counts, paths, texts = zip(*results) if results else ((), (), ())
        return pa.table({"doc_id": ids, "n_words": pa.array(counts, pa.int64()),
                         "paths": pa.array(paths, pa.list_(pa.list_(pa.int64()))),
                         "text": pa.array(texts, pa.string())})

    told = exchange.answers(known, blocks, describe, _held_earlier)
    schema = "doc_id long, n_words long, paths array<array<long>>, text string"
    kept = exchange.with_answers(known, blocks, told, remove, schema)
    return kept.union(rows.filter(F.col("doc_id").isNull()).select(
        "doc_id", *_untouched("text")))


def _without(part: text.TextSlice, words: text.Words, first: np.ndarray, document: np.ndarray,
             k: int) -> list[tuple[int, list[list[int]], str]]:
    """For each document its number of words, the removed stretches, and the words kept."""
    content, found = part.data.tobytes(), []
    edge = np.searchsorted(document, np.arange(len(words.of)))
    for i in range(len(words.of) - 1):
        low, high = int(words.of[i]), int(words.of[i + 1])
        starts, ends = _paths(first[edge[i]:edge[i + 1]], k)
        own = content[part.offsets[i]:part.offsets[i + 1]].split()
        kept, at = [], 0
        for a, b in zip((starts - low).tolist(), (ends - low).tolist()):
            kept += own[at:a]
            at = b
        kept += own[at:]
        found.append((high - low, np.stack([starts - low, ends - low], 1).tolist(), b" ".join(kept).decode()))
    return found
