"""Whole texts as NumPy byte arrays: words, their hashes, and slices of bounded size.

A word is a maximal run of bytes other than space and the control characters tab
to carriage return. All functions work on a slice of documents at a time, so a
task's memory depends on the slice and its longest text, not on the batch.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 10
LONG_WORD = 64  # bytes; longer words are hashed one by one

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
IS_MARK = np.zeros(256, bool)
IS_MARK[[ord(mark) for mark in string.punctuation if mark != "|"]] = True

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class TextSlice:
    """Texts ``first`` to ``last`` (exclusive) of a batch: document i holds
    ``data[offsets[i]:offsets[i + 1]]``; eight spare bytes follow the last text."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Word w is ``data[starts[w]:ends[w]]``; document i has words ``of[i]`` to ``of[i + 1]``."""
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a string array in slices of about ``slice_bytes`` (one long text
    may exceed it) and at most SLICE_TEXTS texts. Nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, ends, content = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        data = np.zeros(ends[last] - ends[first] + 8, np.uint8)
        data[:-8] = content[ends[first]:ends[last]]
        yield TextSlice(first, last, data, ends[first:last + 1] - ends[first])
        first = last


def words(text: TextSlice, cut: np.ndarray | None = None, space: np.ndarray = IS_SPACE) -> Words:
    """The words of each document of a slice, split further before the bytes marked in
    ``cut``. ``space`` tells which bytes stand between words."""
    inside = ~space[text.data[:-8]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = text.offsets[:-1][np.diff(text.offsets) > 0]  # a text ends a word where the next begins
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    if cut is not None:
        opens |= cut & inside
        closes[:-1] |= opens[1:] & inside[:-1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, text.offsets))


def marks_after_letters(data: np.ndarray) -> np.ndarray:
    """ASCII punctuation that directly follows an ASCII letter, except the bar,
    which stands inside the strings of special tokens."""
    found = np.zeros(len(data), bool)
    found[1:] = IS_MARK[data[1:]] & IS_LETTER[data[:-1]]
    return found


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLY
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, the same in every task and run.

    ``data`` must have eight bytes after the last span.
    """
    eight = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,))
    length = ends - starts
    result = mix(length.astype(np.uint64) + _MULTIPLY)
    todo = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    at, left = starts[todo], length[todo]
    while len(todo):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        result[todo] = mix(result[todo] ^ part * _MULTIPLY)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    for w in np.flatnonzero(length > LONG_WORD):
        result[w] = xxhash.xxh64_intdigest(data[starts[w]:ends[w]].data)
    return result


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring word hashes, by the run's first word."""
    count = max(len(hashes) - n + 1, 0)
    result = np.full(count, n, np.uint64)
    for i in range(n):
        result = (result ^ hashes[i:i + count]) * _FINISH
        result ^= result >> np.uint64(31)
    return mix(result)


def spans_to_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices start, start + 1, ... of each span, one span after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
