"""Tokenizer results for pieces of text that recur, kept per worker process.

A byte-pair tokenizer splits text at certain places whatever stands around them.
Between two such places a text can be encoded alone, and in natural language
most of these pieces recur, so each is encoded once and then looked up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from paystar.llm.text import hash_spans, spans_to_ranges

SLOTS = 1 << 22
KEPT_IDS = 12 << 20
IS_LOWER = np.zeros(256, bool)
IS_LOWER[ord("a"):ord("z") + 1] = True


class PieceEncoder:
    """Token ids of pieces of UTF-8 text, by a direct-mapped table of their hashes.

    A piece that finds its slot taken replaces what is there, so memory is fixed.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.clear()

    def clear(self) -> None:
        """Forget all pieces. Tables take memory only as they fill, so a task that ends
        with this leaves little behind in its worker process."""
        self.keys = np.zeros(SLOTS, np.uint64)
        self.lengths = np.zeros(SLOTS, np.int32)
        self.places = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list:
        content = data.tobytes()
        texts = [content[s:e].decode("utf-8", "replace")
                 for s, e in zip(starts.tolist(), ends.tolist())]
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's slot, whether it is known, and the first and the number
        (among first ones) of each distinct unknown piece."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        unknown = np.flatnonzero(self.keys[slot] != hashes)
        _, first, number = np.unique(hashes[unknown], return_index=True, return_inverse=True)
        return slot, unknown, unknown[first], number

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many tokens each piece has."""
        hashes = hash_spans(data, starts, ends)
        slot, unknown, first, number = self._look_up(hashes)
        result = self.lengths[slot].astype(np.int64)
        if len(first):
            found = self._encode(data, starts[first], ends[first])
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            result[unknown] = lengths[number]
            self.keys[slot[first]], self.lengths[slot[first]] = hashes[first], lengths
        return result

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Token ids of words. What splits and folds text leaves plain lower-case
        words alone, so these go straight to the merge rules."""
        others = np.append(0, np.cumsum(~IS_LOWER[data]))
        plain = others[starts] == others[ends]
        content = data.tobytes()
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(content[s:e].decode())] if simple else None
                 for s, e, simple in zip(starts.tolist(), ends.tolist(), plain.tolist())]
        rest = np.flatnonzero(~plain)
        for w, encoded in zip(rest.tolist(), self._encode(data, starts[rest], ends[rest])):
            found[w] = encoded.ids
        return found

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in order, and how many each piece has.

        For tokenizers that drop white space and end each word with a mark of its own.
        """
        if self.used > KEPT_IDS:
            self.clear()
        hashes = hash_spans(data, starts, ends)
        slot, unknown, first, number = self._look_up(hashes)
        places, lengths = self.places[slot].astype(np.int64), self.lengths[slot].astype(np.int64)
        if len(first):
            found = self._encode_words(data, starts[first], ends[first])
            size = np.fromiter(map(len, found), np.int64, len(found))
            place = self.used + np.cumsum(size) - size
            new = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
            if self.used + len(new) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(new), np.uint32)])
            self.ids[self.used:self.used + len(new)] = new
            self.used += len(new)
            places[unknown], lengths[unknown] = place[number], size[number]
            self.keys[slot[first]] = hashes[first]
            self.lengths[slot[first]], self.places[slot[first]] = size, place
        return self.ids[spans_to_ranges(places, lengths)], lengths


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for one tokenizer, which stays parsed from task to task."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
