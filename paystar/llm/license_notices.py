"""License notices in texts, found by an exact set-similarity join.

A notice is a template: a set of words of which a block of text must hold a given
share. Words are ordered by how rare they are in the whole corpus. A block can only
match a template if it holds one of the template's rarest words (the prefix filter),
has enough words in all (the length filter) and enough of them after the first shared
word (the positional filter). What passes is compared in full, so no match is lost
and none is wrong. Blocks overlap by half, and no template is longer than the overlap,
so each notice lies whole in some block.

Templates are few and go to every task; texts are read where they are, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm import text

OVERLAP = 128  # words that neighbouring blocks share; a block has twice as many
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # digits, a-z and all beyond ASCII
BETWEEN_WORDS = np.array([byte < 128 and not WORD.match(chr(byte)) for byte in range(256)])


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the share of its distinct words that must be
    present. With ``in_order`` they must all follow one another as written."""
    label: str
    text: str
    share: float = 1.0
    in_order: bool = False

    def words(self) -> list[str]:
        return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), self.text))


PHRASES = [
    Template("cc-by", "cc by", in_order=True),
    Template("gpl", "general public license", in_order=True),
    Template("reserved", "all rights reserved", in_order=True),
]

# How common licenses are named, and the opening or granting words of their texts.
NOTICES = [
    Template("apache", "Apache License", in_order=True),
    Template("bsd", "BSD License", in_order=True),
    Template("cc-by-nc", "CC BY NC", in_order=True),
    Template("cc-by-nd", "CC BY ND", in_order=True),
    Template("cc-by-sa", "CC BY SA", in_order=True),
    Template("creative-commons", "Creative Commons", in_order=True),
    Template("mit", "MIT License", in_order=True),
    Template("mpl", "Mozilla Public License", in_order=True),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files, to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software""", 0.8),
    Template("apache", """you may not use this file except in compliance with the License. You may obtain a copy
        of the License at. Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND""", 0.8),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer""", 0.8),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version of the
        License, or (at your option) any later version""", 0.8),
    Template("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies""", 0.8),
    Template("public-domain", """This is free and unencumbered software released into the public domain. Anyone is
        free to copy, modify, publish, use, compile, sell, or distribute this software""", 0.8),
]


def _hash(words: Sequence[str]) -> np.ndarray:
    """The hashes that :func:`paystar.llm.text.hash_spans` gives these words."""
    content = [word.encode() for word in words]
    ends = np.cumsum([len(word) for word in content], dtype=np.int64)
    data = np.frombuffer(b"".join(content) + bytes(8), np.uint8)
    return text.hash_spans(data, np.append(0, ends[:-1]).astype(np.int64), ends)


def _read(part: text.TextSlice) -> tuple[text.Words, np.ndarray]:
    """The words of a slice without regard to ASCII case, and their hashes."""
    part = text.TextSlice(part.first, part.last, text.LOWER[part.data], part.offsets)
    words = text.words(part, space=BETWEEN_WORDS)
    return words, text.hash_spans(part.data, words.starts, words.ends)


def vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in template.words()})


def word_counts(docs: DataFrame, words: list[str], text_column: str = "text") -> dict[str, int]:
    """How often each of ``words`` occurs in all texts. One scan; only these counts are collected."""
    hashes = _hash(words)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in text.slices(batch.column(0)):
                _, found = _read(part)
                place = np.searchsorted(hashes, found, sorter=order)
                word = order[np.minimum(place, len(words) - 1)]
                total += np.bincount(word[hashes[word] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    rows = (docs.select(text_column).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {words[row["word"]]: row["n"] for row in rows}


class TemplateIndex:
    """Templates by their rarest words, for joining with blocks of text.

    A word is known by its rank: 0 for the rarest of all templates' words.
    """

    def __init__(self, templates: Sequence[Template], counts: dict[str, int]) -> None:
        self.templates = list(templates)
        order = sorted(vocabulary(templates), key=lambda word: (counts.get(word, 0), word))
        rank = {word: r for r, word in enumerate(order)}
        hashes = _hash(order)
        self.rank_of = np.argsort(hashes)
        self.hashes = hashes[self.rank_of]
        self.phrases = [[rank[word] for word in template.words()] for template in templates]
        sets = [sorted(set(phrase)) for phrase in self.phrases]
        for template, phrase in zip(templates, self.phrases):
            if not 0 < len(phrase) <= OVERLAP:
                raise ValueError(f"a template has 1 to {OVERLAP} words: {template.text}")
        self.size = np.array([len(s) for s in sets])
        self.needed = np.array([max(math.ceil(t.share * len(s) - 1e-9), 1) for t, s in zip(templates, sets)])
        self.holds = np.zeros((len(sets), len(order)), bool)
        for t, s in enumerate(sets):
            self.holds[t, s] = True
        # the prefix of each template, listed by word: any match shares a word with it
        postings = sorted((word, t, place) for t, s in enumerate(sets)
                          for place, word in enumerate(s[:len(s) - self.needed[t] + 1]))
        self.posting_template = np.array([t for _, t, _ in postings])
        self.posting_place = np.array([place for *_, place in postings])
        self.posting_start = np.searchsorted([word for word, *_ in postings], np.arange(len(order) + 1))

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's rank, or -1 if no template has it."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.rank_of[place], -1)

    def join(self, ranks: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All (block, template) pairs that match, for the documents whose words are
        ``of[i]`` to ``of[i + 1]``: first and last word (exclusive) of the block, the
        template, and the share of its words that the block holds."""
        count = np.diff(of)
        blocks = -(-count // OVERLAP)
        first_block = np.append(0, np.cumsum(blocks))
        document = np.repeat(np.arange(len(count)), blocks)
        begin = of[document] + (np.arange(len(document)) - first_block[document]) * OVERLAP
        end = np.minimum(begin + 2 * OVERLAP, of[document + 1])

        in_prefix = np.diff(self.posting_start) > 0
        rare = np.flatnonzero((ranks >= 0) & in_prefix[ranks])
        own = np.searchsorted(begin, rare, "right") - 1
        earlier = own[own > first_block[document[own]]] - 1  # the block before holds the word too
        likely = np.union1d(own, earlier)

        length = end[likely] - begin[likely]
        word = ranks[text.spans_to_ranges(begin[likely], length)]
        block = np.repeat(np.arange(len(likely)), length)[word >= 0]
        block, word = np.divmod(np.unique(block * len(self.hashes) + word[word >= 0]), len(self.hashes))
        start = np.searchsorted(block, np.arange(len(likely) + 1))
        size = np.diff(start)

        uses = np.diff(self.posting_start)[word]
        posting = text.spans_to_ranges(self.posting_start[word], uses)
        pair = np.repeat(np.arange(len(word)), uses)
        template = self.posting_template[posting]
        left = np.minimum(self.size[template] - self.posting_place[posting],
                          size[block[pair]] - (pair - start[block[pair]]))
        possible = (size[block[pair]] >= self.needed[template]) & (left >= self.needed[template])
        found = np.unique(block[pair[possible]] * len(self.size) + template[possible])
        block, template = np.divmod(found, len(self.size))

        owner = np.repeat(np.arange(len(block)), size[block])
        shared = self.holds[template[owner], word[text.spans_to_ranges(start[block], size[block])]]
        common = np.bincount(owner[shared], minlength=len(block))
        match = common >= self.needed[template]
        block, template = likely[block[match]], template[match]
        return begin[block], end[block], template, common[match] / self.size[template]

    def places(self, ranks: np.ndarray, begin: np.ndarray, end: np.ndarray, template: int) -> np.ndarray:
        """Where the template's words stand one after the other in blocks of text."""
        phrase = self.phrases[template]
        start = np.unique(text.spans_to_ranges(begin, np.maximum(end - begin - len(phrase) + 1, 0)))
        for offset, word in enumerate(phrase):
            start = start[ranks[start + offset] == word]
        return start


FOUND = "array<struct<template:int,first:long,last:long,share:double>>"


def find_notices(docs: DataFrame, templates: Sequence[Template], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Every notice in every text: the id, ``n_words`` and ``notices``.

    A notice has the number of its template, its ``first`` and ``last`` word (from 0;
    those of the block for templates without order) and the ``share`` of the template's
    words it holds. Words are runs of digits, letters a-z in any case and characters
    beyond ASCII. A null text counts as empty and has no notices; repeated rows, null
    ids and ties are all kept. Other columns of ``docs`` play no part.
    """
    if not templates:
        raise ValueError("no templates to look for")
    index = TemplateIndex(templates, word_counts(docs, vocabulary(templates), text_column))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search(part: text.TextSlice) -> tuple[np.ndarray, pa.Array]:
        words, hashes = _read(part)
        ranks = index.ranks(hashes)
        begin, end, template, share = index.join(ranks, words.of)
        kept = []
        for t in np.unique(template).tolist():
            own = template == t
            if index.templates[t].in_order:
                first = index.places(ranks, begin[own], end[own], t)
                kept.append((np.full(len(first), t), first, first + len(index.phrases[t]) - 1, np.ones(len(first))))
            else:
                kept.append((template[own], begin[own], end[own] - 1, share[own]))
        if not kept:
            kept = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        template, first, last, share = map(np.concatenate, zip(*kept))
        order = np.lexsort((template, first))
        start = words.of[np.searchsorted(words.of, first[order], "right") - 1]
        notices = pa.StructArray.from_arrays(
            [pa.array(template[order], pa.int32()), pa.array(first[order] - start),
             pa.array(last[order] - start), pa.array(share[order])], ["template", "first", "last", "share"])
        ends = np.searchsorted(first[order], words.of)
        return np.diff(words.of), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column("text")):
                ids = batch.column("id").slice(part.first, part.last - part.first)
                counts, notices = search(part)
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), notices], [id_column, "n_words", "notices"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_column}` {kind}, n_words long, notices {FOUND}")
