"""Deleted line runs against a plain search of every run of lines."""

import random

import pytest

from paystar.llm import repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"


def plain(rows, min_words):
    """Texts after every later copy of a run of non-blank lines with enough words is deleted."""
    docs = {i: (t or "").split("\n") for i, t, _ in rows}
    solid = {i: [n for n, line in enumerate(lines) if line.split()] for i, lines in docs.items()}
    places = [(i, at) for i in sorted(docs) for at in range(len(solid[i]))]
    gone, seen = {i: set() for i in docs}, {}
    for order, (i, at) in enumerate(places):
        for end in range(at + 1, len(solid[i]) + 1):
            run = tuple(docs[i][n] for n in solid[i][at:end])
            if seen.setdefault(run, order) < order and sum(len(line.split()) for line in run) >= min_words:
                gone[i].update(range(solid[i][at], solid[i][end - 1] + 1))
    return {i: None if t is None else "\n".join(x for n, x in enumerate(docs[i]) if n not in gone[i]) for i, t, _ in rows}


@pytest.mark.parametrize("seed,min_words", [(1, 3), (2, 3), (3, 1), (4, 5)])
def test_deleted_lines_equal_a_plain_search(spark, seed, min_words):
    rng = random.Random(seed)
    lines = ["one", "two", "three", "", " \t", "two words", "here are three", "last\r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14))), "x") for i in range(12)]
    rows += [(20, "a\nb\nc", "x"), (21, "z\na\n\nb\nc\ny", "x"), (22, "b\nc", "x"), (23, None, "x"), (24, "", None)]
    found = repeated_lines.delete_repeated(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), min_words).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["text"] for r in found} == plain(rows, min_words)
    lengths = {i: 0 if t is None else t.count("\n") + 1 for i, t, _ in rows}
    assert {r["doc_id"]: r["n_lines"] for r in found} == lengths
