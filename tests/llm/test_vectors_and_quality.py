"""Vector searches against full comparisons, and the classifier on held-out rows."""

import math
import random

import numpy as np
import pytest

from paystar.llm import impact_search, prefix_forest, quality
from texts import sentence

VECTORS = "vec_id long, embedding array<float>, id int, vector string"


@pytest.fixture(scope="module")
def vectors():
    rows = np.random.default_rng(5).standard_normal((400, 8)).astype("float32").tolist()
    odd = [(900, None), (950, [float("nan")] * 8), (1000, [0.0] * 8), (1050, [1.0, None] + [0.0] * 6),
           (None, rows[0]), (1100, rows[0]), (1101, rows[0]), (1150, [1.0, 2.0])]
    return [(i, v, 0, "x") for i, v in [*enumerate(rows), *odd]]


def usable(vectors, size=8):
    return {i: [float(x) for x in v] for i, v, *_ in vectors
            if i is not None and v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}


def test_largest_products_are_exact(spark, vectors):
    table = spark.createDataFrame([*vectors, vectors[7]], VECTORS)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in usable(vectors).items()}
    found = {}
    for r in impact_search.largest_products(spark, table, "id % 50 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert found.pop(q) == [(i, -s) for s, i in scores]
    assert not found
    assert impact_search.largest_products(spark, table.limit(0), "id % 50 = 0", 5).collect() == []


def test_neighbours_are_nearly_all_found(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS)
    rows = {i: np.array(v) for i, v in usable(vectors).items() if any(v)}
    found = {}
    for r in prefix_forest.nearest(spark, table, "id % 100 = 0", 10).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    hits = 0
    for q in (i for i in rows if i % 100 == 0):
        best = sorted((float(np.sqrt(((rows[q] - v) ** 2).sum())), i) for i, v in rows.items() if i != q)[:10]
        hits += sum(i in found[q] for _, i in best)
        assert all(found[q][i] == pytest.approx(d) for d, i in best if i in found[q])
    assert hits >= 0.9 * 10 * len(found)


def test_forest_finds_neighbours_among_few_of_many_vectors():
    data = np.random.default_rng(3).standard_normal((12000, 24))
    asked = np.arange(0, len(data), 400)
    near = prefix_forest.Forest(data).candidates(data[asked], 10)
    assert np.mean([len(found) for found in near]) < 0.25 * len(data)
    query, vector, _ = prefix_forest.search(data, np.arange(len(data)), data[asked], asked, 10)
    hits = 0
    for q in asked:
        distance = ((data - data[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(vector[query == q]))
    assert hits >= 0.9 * 10 * len(asked)


def test_low_impacts_are_not_read_once_the_result_is_certain():
    data = np.floor(np.random.default_rng(4).standard_normal((3000, 16)) * 256)
    index = impact_search.impact_index(data)
    assert sum(len(segment.value) for segment in index) == np.count_nonzero(data)
    for q in range(0, 3000, 300):
        members, read = impact_search.possible_members(index, data[q], np.arange(3000) != q, 5)
        best = [i for i in np.argsort(-(data @ data[q])) if i != q][:5]
        assert set(best) <= set(members) and len(members) <= 64 and read < len(index)


def test_classifier_tells_shouting_from_prose(spark):
    rng = random.Random(8)  # texts and labels are made up for the test
    rows = [(i, sentence(rng, 40) if i % 3 else sentence(rng, 40).upper().replace(" ", "!! "), 0.5) for i in range(240)]
    docs = spark.createDataFrame([*rows, (500, None, 0.5), (501, "", 0.5), (None, "x", 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([*[(i, int(i % 3 > 0)) for i in range(160)], (None, 1), (3, None)],
                                   "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(scored) == 243 and all(0 <= r["score"] <= 1 for r in scored)
    held_out = [r for r in scored if r["doc_id"] is not None and 160 <= r["doc_id"] < 240]
    assert all((r["score"] >= quality.ACCEPTED_FROM) == (r["doc_id"] % 3 > 0) for r in held_out)
    nothing = quality.train(docs, labels.limit(0))
    assert {r["score"] for r in quality.score(docs, nothing).collect()} == {0.5}
