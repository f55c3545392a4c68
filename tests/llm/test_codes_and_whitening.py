"""Vector codes and whitening against plain versions over small tables."""

import hashlib
import math

import numpy as np
import pytest

from paystar.llm import vector_codes, vectors, whitening
from paystar.llm.storage import stored

SCHEMA = "vec_id long, embedding array<float>, label int, id int, code string"
ODD = [None, [], [1.0, None] + [0.0] * 6, [math.inf] + [0.0] * 7, [math.nan] * 8, [0.5] * 16]


def table(spark, rows):
    return spark.createDataFrame([(i, v, None if n % 5 == 0 else n % 3, 7, "x") for n, (i, v) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    made = (rng.standard_normal((300, 8)) * [3, 2, 1, 1, .5, .5, .1, .1]).astype("float32").tolist()
    kept = [*enumerate(made), (400, made[3]), (400, made[3]), (401, [0.0] * 8), (None, made[7])]
    return kept, [*kept, *[(500 + i, v) for i, v in enumerate(ODD)]]


def whole(kept):
    return [(i, [math.floor(256 * x) for x in v]) for i, v in kept]


def plain_codes(kept, parts, size, rounds):
    """Codebooks and, for each vector, its entries and error, by comparing with every entry."""
    def split(v):
        return [tuple(v[p * len(v) // parts:(p + 1) * len(v) // parts]) for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))
    data = [(i, split(v)) for i, v in whole(kept)]
    first = sorted(data, key=lambda row: (row[0] is None, row[0], row[1]))[:size]
    books = [[v[p] for _, v in first] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in data:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for e, own in members.items():
                book[e] = tuple(sum(x) // len(own) for x in zip(*own))
    return books, [(i, *zip(*[nearest(part, book) for part, book in zip(v, books)])) for i, v in data]


@pytest.mark.parametrize("parts,size", [(4, 16), (2, 64), (8, 7), (1, 256)])
def test_codes_equal_a_full_comparison(spark, rows, parts, size):
    kept, every = rows
    data = stored(spark, vectors.whole_vectors(table(spark, every), "vec_id", "embedding", 256, parts), "v")
    books = vector_codes.learn(data.repartition(5), parts, size)
    plain, coded = plain_codes(kept, parts, size, 2)
    assert books.entries.tolist() == [[list(entry) for entry in book] for book in plain]
    text = ",".join(str(x) for book in plain for entry in book for x in entry)
    assert books.digest() == hashlib.sha256(text.encode()).hexdigest()
    found = vector_codes.encode(data, books)
    assert found.columns == ["id", "label", "code", "error"]
    key = lambda row: (str(row[0]), row[1])
    assert sorted(((r["id"], tuple(r["code"]), r["error"]) for r in found.collect()), key=key) == sorted(
        ((i, entries, sum(error)) for i, error, entries in coded), key=key)


def test_codes_of_few_or_no_vectors(spark):
    few = vectors.whole_vectors(table(spark, [(2, [1.0, 2.0]), (1, [1.0, 2.0])]), "vec_id", "embedding", 256, 2)
    books = vector_codes.learn(few, 2)
    assert books.entries.tolist() == [[[256], [256]], [[512], [512]]]
    assert [(tuple(r["code"]), r["error"]) for r in vector_codes.encode(few, books).collect()] == [((0, 0), 0)] * 2
    assert books.decode(np.array([[1, 0]])).tolist() == [[256, 512]]
    assert vector_codes.learn(few.limit(0), 2) is None


def test_eigenvalue_counts_and_components():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 9, 40]:
        for rank in {1, size}:
            half = rng.standard_normal((size, rank))
            matrix = half @ half.T
            values = np.linalg.eigvalsh(matrix)[::-1]
            for bound in rng.uniform(-1, values[0] * 1.1, 20):
                assert whitening.count_above(matrix, bound) == (values > bound).sum()
            found, vector = whitening.leading_components(matrix, 4)
            assert len(found) == min(4, rank)
            assert found == pytest.approx(values[:len(found)], rel=1e-10)
            assert np.abs(matrix @ vector.T - vector.T * found).max() < 1e-12 * values[0] * size
            assert vector @ vector.T == pytest.approx(np.eye(len(found)), abs=1e-12)


def test_equal_and_nearly_equal_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    for values in ([5, 5, 5, 2, 1, 0], [5, 5 - 1e-9, 3, 3, 3, 3], [1, 1, 1, 1, 1, 1]):
        matrix = turn @ np.diag(np.array(values, float)) @ turn.T
        found, vector = whitening.leading_components((matrix + matrix.T) / 2, 4)
        assert found == pytest.approx(values[:4], rel=1e-12)
        assert vector @ vector.T == pytest.approx(np.eye(4), abs=1e-12)
    assert len(whitening.leading_components(np.zeros((3, 3)), 4)[0]) == 0


def test_whitening_equals_a_full_decomposition(spark, rows):
    kept, every = rows
    found, fitted = whitening.whiten(spark, table(spark, every).repartition(4))
    distinct = np.array(sorted({tuple(v) for _, v in whole(kept)}))
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, vector = np.linalg.eigh(centred.T @ centred / n)
    assert (fitted.n, fitted.sums.tolist()) == (n, sums.tolist())
    assert fitted.eigenvalues == pytest.approx(values[::-1][:4], rel=1e-12)
    assert fitted.variance == pytest.approx(values.sum())
    assert fitted.identity_error < 1e-12
    projected = {}
    for i, v in whole(kept):
        white = (np.array(v) - sums / n) @ vector[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        projected.setdefault(i, (sum((n * x - s) ** 2 for x, s in zip(v, sums.tolist())), np.abs(white)))
    result = found.collect()
    assert len(result) == len(kept)
    for r in result:
        deviation, white = projected[r["vec_id"]]
        assert r["deviation"] == deviation
        assert np.abs(r["whitened"]) == pytest.approx(white, abs=1e-9)


def test_whitening_of_equal_or_no_vectors(spark):
    same, fitted = whitening.whiten(spark, table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [tuple(r) for r in same.collect()] == [(1, 0, []), (2, 0, [])] and fitted.n == 1
    none, fitted = whitening.whiten(spark, table(spark, [(1, None)]))
    assert none.collect() == [] and fitted is None
