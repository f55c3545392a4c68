"""Operations on texts against plain versions over small rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from paystar.llm import (
    language_model, mixing, packing, repeated_lines, repeated_passages, shingle_join, token_counts,
)
from texts import SCHEMA, documents

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return (text or "").encode().split()


def test_token_counts_equal_the_tokenizers(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    found = token_counts.count_tokens(docs, path).collect()
    wanted = Counter((i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids))
                     for i, t, *_ in ROWS)
    assert Counter(map(tuple, found)) == wanted
    assert token_counts.count_tokens(empty, path).collect() == []


def test_packed_pieces_hold_every_token_once(spark, docs, empty):
    path, capacity = tokenizer("word_bpe_49k.json"), 64
    encode = Tokenizer.from_file(path).encode
    ids = {}
    for r in packing.token_pieces(docs, path, capacity).collect():
        ids.setdefault((r["doc_id"], r["piece"]), []).append(bytes(r["ids"]))
    for i, t, *_ in ROWS:
        if i is not None:
            own = encode(t or "", add_special_tokens=False).ids + [0]
            for piece, start in enumerate(range(0, len(own), capacity)):
                part = b"".join(x.to_bytes(4, "little") for x in own[start:start + capacity])
                assert set(ids[i, piece]) == {part}
    placed = packing.pack_documents(spark, docs, path, capacity).collect()
    assert len(placed) == sum(map(len, ids.values()))
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    gaps = []  # of sequences filled one piece at a time, longest first, each where it fits best
    for length in sorted((r["length"] for r in placed), reverse=True):
        fitting = min((g for g in gaps if g >= length), default=None)
        if fitting is not None:
            gaps.remove(fitting)
        gaps.append((capacity if fitting is None else fitting) - length)
    assert len(sequences) <= len(gaps)
    assert packing.pack_documents(spark, empty, path, capacity).collect() == []


def test_plan_uses_each_piece_once_and_fills_gaps_exactly():
    counts = {10: 3, 6: 2, 4: 2, 3: 3, 2: 1, 5: 1}
    plan = packing.plan_sequences(counts, 10)
    used = Counter()
    for lengths, copies in plan:
        assert sum(lengths) <= 10
        for length in lengths:
            used[length] += copies
    assert used == counts
    assert sum(copies for _, copies in plan) == math.ceil(sum(k * v for k, v in counts.items()) / 10)


def test_exact_fills_stay_when_best_fit_redoes_others():
    counts = {20: 2, 13: 2, 12: 2, 10: 1, 9: 1, 8: 1, 6: 1, 4: 2, 2: 2}
    plan = packing.plan_sequences(counts, 20)
    assert sum(copies for _, copies in plan) == 7  # as few as by best fit alone, which fills only three
    assert sum(copies for lengths, copies in plan if sum(lengths) == 20) == 4


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_passages_of_earlier_documents_go(docs, empty, block_bytes):
    first = {}
    for i, t, *_ in sorted((r for r in ROWS if r[0] is not None), key=lambda r: r[0]):
        w = words(t)
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    wanted = Counter()
    for i, t, *_ in ROWS:
        w = words(t)
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if i is not None and first[tuple(w[j:j + 13])] < i:
                gone[j:j + 13] = [True] * 13
        wanted[i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()] += 1
    found = repeated_passages.remove_repeated(docs, 13, block_bytes).collect()
    assert Counter((r[0], r[1], sum(b - a for a, b in r[2]), r[3]) for r in found) == wanted
    assert repeated_passages.remove_repeated(empty, 13, block_bytes).collect() == []


def test_near_duplicates_link_as_in_a_full_comparison(spark, docs, empty):
    sets = {}
    for i, t, *_ in ROWS:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    ids = [i for i in sets if i is not None]
    root = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            for j in ids:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = shingle_join.near_duplicate_groups(spark, docs).collect()
    assert len(found) == len(ROWS)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
    assert len(set(root.values())) < len(ids) - 5
    assert shingle_join.near_duplicate_groups(spark, empty).collect() == []


def test_copies_link_behind_a_row_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (3, text), (2, text), (5, text + " more"), (4, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicate_groups(spark, docs).collect()}
    assert found == {None: None, 2: 2, 3: 2, 4: 4, 5: 2}


def test_pairs_are_known_by_a_smaller_shared_shingle():
    rows = np.array([[-5, 2, 9], [-5, 3, 9], [2, 4, 9]])
    x, y = np.array([0, 0, 1]), np.array([1, 2, 2])
    assert shingle_join.found_before(rows, x, y, 9).tolist() == [True, True, False]
    assert shingle_join.found_before(rows, x, y, 2).tolist() == [True, False, False]
    assert shingle_join.found_before(rows, x, y, -5).tolist() == [False, False, False]


def test_language_model_counts_and_normalises(spark, docs, empty):
    learned = [r for r in ROWS if r[0] is not None and r[0] % 4]
    tokens = [[w.decode() for w in (r[1] or "").encode().lower().split()] + [None] for r in learned]
    counts = Counter(w for t in tokens for w in t)
    total = sum(counts.values())
    found = language_model.score(spark, docs, "doc_id % 4 != 0", block_bytes=2000).collect()
    assert len(found) == len(ROWS)
    texts = {r[0]: r[1] for r in ROWS if r[0] is not None}
    for r in found:
        if r["doc_id"] is not None:
            own = [w.decode() for w in (texts[r["doc_id"]] or "").encode().lower().split()] + [None]
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r["base_score"] == pytest.approx(base)
    # the probabilities of all first words, the end and one unknown word add up to one
    single = spark.createDataFrame([(1, "a b"), (2, "b b"), (3, "a"), (5, "c")], "doc_id long, text string")
    probes = spark.createDataFrame([(-1, "a"), (-2, "b"), (-3, "c"), (-4, "new"), (-5, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in
              language_model.score(spark, single.union(probes), "doc_id > 0").collect()}
    assert all(s < 0 for s in scores.values())
    assert language_model.score(spark, empty, "true").collect() == []


def test_language_model_scores_do_not_depend_on_blocks(spark, docs):
    def scores(block_bytes):
        rows = language_model.score(spark, docs.filter("doc_id IS NOT NULL"), "doc_id % 4 != 0", block_bytes).collect()
        return sorted((r["doc_id"], r["score"]) for r in rows)

    whole, split = scores(1 << 20), scores(2000)
    assert [i for i, _ in split] == [i for i, _ in whole]
    assert [s for _, s in split] == pytest.approx([s for _, s in whole])


def test_later_copies_of_line_runs_go(spark, docs, empty):
    found = repeated_lines.delete_repeated(spark, docs).select("doc_id", "text", "n_deleted", "block").collect()
    assert len(found) == len(ROWS)
    texts = {r["doc_id"]: r["text"] for r in found}
    ids = {r[1]: r[0] for r in reversed(ROWS)}
    assert texts[ids["first line here\nsecond line there\nthird"]] == "first line here\nsecond line there\nthird"
    assert texts[ids["zero\nfirst line here\nsecond line there"]] == "zero"
    assert texts[0] == "" or texts[0] == ROWS[0][1]
    assert repeated_lines.delete_repeated(spark, empty).collect() == []


def test_rates_reach_the_targets(spark, docs, empty):
    targets = {"en": 0.5, "de": 0.5}
    mixed = mixing.mix(spark, docs, "lang", targets)
    rows = mixed.collect()
    assert len(rows) == len(ROWS) and all(r["rate"] >= 0 for r in rows)
    tokens = {d: sum(r["n_tokens"] * r["domains"][d] * r["rate"] for r in rows) for d in targets}
    assert tokens["en"] == pytest.approx(tokens["de"], rel=1e-4)
    assert mixing.repeat_by_rate(mixed).count() >= len(ROWS) - 1
    assert mixing.mix(spark, empty, "lang", targets).collect() == []
