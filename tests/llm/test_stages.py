"""Stages of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from paystar.llm import mixing, queries, stages
from texts import sentence


def test_near_copies_are_told_by_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [*words]
    changed[30] = changed[60] = "new"  # 86 of 106 runs of five words are shared, 89 of 105 of four
    other = [*changed]
    other[80] = "newer"  # too far from the first text, but near the second
    apart = [*words]
    apart[20] = apart[45] = apart[70] = "else"
    texts = [(1, words), (2, changed), (3, other), (4, apart)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    kept = stages.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 4]


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    copied, own = (" ".join(f"{x}{i}" for i in range(50)) for x in "ab")
    rows = [(1, copied, 7), (2, copied, 8), (2, own, 9), (2, own, 9), (3, copied, 5), (4, None, 1), (4, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    kept = stages.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[5], rows[6]], key=str)


def test_mixing_keeps_every_document(spark):
    # mixed letters, so that no text belongs to one language alone
    texts = [("en", "what week why how") if i % 4 else ("de", "größe über week quiz äöü") for i in range(400)]
    rows = [(i, f"{text} {'wk' * (i % 7)} {'ö' * (i % 5)}", lang) for i, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = stages.mix_to_targets(spark, docs, "").collect()
    assert {r["doc_id"] for r in mixed} == set(range(400))
    targets = queries.LANGUAGE_TARGETS
    rated = mixing.mix(spark, docs, "lang", targets, least=1.0).collect()
    tokens = {d: sum(r["n_tokens"] * r["domains"][d] * r["rate"] for r in rated) for d in ("en", "de")}
    assert min(r["rate"] for r in rated) >= 1
    assert tokens["en"] / tokens["de"] == pytest.approx(targets["en"] / targets["de"], rel=1e-3)


OWN = "doc_id long, text string, lang string, n_chars int, score string, n_lines string, n_deleted int, rate string, domains int"


def rows_of(texts):
    return [(i, text, "en", len(text or ""), "a", "b", 3, "c", 4) for i, text in enumerate(texts)]


def test_lines_are_deleted_and_own_columns_stay(spark):
    texts = ["first line of all\nsecond one of them", "own words\nfirst line of all", "first line of all", None, ""]
    kept = stages.delete_repeated_lines(spark, spark.createDataFrame(rows_of(texts), OWN), "").collect()
    wanted = rows_of(texts)
    wanted[1] = (1, "own words", "en", 9, *wanted[1][4:])
    del wanted[2]  # nothing is left of it
    assert sorted(map(tuple, kept)) == wanted


def test_stages_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(6)  # texts and labels are made up for the test
    good = [sentence(rng, 40) for _ in range(120)]
    bad = [sentence(rng, 40).upper().replace(" ", "!! ") for _ in range(60)]
    docs = spark.createDataFrame(rows_of([*good, *bad, good[0], good[1] + " more"]), OWN)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120)) for i in range(0, 180)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = stages.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.where("doc_id < 120 OR doc_id >= 180").collect()}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(120))
    filled = {}
    for r in packed:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= queries.SEQUENCE_TOKENS
