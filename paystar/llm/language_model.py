"""A bigram language model by deleted interpolation.

A token's probability mixes its maximum-likelihood estimates after the token
before it and on its own with an equal share for each known word and one unknown
one. How much each counts depends on how often the context was seen: contexts fall
into buckets by frequency, and each bucket has weights of its own. These are
learned by expectation-maximisation on held-out counts: every learning document is
held out in turn, by taking its own counts from those of the corpus.

Tokens are words, with A-Z in lower case, and one end for each document, which is
also the context of its first word. Counts cover all learning documents; each block
of documents gets the counts of the n-grams that it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import exchange, text
from paystar.llm.storage import stored

END = np.uint64(0x5851F42D4C957F2D)
CONTEXTS = 24  # buckets of contexts: unseen, seen once, 2 to 3 times, 4 to 7 times, ...
BINS = 128  # of a probability in the table of held-out counts, four to each halving
ROUNDS = 60
_SHIFT = np.uint64(0x2545F4914F6CDD1D)


@dataclass
class Tokens:
    """All tokens of some documents: hashes of the token and of it with its context
    (odd for single tokens, even for pairs), and the document of each."""
    single: np.ndarray
    pair: np.ndarray
    document: np.ndarray
    first: np.ndarray  # each document's first token


def _tokens(part: text.TextSlice) -> Tokens:
    data = text.LOWER[part.data]
    words = text.words(part)
    hashes = np.insert(text.hash_spans(data, words.starts, words.ends), words.of[1:], END)
    counts = np.diff(words.of) + 1
    first = np.cumsum(counts) - counts
    before = np.append(END, hashes[:-1])
    before[first] = END
    pair = text.mix(before * _SHIFT + hashes)
    one = np.uint64(1)
    return Tokens(hashes | one, pair & ~one, np.repeat(np.arange(len(counts)), counts), first)


def _describe(rows: pa.RecordBatch, part: text.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = _tokens(part)
    learn = rows.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)[tokens.document]
    return (np.concatenate([tokens.single, tokens.pair]), np.concatenate([learn, learn]),
            np.concatenate([tokens.document, tokens.document]))


def _totals(hashes: np.ndarray, counts: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Corpus counts, and how many learning tokens there are, in all and different ones."""
    start = exchange.runs_of(hashes)
    total = np.add.reduceat(counts, start)
    single = (hashes[start] & np.uint64(1)) == 1
    return (np.repeat(total, np.diff(np.append(start, len(hashes)))),
            [int(total[single].sum()), int((total[single] > 0).sum())])


@dataclass
class _Counts:
    """For every token of a block: corpus counts of it, of it after its context, and of
    the context, and what the token's own document contributes to each."""
    token: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    own: tuple[np.ndarray, np.ndarray, np.ndarray] | None


def _block_counts(tokens: Tokens, facts: np.ndarray, learn: np.ndarray | None = None) -> _Counts:
    """``facts`` has the corpus counts of the block's n-grams in ascending order. With
    ``learn`` (which documents the model learns from), own counts are found too."""
    n = len(tokens.single)

    def before(count: np.ndarray) -> np.ndarray:
        context = np.append(0, count[:-1])
        context[tokens.first] = count[np.append(tokens.first[1:], n) - 1]
        return context

    def own(keys: np.ndarray) -> np.ndarray:
        salt = text.mix(tokens.document.astype(np.uint64) + _SHIFT)
        _, place, counts = np.unique(keys ^ salt, return_inverse=True, return_counts=True)
        return counts[place] * learn[tokens.document]

    place = np.unique(np.concatenate([tokens.single, tokens.pair]), return_inverse=True)[1]
    single, pair = facts[place[:n]].astype(float), facts[place[n:]].astype(float)
    if learn is None:
        return _Counts(single, pair, before(single), None)
    own_single = own(tokens.single)
    return _Counts(single, pair, before(single), (own_single, own(tokens.pair), before(own_single)))


def _share(count: np.ndarray, of: np.ndarray) -> np.ndarray:
    return np.divide(count, of, out=np.zeros(len(count)), where=of > 0)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context)[1], CONTEXTS - 1)


def _bin(probability: np.ndarray) -> np.ndarray:
    """0 for none, then the number of quarter halvings below 1, from 1."""
    with np.errstate(divide="ignore"):
        steps = np.minimum(-4 * np.log2(probability), BINS - 2)
    return np.where(probability > 0, 1 + steps, 0).astype(np.int64)


def learn_weights(table: dict[int, int], words: int) -> np.ndarray:
    """Weights (contexts x [pair, token, equal share]) by expectation-maximisation.

    ``table`` holds held-out tokens by context bucket and binned estimates. A bucket
    without any takes the weights of all tokens together.
    """
    keys, n = np.array([*table.keys()], np.int64), np.array([*table.values()], float)
    bins = np.stack([keys // BINS % BINS, keys % BINS], 1)
    parts = np.column_stack([np.where(bins > 0, 2.0 ** (-(bins - 0.5) / 4), 0), np.full(len(keys), 1 / (words + 1))])

    def fit(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(ROUNDS):
            mixed = parts[rows] * weights
            weights = ((mixed / mixed.sum(1, keepdims=True)) * n[rows, None]).sum(0) + 1e-3 * start
            weights = weights / weights.sum()
        return weights

    overall = fit(np.arange(len(keys)), np.full(3, 1 / 3)) if len(keys) else np.full(3, 1 / 3)
    bucket = keys // BINS ** 2
    return np.stack([fit(np.flatnonzero(bucket == b), overall) if (bucket == b).any() else overall
                     for b in range(CONTEXTS)])


def _join(parts: list[Tokens]) -> Tokens:
    """The tokens of several slices as one, with documents numbered on."""
    documents = np.cumsum([0] + [len(p.first) for p in parts])
    tokens = np.cumsum([0] + [len(p.single) for p in parts])
    return Tokens(*(np.concatenate(x) for x in (
        [p.single for p in parts], [p.pair for p in parts],
        [p.document + d for p, d in zip(parts, documents)], [p.first + t for p, t in zip(parts, tokens)])))


def _on_tokens(work: Callable[[pa.Table, Tokens, np.ndarray, np.ndarray], pa.Table], empty: pa.Schema
               ) -> Callable[[pa.Table, np.ndarray], pa.Table]:
    def run(rows: pa.Table, facts: np.ndarray) -> pa.Table:
        if not rows.num_rows:
            return empty.empty_table()
        tokens = _join([_tokens(part) for part in text.slices(rows["text"])])
        return work(rows, tokens, rows["learn"].to_numpy().astype(bool), facts)
    return run


def score(spark: SparkSession, docs: DataFrame, learn: str, block_bytes: int = exchange.BLOCK_BYTES) -> DataFrame:
    """Score every text with a model of the documents where ``learn`` (SQL) holds.

    Returns doc_id, ``learned`` (whether the model learned from it), ``n_tokens``,
    ``n_known`` (tokens that learning documents hold), ``train_tokens``, ``base_score``
    (add-one single-token log10 probability) and ``score`` (the model's). A null text
    counts as empty: one end. All rows are scored, repeated ones and those without an
    id too; without learning documents every word is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    blocks = exchange.plan_blocks(rows, block_bytes)
    told = stored(spark, exchange.answers(rows, blocks, _describe, _totals), "ngram-counts")
    numbers = exchange.whole_numbers(told)
    total, words = (int(x) for x in numbers) if len(numbers) else (0, 0)

    def hold_out(_: pa.Table, tokens: Tokens, learn: np.ndarray, facts: np.ndarray) -> pa.Table:
        counts = _block_counts(tokens, facts, learn)
        single, pair, context = (a - b for a, b in zip((counts.token, counts.pair, counts.context), counts.own))
        size = np.bincount(tokens.document)[tokens.document]
        key = (_bucket(context) * BINS + _bin(_share(pair, context))) * BINS + _bin(_share(single, total - size))
        keys, n = np.unique(key[learn[tokens.document]], return_counts=True)
        return pa.table({"key": keys, "n": n})

    held = exchange.with_answers(rows, blocks, told, _on_tokens(
        hold_out, pa.schema([("key", pa.int64()), ("n", pa.int64())])), "key long, n long")
    # at most CONTEXTS * BINS * BINS rows, whatever the size of the corpus
    weights = learn_weights({r["key"]: r["n"] for r in held.groupBy("key").agg(F.sum("n").alias("n")).collect()}, words)

    def evaluate(table: pa.Table, tokens: Tokens, learn: np.ndarray, facts: np.ndarray) -> pa.Table:
        counts = _block_counts(tokens, facts)
        weight = weights[_bucket(counts.context)]
        mixed = (weight[:, 0] * _share(counts.pair, counts.context)
                 + weight[:, 1] * counts.token / max(total, 1) + weight[:, 2] / (words + 1))
        unseen = 1 - np.where(counts.context > 0, 0, weight[:, 0]) - (0 if total else weight[:, 1])
        base = np.log10((counts.token + 1) / (total + words + 1))
        n = len(learn)
        return pa.table({
            "doc_id": table["doc_id"], "learned": table["learn"],
            "n_tokens": np.bincount(tokens.document, minlength=n),
            "n_known": np.bincount(tokens.document, counts.token > 0, n).astype(np.int64),
            "train_tokens": np.full(n, total), "base_score": np.bincount(tokens.document, base, n),
            "score": np.bincount(tokens.document, np.log10(mixed / unseen), n)})

    fields = [("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
              ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    return exchange.with_answers(
        rows, blocks, told, _on_tokens(evaluate, pa.schema(fields)),
        "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
