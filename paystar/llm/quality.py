"""A text-quality classifier: support vectors over features scaled by naive Bayes.

A document is described by which n-grams it holds: triples of neighbouring bytes
(hashed), and runs of three words by which of them repeat an earlier one. Each
indicator is scaled by the log ratio of its frequency in good and in bad
documents; a linear hinge-loss model on the scaled indicators is fitted by dual
coordinate descent, and its margins are turned into probabilities by a logistic
curve fitted on documents that the first model did not see.

The model is fitted on a bounded number of labelled documents and is small; it
scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paystar.llm import text

DIMENSIONS = 1 << 13
WORD_PATTERNS = 64
MAX_TRAINING_ROWS = 8000
ACCEPTED_FROM = 0.3
PASSES = 20
COST = 0.01


@dataclass(frozen=True)
class QualityModel:
    """``score = 1 / (1 + exp(-(slope * margin + shift)))`` with a weight for each n-gram."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, indicators: np.ndarray) -> np.ndarray:
        margin = indicators.astype(np.float32) @ self.weights.astype(np.float32) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin.astype(float) + self.shift, -30, 30)))


def indicators(part: text.TextSlice) -> np.ndarray:
    """Which n-grams each document of a slice holds (documents x DIMENSIONS)."""
    documents = len(part.offsets) - 1
    found = np.zeros((documents, DIMENSIONS), bool)
    data = part.data[:-8]
    if len(data) >= 3:
        code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
        code = (code * np.uint32(2654435761)) >> np.uint32(8)
        row = np.repeat(np.arange(documents, dtype=np.int64) * DIMENSIONS, np.diff(part.offsets))
        place = row[:-2] + WORD_PATTERNS + code % np.uint32(DIMENSIONS - WORD_PATTERNS)
        found.reshape(-1)[place[row[:-2] == row[2:]]] = True
    words = text.words(part)
    hashes = text.hash_spans(part.data, words.starts, words.ends)
    if len(hashes) > 4:
        one = np.append(False, hashes[1:] == hashes[:-1])
        two = np.append([False, False], hashes[2:] == hashes[:-2])
        symbol = one + 2 * two
        run = symbol[:-2] + 4 * symbol[1:-1] + 16 * symbol[2:]
        owner = np.repeat(np.arange(documents), np.diff(words.of))
        inside = owner[:-2] == owner[2:]
        found[owner[:-2][inside], run[inside]] = True
    return found


def _descend(rows: list[np.ndarray], ratio: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent, on indicators scaled by ``ratio``.

    Each document's scaled features are brought to length one, so that long
    documents do not outweigh short ones in the updates.
    """
    square = [float(ratio[r] @ ratio[r]) + 1 for r in rows]
    share = {y: len(label) / (2 * max((label == y).sum(), 1)) for y in (-1, 1)}
    limit = np.array([COST * share[y] for y in label.tolist()])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(DIMENSIONS), 0.0
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)).tolist():
            y, r = label[i], rows[i]
            v = ratio[r]
            slope = y * (float(weights[r] @ v) + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[r] += step * v
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def fit(found: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the classifier on indicators (documents x DIMENSIONS) and labels (1 good, 0 bad).

    With labels of one kind only, every text gets the smoothed share of good ones.
    """
    counts = np.array([(good == 0).sum(), (good == 1).sum()], float)
    prior = (counts[1] + 1) / (counts.sum() + 2)
    if min(counts) < 2:
        return QualityModel(np.zeros(DIMENSIONS), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    in_good, in_bad = (1 + found[good == y].sum(0, dtype=float) for y in (1, 0))
    ratio = np.log(in_good / (counts[1] + 2)) - np.log(in_bad / (counts[0] + 2))
    rows = [np.flatnonzero(x).astype(np.int16) for x in found]  # the driver holds these, so they are kept small
    label = np.where(good == 1, 1, -1)

    unseen = np.arange(len(rows)) % 4 == 0  # rows come in random order
    kept = np.flatnonzero(~unseen)
    weights, bias = _descend([rows[i] for i in kept], ratio, label[kept])
    margin = np.array([weights[rows[i]].sum() for i in np.flatnonzero(unseen)]) + bias
    slope, shift = _logistic(margin, good[unseen].astype(float))
    return QualityModel(*_descend(rows, ratio, label), slope, shift)


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the outcomes, by Newton steps."""
    scale = float(np.abs(margin).mean()) or 1.0
    x = np.stack([margin / scale, np.ones_like(margin)], 1)
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (curve - [1.0, 0.0]))
    return max(float(curve[0]), 0.0) / scale, float(curve[1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows with anything else, or
    without an id, are left out). Documents are found by doc_id; the chosen ids are
    few enough to broadcast. An id labelled both ways counts as bad.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "text", "quality"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column("text")):
                bits = np.packbits(indicators(part), axis=1)
                rows = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("quality").cast(pa.int32()),
                     pa.array([x.tobytes() for x in bits], pa.binary())], ["doc_id", "quality", "bits"])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, quality int, bits binary"
    found = (texts.mapInArrow(describe, schema).orderBy(F.xxhash64("doc_id"), "doc_id", "bits")
             .limit(max_rows).toArrow())
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(-1, DIMENSIONS // 8)
    return fit(np.unpackbits(bits, axis=1).view(bool), found["quality"].to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (higher: better) for each whole text.

    A null text scores like an empty one. All rows and columns are kept; a column
    of ``docs`` that is already named score is replaced.
    """
    kept = docs.drop("score")
    names = kept.columns
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for part in text.slices(batch.column(names.index("text"))):
                scores[part.first:part.last] = model.scores(indicators(part))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    return kept.mapInArrow(add, schema)
