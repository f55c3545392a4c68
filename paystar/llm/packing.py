"""Packing documents into training sequences of fixed capacity.

Documents become pieces of at most ``capacity`` tokens. How pieces combine is
decided on the number of pieces of each length alone, a table of at most
``capacity`` rows whatever the size of the corpus. From the longest length down,
the gap a piece leaves is looked up among the sums of one, two or three other
lengths, and combinations that fill it exactly are used as often as their counts
allow; what remains is placed by best fit. Spark then deals the pieces to the
places of the plan by their number within their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.llm import text, vocabulary
from paystar.llm.storage import stored

#: Shares of the exact fills that a plan keeps, in the order in which they are tried.
KEPT_FILLS = [1, 7 / 8, 3 / 4, 5 / 8, 1 / 2, 3 / 8, 1 / 4, 1 / 8, 1 / 16, 1 / 32, 1 / 64]
PIECES = "piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids followed by ``end_id``, cut after every ``capacity`` ids.

    Returns the id, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). ``tokenizer_path`` is a
    ``tokenizers`` JSON file that drops white space. A null text counts as empty and
    gives one piece holding ``end_id``; repeated rows and null ids are kept.
    """
    tokenizer = vocabulary.read_tokenizer(tokenizer_path)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"{id_column} {rows.schema['id'].dataType.simpleString()}, {PIECES}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.piece_encoder(tokenizer)
        for batch in batches:
            for part in text.slices(batch.column("text")):
                yield _cut(batch.column("id").slice(part.first, part.last - part.first),
                           *_document_ids(encoder, part, end_id), capacity, id_column)
        encoder.clear()

    return rows.mapInArrow(encode, schema)


def _document_ids(encoder: vocabulary.PieceEncoder, part: text.TextSlice,
                  end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a slice's documents, each with its end, and each document's count."""
    data = part.data
    if b"<|" not in data.tobytes():  # special tokens are known by their exact letters
        data = text.LOWER[data]
    words = text.words(part, text.marks_after_letters(data[:-8]))
    ids, lengths = encoder.encode(data, words.starts, words.ends)
    ends = np.append(0, np.cumsum(lengths))[words.of[1:]]
    return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def _cut(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int,
         id_column: str) -> pa.RecordBatch:
    pieces = -(-counts // capacity)
    owner = np.repeat(np.arange(len(counts)), pieces)
    piece = text.spans_to_ranges(np.zeros(len(counts), np.int64), pieces)
    start = piece * capacity
    length = np.minimum(counts[owner] - start, capacity)
    ends = np.append(0, np.cumsum(length)).astype(np.int32) * 4
    content = pa.Array.from_buffers(pa.binary(), len(owner),
                                    [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
         pa.array(length), content], [id_column, "piece", "start", "length", "ids"])


@dataclass
class _Lengths:
    """How many pieces of each length are left, and the plan made so far."""
    capacity: int
    left: np.ndarray
    plan: list[tuple[tuple[int, ...], int]] = field(default_factory=list)

    def use(self, lengths: tuple[int, ...]) -> bool:
        """Make as many sequences of exactly these lengths as there are pieces for."""
        kinds, times = np.unique(lengths, return_counts=True)
        copies = int((self.left[kinds] // times).min())
        if copies:
            self.left[kinds] -= copies * times
            self.plan.append((lengths, copies))
        return copies > 0

    def pair(self, total: int, other: tuple[int, ...]) -> tuple[int, ...] | None:
        """Two available lengths of this sum beside ``other``, the larger as large as possible."""
        high = np.arange(total - 1, (total - 1) // 2, -1)
        for a in high[(self.left[high] > 0) & (self.left[total - high] > 0)].tolist():
            chosen = (*other, a, total - a)
            if all(self.left[x] >= chosen.count(x) for x in chosen):
                return chosen
        return None

    def fill_exactly(self, length: int) -> None:
        """Use combinations of one, two or three lengths that fill the gap beside ``length``."""
        gap = self.capacity - length
        if gap == 0:
            self.use((length,))
            return
        self.use((length, gap))
        while self.left[length] and (found := self.pair(gap, (length,))):
            self.use(found)
        present = (self.left[:gap] > 0).astype(float)
        size = 1 << (2 * gap).bit_length()
        pair_sums = np.fft.irfft(np.fft.rfft(present, size) ** 2, size)[:gap] > 0.5
        for third in range(gap - 2, 0, -1):
            if not self.left[length]:
                return
            while (self.left[length] and self.left[third] and pair_sums[gap - third]
                   and (found := self.pair(gap - third, (length, third)))):
                self.use(found)

    def fit_rest(self) -> None:
        """Place what is left, longest first, into the smallest gap that holds it."""
        open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}
        gaps = np.zeros(self.capacity + 1, bool)
        for length in np.flatnonzero(self.left)[::-1].tolist():
            todo, self.left[length] = int(self.left[length]), 0
            while todo:
                fitting = np.flatnonzero(gaps[length:])
                if len(fitting):
                    gap = length + int(fitting[0])
                    lengths, copies = open_at[gap].pop()
                    gaps[gap] = bool(open_at[gap])
                    each = min(gap // length, max(todo // copies, 1))
                else:
                    gap, lengths = self.capacity, ()
                    each = min(gap // length, todo)
                    copies = todo // each
                used = min(copies, todo // each)
                if used < copies and len(fitting):
                    open_at[gap].append((lengths, copies - used))
                    gaps[gap] = True
                todo -= used * each
                rest = gap - each * length
                open_at.setdefault(rest, []).append((lengths + (length,) * each, used))
                gaps[rest] = rest > 0
        self.plan += [entry for group in open_at.values() for entry in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths with the number of sequences made of each.

    ``counts`` gives the number of pieces of each length from 1 to ``capacity``;
    the plan uses every piece once and no sequence exceeds ``capacity``. With few
    pieces, filling some gaps exactly can leave others badly filled. Then best fit also
    gets the pieces of the exact fills made last; as few of these as help are redone.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    fewest = -(-int(left @ np.arange(capacity + 1)) // capacity)
    exact = _Lengths(capacity, left)
    for length in range(capacity, capacity // 4, -1):
        if exact.left[length]:
            exact.fill_exactly(length)
    best, sequences = [], None
    for share in KEPT_FILLS:
        kept = math.ceil(len(exact.plan) * share)
        state = _Lengths(capacity, exact.left.copy(), exact.plan[:kept])
        for lengths, copies in exact.plan[kept:]:
            np.add.at(state.left, list(lengths), copies)
        state.fit_rest()
        found = sum(copies for _, copies in state.plan)
        if sequences is None or found < sequences:
            best, sequences = state.plan, found
        if sequences == fewest:
            break
    return best


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, order_by: list[str]) -> DataFrame:
    """Give every row of ``pieces`` (with its ``length``, 1 to ``capacity``) a place.

    Adds ``sequence_id`` and ``offset``; the places of a sequence follow each other
    without gaps from 0. ``pieces`` is read twice and should come from stored data.
    ``order_by`` names columns that tell rows apart; rows alike in them are
    interchangeable. An empty input gives an empty result.
    """
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*order_by), F.lit(shares)))
    sizes = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    slots, used, sequences = [], dict.fromkeys(counts, 0), 0
    for lengths, copies in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + copies, sequences, offset))
            used[length] += copies
            offset += length
        sequences += copies
    places = spark.createDataFrame(slots, "length long, _from long, _to long, _sequence long, offset long")

    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_share").orderBy(*order_by)
    numbered = (dealt.withColumn("_row", F.row_number().over(within) - 1)
                .join(firsts, ["length", "_share"])
                .withColumn("_row", F.col("_first") + F.col("_row")))
    # the plan has at most a few rows for each length, so its size is bounded by the capacity
    placed = numbered.join(F.broadcast(places.withColumnRenamed("length", "_length")),
                           (F.col("length") == F.col("_length"))
                           & (F.col("_row") >= F.col("_from")) & (F.col("_row") < F.col("_to")))
    return placed.select(*pieces.columns,
                         (F.col("_sequence") + F.col("_row") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pack whole documents; one row per piece with its place and the CRC-32 of its ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Texts are
    encoded once; the pieces' descriptions are stored and packed from there.
    """
    pieces = stored(spark, token_pieces(docs, tokenizer_path, capacity)
                    .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(spark, pieces, capacity, ["doc_id", "piece", "ids_crc32"])
