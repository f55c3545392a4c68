"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class. A class is also a point: its
shingles are hashed into groups, and the counts of the groups are its coordinates.
Two sets can share at most the sum of the smaller coordinates, so nodes of an R-tree
over the points, which hold the largest coordinates below them, rule out most pairs
at once. Only pairs that survive are compared shingle by shingle.

The points are partitioned for the tree by the rarest shingles of each class: similar
sets must share one of those. Pairs within a component that is already connected are
never listed, so large groups of near copies need few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import text
from paystar.llm.components import components
from paystar.llm.exchange import runs_of
from paystar.llm.storage import stored

SHINGLE_WORDS = 4
PERCENT = 85
COORDINATES = 256
RARITY_GROUPS = 1 << 18
RARITY_PARTS = 64
TILE = 2048  # most classes of one shingle that a task compares with as many others
LEAF = 32
SMALLEST = 32  # smallest rare shingles of a class, by which repeated finds of a pair are known


def shingles(part: text.TextSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``n`` words in each document (all words, if fewer), ascending,
    and their documents."""
    words = text.words(part)
    hashes = text.hash_spans(text.LOWER[part.data], words.starts, words.ends)
    counts = np.diff(words.of)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = text.window_hashes(hashes, n)
    whole = owner[:len(found)] == owner[n - 1:] if len(found) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < n))
    own = [text.window_hashes(hashes[words.of[i]:words.of[i + 1]], int(counts[i])) for i in short]
    found, owner = np.concatenate([found[whole], *own]), np.append(owner[:len(found)][whole], short)
    if len(short):
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    _sort_each(found, np.bincount(owner, minlength=len(counts)))
    first = runs_of(found, owner) if len(found) else owner
    return found[first], owner[first]


def _sort_each(values: np.ndarray, count: np.ndarray) -> None:
    """Sort each document's run of ``values`` in place; far faster than one sort by two keys."""
    ends = np.cumsum(count).tolist()
    for start, end in zip([0, *ends], ends):
        values[start:end].sort()


def _class_of(found: np.ndarray, owner: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of each document's shingle set."""
    sums = np.append(np.uint64(0), np.cumsum(text.mix(found ^ text.mix(count[owner].astype(np.uint64)))))
    ends = np.append(0, np.cumsum(count))
    return text.mix((sums[ends[1:]] - sums[ends[:-1]]) ^ count.astype(np.uint64))


def _rarity_group(hashes: np.ndarray) -> np.ndarray:
    return (text.mix(hashes) % np.uint64(RARITY_GROUPS)).astype(np.int64)


def _by_rarity(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Names for shingles that ascend with the rank of their group.

    ``mix`` can be undone and a group has one rank, so different hashes keep different names.
    """
    mixed, groups = text.mix(hashes), np.uint64(RARITY_GROUPS)
    return ranks[(mixed % groups).astype(np.int64)] * np.uint64((1 << 64) // RARITY_GROUPS) + mixed // groups


def _group_sizes(docs: DataFrame, n: int) -> np.ndarray:
    """How many shingles of all documents fall into each of RARITY_GROUPS groups."""
    width = RARITY_GROUPS // RARITY_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_GROUPS, np.int64)
        for batch in batches:
            for part in text.slices(batch.column("text")):
                total += np.bincount(_rarity_group(shingles(part, n)[0]), minlength=RARITY_GROUPS)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(RARITY_PARTS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(-1, width)])],
                ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        return pa.table({"part": table["part"][:1], "counts": [total.tobytes()]})

    rows = (docs.select("text").mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, counts binary").orderBy("part").collect())
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.int64) if rows else np.zeros(RARITY_GROUPS, np.int64)


def least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set must share with any that is similar to it."""
    return -(-size * percent // 100)


def _describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's shingle count, class (a hash of the set), rarest shingles and point.

    Of equal sets in one slice of texts, only the first with a doc_id lists its rarest shingles.
    """
    ranks = np.zeros(RARITY_GROUPS, np.uint64)
    ranks[np.argsort(_group_sizes(docs, n), kind="stable")] = np.arange(RARITY_GROUPS, dtype=np.uint64)
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column("text")):
                found, owner = shingles(part, n)
                documents = part.last - part.first
                count = np.bincount(owner, minlength=documents)
                start = np.cumsum(count) - count
                group = _class_of(found, owner, count)
                names = _by_rarity(found, ranks.value)
                _sort_each(names, count)
                ids = batch.column("doc_id").slice(part.first, documents)
                known, new = np.flatnonzero(ids.is_valid()), np.zeros(documents, bool)
                new[known[np.unique(group[known], return_index=True)[1]]] = True
                wanted = np.where((count > 0) & new, count - least_shared(count, percent) + 1, 0)
                rare = names[text.spans_to_ranges(start, wanted)].view(np.int64)
                point = np.bincount(owner * COORDINATES + (found >> np.uint64(56)).astype(np.int64),
                                    minlength=documents * COORDINATES)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(count),
                    pa.array(group.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted)), pa.int32()), pa.array(rare)),
                    _packed(point.reshape(documents, COORDINATES))],
                    ["doc_id", "n_shingles", "class", "rare", "point"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, class long, rare array<long>, point binary")


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (a, b) whose points allow enough shared shingles."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_points(batch.column(c)) for c in ("left", "right"))
            most = np.minimum(left, right).sum(1)
            fits = 100 * most >= percent * (left.sum(1) + right.sum(1) - most)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    left, right = (classes.select(F.col("class").alias(k), F.col("point").alias(v))
                   for k, v in (("a", "left"), ("b", "right")))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(bound, "a long, b long"))


def _verified(spark: SparkSession, docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int,
              percent: int) -> DataFrame:
    """Those pairs of classes (a, b) whose shingle sets are similar enough."""
    pairs = stored(spark, _possible(pairs, classes, percent), "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    # a stored table tells the planner its size, so few documents are found without a shuffle of all texts
    chosen = stored(spark, classes.join(involved, "class").select("doc_id").distinct(), "involved")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column("text")):
                found, owner = shingles(part, n)
                count = np.bincount(owner, minlength=part.last - part.first)
                ends, content = np.append(0, np.cumsum(count)).tolist(), found.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_class_of(found, owner, count).view(np.int64)),
                     pa.array([content[a * 8:b * 8] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["class", "shingles"])

    sets = stored(spark, docs.join(chosen, "doc_id").select("text").mapInArrow(describe, "class long, shingles binary")
                  .dropDuplicates(["class"]), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), "<u8") for x in (left, right))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left, right = (sets.select(F.col("class").alias(k), F.col("shingles").alias(v))
                   for k, v in (("a", "left"), ("b", "right")))
    return stored(spark, pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                  .mapInArrow(compare, "a long, b long"), "similar")


def _packed(points: np.ndarray) -> pa.Array:
    """Points as bytes: one for each coordinate if none exceeds 255, else four."""
    small = points.max(axis=1, initial=0) < 256
    return pa.array([point.astype(np.uint8 if one else "<i4").tobytes() for point, one in zip(points, small)],
                    pa.binary())


def _points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    packed = column.to_pylist()
    small = np.array([len(point) == COORDINATES for point in packed], bool)
    points = np.empty((len(packed), COORDINATES), np.int32)
    for kind, own in ((np.uint8, small), ("<i4", ~small)):
        content = b"".join([packed[i] for i in np.flatnonzero(own)])
        points[own] = np.frombuffer(content, kind).reshape(-1, COORDINATES)
    return points


def _shares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most that each of the points ``a`` can share with each of ``b``."""
    step = max(1, (1 << 20) // (len(b) * COORDINATES))  # bounds the memory of a comparison
    return np.concatenate([np.minimum(a[i:i + step, None], b[None]).sum(2, dtype=np.int32)
                           for i in range(0, len(a), step)]).astype(np.int64)


def tree_search(a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the points of ``a`` and ``b`` that may belong to similar sets.

    Both are loaded into leaves by size and the larger halves of their coordinates;
    a pair of leaves is opened only if their largest coordinates allow a match.
    """
    def load(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        size = points.sum(1)
        order = np.lexsort((points[:, :COORDINATES // 2].sum(1), size))
        start = np.arange(0, len(points), LEAF)
        return order, start, np.maximum.reduceat(points[order], start), np.minimum.reduceat(size[order], start)

    (order_a, start_a, high_a, size_a), (order_b, start_b, high_b, size_b) = load(a), load(b)
    need = least_shared(np.maximum(size_a[:, None], size_b[None, :]), percent)
    found = [(np.zeros(0, np.int64),) * 2]
    for i, j in zip(*np.nonzero(_shares(high_a, high_b) >= need)):
        x, y = order_a[start_a[i]:start_a[i] + LEAF], order_b[start_b[j]:start_b[j] + LEAF]
        most = _shares(a[x], b[y])
        sizes = a[x].sum(1)[:, None] + b[y].sum(1)[None, :]
        left, right = np.nonzero(100 * most >= percent * (sizes - most))
        found.append((x[left], y[right]))
    return tuple(map(np.concatenate, zip(*found)))


def _smallest(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of up to SMALLEST numbers as rows of equal length, filled up with the largest number."""
    lists = column.combine_chunks()
    rows = np.full((len(lists), SMALLEST), np.iinfo(np.int64).max)
    rows[np.arange(SMALLEST) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return rows


def found_before(smallest: np.ndarray, x: np.ndarray, y: np.ndarray, shingle: int) -> np.ndarray:
    """Whether the rows ``x`` and ``y`` of ``smallest``, pair by pair, share a number below ``shingle``."""
    found = np.zeros(len(x), bool)
    for i in range(0, len(x), 4096):  # bounds the memory of a comparison
        a, b = smallest[x[i:i + 4096]][:, :, None], smallest[y[i:i + 4096]][:, None]
        found[i:i + 4096] = ((a == b) & (a < shingle)).any((1, 2))
    return found


def _tree_pairs(spark: SparkSession, shared: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components that share a rare shingle and may be similar.

    Shingles with the same holders lead to the same pairs, so one of them is enough. A
    shingle of many classes is split into tiles, each comparing two bounded parts. A pair
    known to share a smaller shingle is left to that one, which always takes part.
    """
    members = F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("members")
    mixed = (shared.groupBy("shingle").agg(F.count("*").alias("holders"), members, F.min("root").alias("low"),
                                           F.max("root").alias("high")).filter("low < high")
             .groupBy("holders", "members").agg(F.min("shingle").alias("shingle"))
             .select("shingle", F.ceil(F.col("holders") / TILE).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    rows = (shared.join(mixed, "shingle").withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("shingle", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "class", "root")
            .join(points, "class"))
    dealt = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shingle", "ascending"), ("low", "ascending"), ("high", "ascending")])
        keys = [table[c].to_numpy() for c in ("shingle", "low", "high")]
        part, group, root = (table[c].to_numpy() for c in ("part", "class", "root"))
        point, smallest = _points(table["point"]), _smallest(table["smallest"])
        start, found = runs_of(*keys), [np.zeros((0, 2), np.int64)]
        for a, b in zip(start.tolist(), np.append(start[1:], len(group)).tolist()):
            left = a + np.flatnonzero(part[a:b] == keys[1][a])
            right = left if keys[1][a] == keys[2][a] else a + np.flatnonzero(part[a:b] == keys[2][a])
            x, y = tree_search(point[left], point[right], percent) if len(left) and len(right) else (left[:0],) * 2
            x, y = left[x], right[y]
            apart = root[x] != root[y]
            x, y = x[apart], y[apart]
            new = ~found_before(smallest, x, y, keys[0][a])
            pair = np.stack([group[x[new]], group[y[new]]], 1)
            found.append(np.unique(np.sort(pair, axis=1), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (rows.withColumn("task", F.pmod(F.xxhash64("shingle", "low", "high"), F.lit(dealt)))
            .groupBy("task").applyInArrow(search, "a long, b long").distinct())


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, n: int = SHINGLE_WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``n``-word shingles (A-Z in lower case) have a
    Jaccard similarity of ``percent`` hundredths or more; ``component_id`` is the
    smallest doc_id that links reach. A text of fewer words is one shingle. Texts
    without words, and nulls, link with nothing. Rows without a doc_id take part in no
    group and get a null component. No pair of similar sets is missed.
    """
    return near_duplicate_classes(spark, docs, n, percent).drop("class")


def with_classes(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``_class``, the hash of each text's set of ``n``-word shingles."""
    names = docs.columns

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch.column(names.index("text"))):
                found, owner = shingles(part, n)
                documents = part.last - part.first
                group = _class_of(found, owner, np.bincount(owner, minlength=documents))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.first, documents).columns, pa.array(group.view(np.int64))], [*names, "_class"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(name, f"{fields}, _class long")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, n: int = SHINGLE_WORDS,
                           percent: int = PERCENT) -> DataFrame:
    """As :func:`near_duplicate_groups`, with the ``class`` of each text, which tells apart
    rows that share a doc_id (null without words)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    smallest = F.slice(F.array_sort("rare"), 1, SMALLEST)
    described = stored(spark, _describe(rows, n, percent).withColumn("smallest", smallest), "shingles")
    usable = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(spark, usable.groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.max("smallest").alias("smallest"), F.first("point").alias("point")),
        "classes")

    held = usable.select("class", F.explode("rare").alias("shingle")).repartition("shingle")
    hubs = held.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    shared = stored(spark, held.join(hubs, "shingle").dropDuplicates(["shingle", "class"]), "shared")
    stars = (shared.select("class", F.explode(F.array("low", "high")).alias("hub")).filter("class != hub")
             .select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct())
    near = _verified(spark, rows, classes, stars, n, percent)
    roots = stored(spark, components(spark, near), "roots")

    labelled = (shared.join(roots, F.col("class") == F.col("node"), "left")
                .select("shingle", "class", F.coalesce("root", "class").alias("root")))
    apart = _tree_pairs(spark, labelled, classes.select("class", "point", "smallest"), percent)
    near = near.union(_verified(spark, rows, classes, apart.join(stars, ["a", "b"], "left_anti"), n, percent))
    roots = components(spark, near)

    named = classes.select("class", "doc_id").join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "doc_id", F.coalesce("root", "class").alias("root"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.join(lowest, "root").select("class", "component_id")
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
            .join(found, "class", "left")
            .select("doc_id", "class", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
