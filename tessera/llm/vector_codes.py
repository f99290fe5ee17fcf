"""Compress vectors: each is cut into parts, and a part becomes the number of its nearest codebook entry.

Codebooks are learnt by rounds of assigning all parts and moving each entry to the mean
of its parts.  Every round needs only sums and counts, so vectors are first stored in
blocks with a metric tree per part position.  A tree grows middle-out: anchors take the
points nearest to them, are joined upwards into ever larger balls and split downwards
into smaller ones, and each ball keeps the count and sum of its points.  Going down a
tree, a ball inherits the entries that can still be nearest to one of its points.  Once
one entry is left the whole ball is counted for it, without a look at its points.

All numbers are integers, so results do not depend on how vectors are dealt over tasks.

Vectors that are NULL or empty, hold a NULL, NaN or infinite component or one of 65536 and more, or
differ in length from the vector of the smallest id are left out.  If the length is no multiple
of the number of parts, zeros fill the last part.  Repeated rows count each.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.groups import with_group_values
from tessera.sources.tables import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_LARGEST = 65536
_BLOCK = 4096
_LEAF = 48


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


@dataclass
class BallTree:
    """Balls over integer points; ball 0 holds all, and a ball's points are ``order[first:last]``."""

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        places = points.astype(np.float64)
        order, first, last, children = [], [], [], []
        waiting, placed = [(_middle_out(places, np.arange(len(points))), -1)], 0
        while waiting:  # depth first, so that a ball's points follow each other
            shape, parent = waiting.pop()
            if parent >= 0:
                children[parent].append(len(first))
            inner = isinstance(shape, tuple)
            first.append(placed)
            children.append([] if inner else [-1, -1])
            if inner:
                waiting += [(shape[1], len(first) - 1), (shape[0], len(first) - 1)]
            else:
                order.append(shape)
                placed += len(shape)
            last.append(placed)
        for ball in reversed(range(len(first))):
            if children[ball][1] >= 0:
                last[ball] = last[children[ball][1]]
        flat, first, last = np.concatenate(order), np.array(first), np.array(last)
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[flat], axis=0)])
        total = sums[last] - sums[first]
        centre = total / (last - first)[:, None]
        radius = np.array([_distances(places[flat[a:b]], c).max() for a, b, c in zip(first, last, centre)])
        return cls(points, flat, first, last, np.array(children), centre, radius, total)

    def assign(self, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
        """(balls owned by each entry), places of all other points and the entry nearest to each; ties go to the first."""
        balls = np.zeros(1, np.int64)
        # an entry equal to an earlier one gets nothing
        able = np.zeros((1, len(entries)), bool)
        able[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=-1))
        owned, places, nearest = [], [], []
        while len(balls):
            squares = ((self.centre[balls, None] - entries[None]) ** 2).sum(axis=-1)
            best = np.where(able, squares, np.inf).argmin(axis=1)
            least = squares[np.arange(len(balls)), best][:, None]
            reach = 2 * self.radius[balls, None] * apart[best]
            able = able & (squares - least - reach <= 1e-6 * (1 + squares + reach))
            whole = able.sum(axis=1) == 1
            owned.append((balls[whole], best[whole]))
            balls, able = balls[~whole], able[~whole]
            leaf = self.children[balls, 0] < 0
            if leaf.any():
                sizes = self.last[balls[leaf]] - self.first[balls[leaf]]
                offsets = np.repeat(self.first[balls[leaf]] - np.cumsum(sizes) + sizes, sizes)
                inside = self.order[offsets + np.arange(sizes.sum())]
                exact = ((self.points[inside][:, None] - entries[None]) ** 2).sum(axis=-1)
                exact[~np.repeat(able[leaf], sizes, axis=0)] = np.iinfo(np.int64).max
                places.append(inside)
                nearest.append(exact.argmin(axis=1))
            balls, able = self.children[balls[~leaf]].ravel(), np.repeat(able[~leaf], 2, axis=0)
        none = np.zeros(0, np.int64)
        return owned, np.concatenate([none, *places]), np.concatenate([none, *nearest])

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and componentwise sum of the points nearest to each entry."""
        owned, places, nearest = self.assign(entries)
        counts, sums = np.bincount(nearest, minlength=len(entries)), np.zeros(entries.shape, np.int64)
        np.add.at(sums, nearest, self.points[places])
        for balls, entry in owned:
            np.add.at(counts, entry, self.last[balls] - self.first[balls])
            np.add.at(sums, entry, self.total[balls])
        return counts, sums

    def codes(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of each point."""
        owned, places, nearest = self.assign(entries)
        codes = np.empty(len(self.points), np.int64)
        codes[places] = nearest
        for balls, entry in owned:
            for ball, number in zip(balls, entry):
                codes[self.order[self.first[ball]:self.last[ball]]] = number
        return codes


def _middle_out(places: np.ndarray, inside: np.ndarray):
    """The points ``inside`` as nested pairs of balls; a small ball is an array of indexes."""
    if len(inside) <= _LEAF:
        return inside
    own = places[inside]
    anchors, owner, away = [0], np.zeros(len(inside), np.int64), _distances(own, own[0])
    while len(anchors) ** 2 < len(inside):
        new = int(away.argmax())
        if away[new] == 0:
            break
        # a point less than half as far from its anchor as the new one is stays with it
        gap = _distances(own[anchors], own[new])
        maybe = np.flatnonzero(2 * away > gap[owner])
        near = _distances(own[maybe], own[new])
        won = near < away[maybe]
        owner[maybe[won]], away[maybe[won]] = len(anchors), near[won]
        anchors.append(new)
    if len(anchors) == 1:  # all points are equal
        return inside
    groups = [np.flatnonzero(owner == i) for i in range(len(anchors))]
    shapes = [_middle_out(places, inside[group]) for group in groups]
    count = np.array([len(group) for group in groups], np.float64)
    centre = np.array([own[group].mean(axis=0) for group in groups])
    radius = np.array([_distances(own[group], c).max() for group, c in zip(groups, centre)])
    cost = _distances(centre[:, None], centre[None]) + radius[:, None] + radius[None]
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(groups) - 1):
        a, b = sorted(divmod(int(cost.argmin()), len(groups)))
        shapes[a] = shapes[a], shapes[b]
        middle = (count[a] * centre[a] + count[b] * centre[b]) / (count[a] + count[b])
        radius[a] = max(_distances(centre[a], middle) + radius[a], _distances(centre[b], middle) + radius[b])
        centre[a], count[a] = middle, count[a] + count[b]
        cost[b], cost[:, b] = np.inf, np.inf
        left = np.isfinite(cost[a])
        cost[a, left] = cost[left, a] = (_distances(centre, middle) + radius + radius[a])[left]
    return shapes[0]


def _whole_numbers(flat: np.ndarray, parts: int) -> np.ndarray:
    """(vectors, parts, components of a part) as integers."""
    scaled = np.floor(flat.astype(np.float64) * SCALE).astype(np.int64)
    padded = np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts)))
    return padded.reshape(len(padded), parts, padded.shape[1] // parts)


@dataclass
class Codes:
    """``rows``: (id, label, code, error) for each vector; ``codebooks``: the entries as (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def encode_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", *,
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Learn codebooks from all ``vectors`` and encode each of them.

    Codebooks start as the parts of the ``entries`` vectors of smallest id.  ``code`` lists the parts' entries and
    ``error`` is the squared distance to them.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")) \
        .where(F.size("vector") > 0).where(F.forall("vector", lambda x: F.abs(x) < _LARGEST))
    smallest = rows.orderBy("id", "vector").select("vector")
    length = next((len(r["vector"]) for r in smallest.limit(1).collect()), parts)
    start = smallest.where(F.size("vector") == length).limit(entries).collect()
    books = _whole_numbers(np.array([r["vector"] for r in start]).reshape(-1, length), parts).transpose(1, 0, 2)
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "label"))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(begin, _BLOCK)
                whole = _whole_numbers(block.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, length), parts)
                trees = [BallTree.build(np.ascontiguousarray(whole[:, part])) for part in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(i)) for i in (0, 1)),
                     pa.array([pickle.dumps(trees)], pa.binary())], ["id", "label", "trees"])

    stored = ", ".join(f"{name} array<{rows.schema[name].dataType.simpleString()}>" for name in ("id", "label"))
    blocks = cut_lineage(rows.where(F.size("vector") == length).mapInArrow(plant, f"{stored}, trees binary"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    more, total = tree.sums(books[part])
                    counts[part] += more
                    sums[part] += total
        at = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, at), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), books.shape[2]))],
            ["part", "entry", "place", "total", "n"])

    for _ in range(rounds if start else 0):
        summed = (blocks.select("trees").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
                  .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        moved = books.copy()
        for r in summed.where("n > 0").collect():  # one row per number in the codebooks
            moved[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
        books = moved

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                trees = pickle.loads(batch.column(2)[row].as_py())
                codes = np.column_stack([tree.codes(books[part]) for part, tree in enumerate(trees)])
                error = sum(((tree.points - books[part][codes[:, part]]) ** 2).sum(axis=1) for part, tree in enumerate(trees))
                offsets = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values, batch.column(1)[row].values,
                     pa.ListArray.from_arrays(offsets, pa.array(codes.ravel(), pa.int32())), pa.array(error)],
                    ["id", "label", "code", "error"])

    return Codes(blocks.mapInArrow(encode, f"{kinds}, code array<int>, error long"), books)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    codes = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    # no label is written as an empty text, so rows without one share a group
    rows = codes.rows.select("id", F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label"), "error",
                             F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"))
    return with_group_values(cut_lineage(rows), "label", label_error=F.sum("error")).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
