"""Short codes for vectors: each is cut into parts, and each part is replaced
by the number of the nearest entry in its position's codebook.

Codebooks are fitted to all vectors by rounds of assigning parts and averaging
them.  Comparing each part with each entry would cost the most, so parts stand
in trees of balls that are built once and used in every round.  A tree grows
from its middle: a few anchors far apart share out the parts, near anchors
join into larger balls upwards, and each anchor's parts are divided the same
way downwards.  Every ball knows the sum and the number of its parts.  On the
way down a tree, a ball inherits the entries that can still be nearest to any
of its parts.  Once a single entry is left, that entry owns the whole ball, and
its sum is added without looking at the parts.

All sums and distances are exact integers, so the result does not depend on
how Spark divides the rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, settled

#: Components are counted in steps of 1/1024, and must lie below this size for
#: exact distances.
SCALE, LARGEST = 1024, 2**15

#: Vectors of one block, whose parts share trees, and its most components.
BLOCK_ROWS, BLOCK_COMPONENTS = 4096, 2**21

#: Balls of so few parts are not divided.
LEAF = 24

CODES_SCHEMA = "vec_id long, label long, code string, error long"


@dataclass
class Ball:
    """Some parts: their sum and number, and either the rows or two balls."""

    total: np.ndarray
    count: int
    rows: np.ndarray | None = None
    halves: tuple[Ball, Ball] | None = None


@dataclass
class Tree:
    """Balls as arrays, each before those inside it.  ``order`` lists the
    parts so that those of a ball stand together, from ``start`` on."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    count: np.ndarray
    total: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    second: np.ndarray  # the second half's number; 0 for a ball without halves


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    apart = points - to
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def anchored(points: np.ndarray) -> np.ndarray:
    """The number of each point's anchor.  Every new anchor is the point that
    lies furthest from its own, and takes over the points nearer to it."""
    owner, away = np.zeros(len(points), np.int64), _distances(points, points[0])
    anchors = [0]
    while len(anchors) < ceil(sqrt(len(points))) and away[new := int(away.argmax())] > 0:
        # a point within half the way to the new anchor stays where it is
        half_way = _distances(points[anchors], points[new]) / 2
        unsure = np.flatnonzero(away > half_way[owner])
        there = _distances(points[unsure], points[new])
        nearer = there < away[unsure]
        owner[unsure[nearer]], away[unsure[nearer]] = len(anchors), there[nearer]
        anchors.append(new)
    return owner


def _joined(balls: list[Ball]) -> Ball:
    """One ball over all: the two nearest centres join first."""
    centres = np.array([b.total / b.count for b in balls])
    apart = np.array([_distances(centres, c) for c in centres])
    np.fill_diagonal(apart, np.inf)
    for _ in range(len(balls) - 1):
        i, j = sorted(divmod(int(apart.argmin()), len(balls)))
        balls[i] = Ball(balls[i].total + balls[j].total, balls[i].count + balls[j].count, halves=(balls[i], balls[j]))
        centres[i], gone = balls[i].total / balls[i].count, np.isinf(apart[i]) & (np.arange(len(balls)) != i)
        apart[i] = np.where(gone, np.inf, _distances(centres, centres[i]))
        apart[i, [i, j]] = np.inf
        apart[:, i] = apart[i]
        apart[j], apart[:, j] = np.inf, np.inf
    return balls[int(np.argmax([b.count for b in balls]))]


def _ball(points: np.ndarray, rows: np.ndarray) -> Ball:
    if len(rows) > LEAF:
        owner = anchored(points[rows])
        if owner.any():
            return _joined([_ball(points, rows[owner == a]) for a in np.unique(owner)])
    return Ball(points[rows].sum(axis=0), len(rows), rows=rows)


def grow(parts: np.ndarray) -> Tree:
    """The tree over the integer rows of ``parts``."""
    balls, second, order, start, placed = [], [], [], [], 0
    waiting = [(_ball(parts.astype(np.float64), np.arange(len(parts))), -1)]
    while waiting:
        ball, first_of = waiting.pop()
        if first_of >= 0:
            second[first_of] = len(balls)
        balls.append(ball)
        second.append(0)
        start.append(placed)
        if ball.halves:
            waiting += [(ball.halves[1], len(balls) - 1), (ball.halves[0], -1)]
        else:
            order.append(ball.rows)
            placed += ball.count
    order = np.concatenate(order)
    points, count = parts[order], np.array([b.count for b in balls])
    total = np.array([b.total for b in balls])
    centre = total / count[:, None]
    radius = np.array([_distances(points[a : a + n], c).max() for a, n, c in zip(start, count, centre, strict=True)])
    return Tree(points, order, np.array(start), count, total.astype(np.int64), centre, radius, np.array(second))


def owners(tree: Tree, book: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
    """Balls that together hold every part once, each with the entry that
    owns it, or with the nearest entry of each of its parts.  The lower number
    wins a tie."""
    near = book.astype(np.float64)
    # of equal entries only the first can own anything
    waiting = [(0, np.sort(np.unique(book, axis=0, return_index=True)[1]))]
    while waiting:
        ball, entries = waiting.pop()
        away = _distances(near[entries], tree.centre[ball])
        reach = away.min() + 2 * tree.radius[ball]
        entries = entries[away <= reach + 1e-9 * (1 + reach)]
        if len(entries) == 1:
            yield ball, int(entries[0])
        elif tree.second[ball]:
            waiting += [(ball + 1, entries), (tree.second[ball], entries)]
        else:
            points = tree.points[tree.start[ball] : tree.start[ball] + tree.count[ball]].astype(np.int64)
            apart = points[:, None, :] - book[entries]
            yield ball, entries[np.einsum("ijk,ijk->ij", apart, apart).argmin(axis=1)]


def entry_sums(tree: Tree, book: np.ndarray) -> np.ndarray:
    """For each entry the sum of its parts, and in the last column their number."""
    sums = np.zeros((len(book), book.shape[1] + 1), np.int64)
    for ball, entry in owners(tree, book):
        if isinstance(entry, int):
            sums[entry, :-1] += tree.total[ball]
            sums[entry, -1] += tree.count[ball]
        else:
            np.add.at(sums[:, :-1], entry, tree.points[tree.start[ball] : tree.start[ball] + tree.count[ball]])
            np.add.at(sums[:, -1], entry, 1)
    return sums


def nearest(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, in the order of the rows, its entry and their squared distance."""
    codes = np.empty(len(tree.order), np.int64)
    for ball, entry in owners(tree, book):
        codes[tree.start[ball] : tree.start[ball] + tree.count[ball]] = entry
    apart = tree.points - book[codes]
    back = np.argsort(tree.order)
    return codes[back], np.einsum("ij,ij->i", apart, apart)[back]


def _steps(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST}")
    return np.floor(SCALE * values).astype(np.int64)


def _blocks(rows: DataFrame, parts: int, dimensions: int) -> DataFrame:
    """Rows in blocks, each with a tree for every part position."""
    size = max(1, min(BLOCK_ROWS, BLOCK_COMPONENTS // dimensions))

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        trees = [grow(part) for part in np.split(_steps(table.column("embedding"), dimensions), parts, axis=1)]
        kept = pickle.dumps((table.column("vec_id"), table.column("label"), trees))
        return pa.RecordBatch.from_arrays([pa.array([kept], pa.binary())], ["block"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, size - n))
                n += held[-1].num_rows
                batch = batch.slice(held[-1].num_rows)
                if n == size:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    return rows.select("vec_id", "label", "embedding").mapInArrow(dealt, "block binary")


def _refitted(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round.  What reaches the driver is as large as
    the codebooks, however many vectors there are."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for block in batch.column(0):
                for part, tree in enumerate(pickle.loads(block.as_py())[2]):
                    sums[part] += entry_sums(tree, books[part])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    found = blocks.mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    sums.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    used = sums[..., -1:] > 0
    return np.where(used, sums[..., :-1] // np.where(used, sums[..., -1:], 1), books)


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    digits = np.array([f"{i:02x}" for i in range(256)], object)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                ids, labels, trees = pickle.loads(block.as_py())
                codes, errors = zip(*(nearest(tree, books[part]) for part, tree in enumerate(trees)), strict=True)
                text = sum((digits[c] for c in codes[1:]), digits[codes[0]])
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text, pa.string()), pa.array(sum(errors))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(coded, CODES_SCHEMA)


def _usable(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).where(finite)
    size = F.size("embedding")
    usual = rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = usual["size"] if usual else parts
    return rows.where(size == dimensions), dimensions


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for each usable row of
    ``vectors(vec_id, embedding, label)``, and the codebooks by part, entry and
    component, in steps of 1/1024.

    ``code`` holds two hexadecimal digits for each part, ``error`` the squared
    distance to the entries that it names.  At most 256 ``entries`` start as
    the parts of the vectors with the smallest ids; one that no part is nearest
    to stays as it is.  Null vectors and null or non-finite components are left
    out, and so are vectors of another than the usual length, which ``parts``
    must divide.  Repeated rows count each time, and an empty table gives no
    row and empty codebooks.
    """
    rows, dimensions = _usable(vectors, parts)
    first = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    books = np.stack(np.split(_steps(first, dimensions), parts, axis=1))
    if not len(first):
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    blocks = settled(_blocks(rows, parts, dimensions))
    for _ in range(rounds):
        books = _refitted(blocks, books)
    return _coded(blocks, books), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code, with the errors of its label's embeddings
    together and a checksum of the codebooks."""
    coded, books = compress_vectors(corpus(spark, folder, "embeddings"))
    coded = settled(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
