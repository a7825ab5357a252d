"""Near-duplicate embeddings by counting collisions of projections.

Two unit vectors at a small angle have almost equal projections on any
direction; others agree only now and then.  So vectors are placed on many
one-dimensional projections, and for each pair it is counted on how many of
them one lies in a window centred on the other.  The count that a true pair
reaches almost surely follows from the binomial distribution, and only pairs
with that count are compared exactly.

Counting for all pairs of a label would grow with its square.  Therefore
vectors first meet in shards: in each of several turns, wide slices of a few
projections form a key, and only equal keys meet.  Each further slice halves
the shards, so the slices grow with the logarithm of the largest label, and
the turns with what the slices may miss.  A pair is judged in the first turn
where its keys are equal, so nothing is counted twice and no pair has to be
written out.

Where many vectors lie close together, no slice parts them.  Such a shard is
dealt into blocks, and every two blocks meet in a group of their own, so no
task holds more than two blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, erf, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import complete_groups, corpus, settled
from sensorlake.llm.components import Groups, components

#: Vectors that a shard should hold at most where they are spread evenly, and
#: those that a block holds at most, about.
SHARD, BLOCK = 8192, 16384

#: Projections whose collisions are counted, and half their windows' width
#: in standard deviations of a threshold pair's difference.
COUNTED, HALF_WIDTH = 16, 1.5

#: Slices are so many of these standard deviations wide.
SLICE_WIDTH = 10.0

#: Places on the counted projections are whole numbers of so many to a
#: standard deviation.
STEPS = 8

#: Units and directions are rounded to whole multiples of 1 / SCALE, so that
#: sums of their products are exact and a vector has the same keys everywhere.
SCALE = 2.0**22

#: Large shards are broadcast up to this number, 40 bytes each.
MOST_BROADCAST = 100_000


def needed_collisions(miss: float = 1e-4) -> int:
    """The largest count that a pair at the threshold misses with a chance
    of at most ``miss``."""
    hit = erf(HALF_WIDTH / sqrt(2))
    below, count = 0.0, 0
    while (below := below + comb(COUNTED, count) * hit**count * (1 - hit) ** (COUNTED - count)) <= miss:
        count += 1
    return count


def slices_and_turns(most: int, shard: int = SHARD, miss: float = 5e-4) -> tuple[int, int]:
    """Slices in a key, and turns, for labels of at most ``most`` vectors.  A
    pair at the threshold misses all turns with a chance of at most ``miss``,
    closer pairs far less."""
    slices = max(0, ceil(log2(max(1, most) / shard)))
    hit = (1 - sqrt(2 / np.pi) / SLICE_WIDTH) ** slices
    return slices, ceil(log(miss) / log(1 - hit)) if slices else 1


@lru_cache(maxsize=8)
def directions(dimensions: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit directions, and an offset between 0 and 1 for each.  They
    depend on nothing but the arguments."""
    random = np.random.default_rng([dimensions, n])
    found = random.normal(size=(n, dimensions))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    return np.rint(found * SCALE), random.random(n)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows' vectors, which are equally long, with length one."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _places(units: np.ndarray, n: int, threshold: float, width: float) -> np.ndarray:
    """On ``n`` directions, the number of the slice in which each vector lies.
    Slices are ``width`` standard deviations of a threshold pair's difference
    wide."""
    dimensions = units.shape[1]
    found, offsets = directions(dimensions, n)
    deviation = sqrt((2 - 2 * threshold) / dimensions)
    return np.floor(np.rint(units * SCALE) @ found.T / (SCALE * SCALE * width * deviation) + offsets).astype(np.int64)


def shard_keys(units: np.ndarray, slices: int, turns: int, threshold: float) -> np.ndarray:
    """For each vector its key in each turn."""
    keys = np.zeros((len(units), turns), np.int64)
    if slices:
        places = _places(units, slices * turns, threshold, SLICE_WIDTH)
        for i in range(slices):
            keys = keys * 1_000_003 + places[:, i::slices]
    return keys


class Meeting:
    """The vectors of one block, or of two, and the links found among them."""

    def __init__(self, units: np.ndarray, keys: np.ndarray, n: np.ndarray, threshold: float):
        """``keys`` are those of the turns before: a pair that shares one has
        been judged there.  ``n`` counts the rows behind each vector."""
        self.units, self.keys, self.n, self.threshold = units, keys, n, threshold
        self.places = np.ascontiguousarray(_places(units, COUNTED, threshold, 1 / STEPS).astype(np.uint8).T)
        self.needed, self.more, self.groups = needed_collisions(), np.zeros(len(n), np.int64), Groups(len(n))

    def judged(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether all pairs between two runs of rows share an earlier key."""
        one, other = self.keys[a], self.keys[b]
        return bool(((one == one[0]).all(axis=0) & (other == one[0]).all(axis=0)).any())

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs between two runs of rows are linked.  Places are
        compared modulo 256, which can only add candidates."""
        half = np.uint8(ceil(HALF_WIDTH * STEPS))
        collisions = np.zeros((len(a), len(b)), np.uint8)
        for places in self.places:
            collisions += (places[a] + half)[:, None] - places[b] <= 2 * half
        passing = collisions >= self.needed
        i, j = np.nonzero(passing)
        if 16 * len(i) > passing.size:  # most are near: all at once is faster than one by one
            passing &= self.units[a] @ self.units[b].T >= self.threshold
        else:
            passing[i, j] = np.einsum("ij,ij->i", self.units[a[i]], self.units[b[j]]) >= self.threshold
        if passing.any():
            for earlier in self.keys.T:
                passing &= earlier[a][:, None] != earlier[b]
        return passing

    def link(self, first: np.ndarray, second: np.ndarray | None = None, run: int = 512) -> None:
        """Judge all pairs of ``first``, or those between ``first`` and
        ``second``, in runs of rows with like earlier keys."""
        ones, others = ([rows[np.lexsort(self.keys[rows].T[::-1])] if self.keys.size else rows for rows in (first, first if second is None else second)])
        for i in range(0, len(ones), run):
            for j in range(i if second is None else 0, len(others), run):
                a, b = ones[i : i + run], others[j : j + run]
                if self.judged(a, b):
                    continue
                near = self.near(a, b)
                if second is None and i == j:
                    near = np.triu(near, 1)
                if near.any():
                    self.more[a] += near @ self.n[b]
                    self.more[b] += self.n[a] @ near
                    self.join(a, b, near)

    def join(self, a: np.ndarray, b: np.ndarray, near: np.ndarray) -> None:
        """Join the ends of all links.  Each round joins every row to one that
        is still in another group."""
        while True:
            one, other = (np.array([self.groups.find(i) for i in rows.tolist()]) for rows in (a, b))
            apart = near & (one[:, None] != other)
            rows = np.flatnonzero(apart.any(axis=1))
            if not rows.size:
                return
            for i, j in zip(a[rows].tolist(), b[apart[rows].argmax(axis=1)].tolist(), strict=True):
                self.groups.join(i, j)


def linked_classes(classes: DataFrame, threshold: float, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``(node, more, other)``: how many vectors of other classes are linked
    to the class ``node``, in part, and a class of the same group."""
    most = classes.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    slices, turns = slices_and_turns(most, shard)

    @F.arrow_udf("array<long>")
    def keys_of(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        keys = np.zeros((len(sizes), turns), np.int64)
        for size in np.unique(sizes):  # vectors of other lengths are never compared
            rows = np.flatnonzero(sizes == size)
            keys[rows] = shard_keys(_units(vectors.take(pa.array(rows))), slices, turns, threshold)
        return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, turns, dtype=np.int32), keys.ravel())

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, 6):
            turn, low, high = (rows.column(name)[0].as_py() for name in ("turn", "low", "high"))
            units, node, own = _units(rows.column("embedding")), rows.column("node").to_numpy(), rows.column("own").to_numpy()
            met = Meeting(units, shard_keys(units, slices, turns, threshold)[:, :turn], rows.column("n").to_numpy(), threshold)
            met.link(np.flatnonzero(own == low), None if low == high else np.flatnonzero(own == high))
            if (found := np.flatnonzero(met.more)).size:
                roots = node[[met.groups.find(i) for i in found.tolist()]]
                yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(met.more[found]), pa.array(roots)], ["node", "more", "other"])

    of_shard = ["label", "dims", "turn", "shard"]
    keyed = classes.withColumn("keys", keys_of("embedding")).select("label", "dims", "node", "n", "embedding", F.posexplode("keys").alias("turn", "shard"))
    large = settled(keyed.groupBy(*of_shard).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1"))
    dealt = keyed.join(F.broadcast(large) if large.count() <= MOST_BROADCAST else large, of_shard, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = [*of_shard, "low", "high"]
    dealt = dealt.select(*of_shard, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "n", "embedding")
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(linked, "node long, more long, other long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of
    ``vectors(vec_id, embedding, label)``.

    Vectors of one label are linked if their cosine is at least
    ``threshold``.  Equal vectors are handled as one class, whatever their
    number; two hashes of 64 bits tell them.  A null label, a null or zero
    vector, and null or non-finite components link with nothing.  Repeated
    rows count as others of the same id, and an empty table gives no row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # rows that link with nothing get different hashes, so that they do not meet in one task
    second = F.when(usable, F.xxhash64(F.lit(1), "embedding")).otherwise(F.xxhash64("vec_id"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("hash"), second.alias("second"))
    alike = ["label", "hash", "second"]
    classes = settled(rows.where("usable").groupBy(*alike).agg(F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("embedding").alias("embedding")))
    found = settled(linked_classes(classes.select("label", F.size("embedding").alias("dims"), "node", "n", "embedding"), threshold, shard, block))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    of_class = classes.join(found.groupBy("node").agg(F.sum("more").alias("more")), "node", "left").join(groups, "node", "left")
    of_class = of_class.select(*alike, (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable"))
    joined = rows.drop("embedding").join(of_class, [*alike, "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_vectors(corpus(spark, folder, "embeddings"))
