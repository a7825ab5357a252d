"""Near-duplicates by SimHash fingerprints, found in BK-trees.

A text's fingerprint has a bit for each bit that most of its shingles' hashes
have, so texts that share most shingles differ in few bits.

Fingerprints within ``radius`` bits agree on at least one of ``radius + 1``
blocks of bits.  So each distinct fingerprint goes once per block to the shard
of its value there.  A shard's fingerprints form a BK-tree, whose children are
keyed by their Hamming distance to the parent: a search follows only edges
within the radius of its own distance.  The trees travel by shuffle, not by
broadcast, since together they hold the whole corpus.  A shard reports one
link for each fingerprint that joins others, never all pairs.

In a large or dense shard a search would visit many nodes.  Such a shard is
split again by the bits that are still free, in the same way, until its trees
are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.common import complete_groups, corpus, each, settled
from sensorlake.llm.components import Groups, components

#: The bits of every byte value.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

#: Fingerprints in one tree, at most.
TREE_SIZE = 256


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of the whole text's word shingles, as an unsigned
    number; 0 for a text without words."""
    words = text.encode().lower().split() if text else []  # ASCII letters and spaces only, as for bytes
    if not words:
        return 0
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for each row of ``docs(doc_id, text)``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in each(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


def link_by_tree(prints: list[int], rows: list[int], radius: int, groups: Groups) -> None:
    """Join all fingerprints within the radius by searching the BK-tree of
    those before.  ``rows`` are their numbers in ``groups``."""
    children: list[dict[int, int]] = [{}]
    for new in range(1, len(prints)):
        value, waiting = prints[new], [0]
        while waiting:
            node = waiting.pop()
            distance = (value ^ prints[node]).bit_count()
            if distance <= radius:
                groups.join(rows[node], rows[new])
            edges = children[node]
            if len(edges) <= 2 * radius:
                waiting += [child for edge, child in edges.items() if abs(edge - distance) <= radius]
            else:
                waiting += [edges[edge] for edge in range(distance - radius, distance + radius + 1) if edge in edges]
        node = 0
        while (distance := (value ^ prints[node]).bit_count()) in children[node]:
            node = children[node][distance]
        children[node][distance] = new
        children.append({})


def link_shard(prints: np.ndarray, radius: int, free: np.ndarray, tree_size: int = TREE_SIZE) -> list[int]:
    """For each distinct fingerprint of a shard, the first one of its group.
    Only in the bits ``free`` do they differ."""
    groups = Groups(len(prints))
    waiting = [(np.arange(len(prints)), free)]
    while waiting:
        rows, bits = waiting.pop()
        if len(rows) <= tree_size:
            link_by_tree(prints[rows].tolist(), rows.tolist(), radius, groups)
        elif len(bits) <= radius:  # no two can lie further apart
            for row in rows[1:].tolist():
                groups.join(int(rows[0]), row)
        else:
            for part in np.array_split(bits, radius + 1):
                values = prints[rows] & np.bitwise_or.reduce(np.uint64(1) << part.astype(np.uint64))
                order = np.argsort(values, kind="stable")
                cuts = [0, *(np.flatnonzero(np.diff(values[order])) + 1).tolist(), len(rows)]
                others = np.setdiff1d(bits, part)
                waiting += [(rows[order[i:j]], others) for i, j in zip(cuts, cuts[1:], strict=False) if j - i > 1]
    return [groups.find(i) for i in range(len(prints))]


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["a", "b"])


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join every two rows of ``nodes(bits, node)``
    within the radius, directly or through others."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("value")) for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))]
    if radius == 0:
        blocks = [F.struct(F.lit(0).alias("block"), F.col("bits").alias("value"))]
    sharded = nodes.select(F.inline(F.array(*blocks)), "bits", "node").repartition("block", "value").sortWithinPartitions("block", "value", "node")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for shard in complete_groups(batches, 2):
            node = shard.column("node").to_pylist()
            block = shard.column("block")[0].as_py()
            free = np.setdiff1d(np.arange(64), np.arange(cuts[block], cuts[block + 1]))
            roots = link_shard(shard.column("bits").to_numpy().view(np.uint64), radius, free)
            out += [(node[i], node[root]) for i, root in enumerate(roots) if i != root]
            if len(out) >= 10_000:
                yield _pairs(out)
                out = []
        yield _pairs(out)

    return sharded.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id,
    text)``: fingerprints within ``radius`` bits are linked, and the component
    is the smallest id reachable.

    Words are lower-cased in ASCII.  A null or wordless text has the
    fingerprint zero, which is linked like any other.  Rows without an id
    have a null component and link nothing; repeated rows share theirs; an
    empty table gives no row.
    """
    printed = settled(fingerprints(docs, shingle))
    nodes = settled(printed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    grouped = components(links(nodes, radius))
    found = nodes.join(grouped, "node", "left").select(F.col("bits").alias("of"), F.coalesce("component", "node").alias("component_id"))
    joined = printed.join(found, (F.col("bits") == F.col("of")) & F.col("doc_id").isNotNull(), "left")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(corpus(spark, folder))
