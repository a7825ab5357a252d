"""Near-duplicates and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sensorlake.llm.components import Groups, components
from sensorlake.llm.embeddings import near_duplicate_vectors
from sensorlake.llm.simhash import fingerprint, link_shard, links, near_duplicates


def _brute(n, near):
    groups = Groups(n)
    for i in range(n):
        for j in range(i):
            if near(i, j):
                groups.join(i, j)
    return [groups.find(i) for i in range(n)]


def test_components_of_paths_stars_and_cycles(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 140)]
    cycle = [(200, 202), (202, 201), (201, 200), (200, 200), (None, 201)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(path + star + cycle, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200, 202: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_its_definition():
    text = "The cat SAT on the mat the cat sat on the"
    words = ["the", "cat", "sat", "on the", "mat", "the", "cat", "sat", "on the"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One two") == xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def _cluster(n):
    draw = random.Random(n)
    prints = {draw.getrandbits(64)}
    while len(prints) < n:
        value = draw.choice(sorted(prints))
        for _ in range(draw.randint(1, 5)):
            value ^= 1 << draw.randrange(64)
        prints.add(value)
    return sorted(prints)


@pytest.mark.parametrize("n", [2, 30, 250])
def test_large_and_small_trees_link_the_same(spark, n):
    prints = _cluster(n)
    expected = _brute(n, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    for tree_size in (1, 5, 40, 1000):
        assert link_shard(np.array(prints, np.uint64), 2, np.arange(64), tree_size) == expected
    nodes = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "bits long, node long")
    groups = Groups(n)
    for a, b in links(nodes, 2).collect():
        groups.join(a, b)
    assert [groups.find(i) for i in range(n)] == expected


def test_a_dense_shard_of_many_fingerprints():
    """All values of 14 bits, then only those with an even number of bits in
    sixteen, which are two bits apart; beside them, some that link nothing."""
    whole = np.arange(1 << 14, dtype=np.uint64)
    assert link_shard(whole, 1, np.arange(64)) == [0] * len(whole)
    even = np.array([i for i in range(1 << 16) if i.bit_count() % 2 == 0], np.uint64)
    alone = np.array([0b111 << i for i in range(20, 60, 4)], np.uint64)
    assert link_shard(np.concatenate([even, alone]), 2, np.arange(64)) == [0] * len(even) + [len(even) + i for i in range(10)]
    assert link_shard(whole[:1024], 10, np.arange(10)) == [0] * 1024


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    components_of = {doc_id: component for doc_id, _, component in found}
    assert components_of[1] == 0 and components_of[4] == components_of[5] == 3 and components_of[None] is None
    assert (3, "0" * 16, 3) in found and near_duplicates(docs).count() == docs.count()
    assert near_duplicates(nothing).count() == 0


def test_vectors_against_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 32))
    vectors = [c + draw.normal(size=32) * s for c in centres for s in (0, 0, 0.05, 0.12, 0.2, 0.3)]
    rows = [(i, [float(x) for x in v], int(i % 12 // 6)) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None, *[1.0] * 31], [float("nan"), *[1.0] * 31], [], [1.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000 + i, rows[0][1], None) for i in range(2)]
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & np.equal.outer([r[2] for r in rows[:240]], [r[2] for r in rows[:240]])
    component = _brute(240, lambda i, j: near[i, j])
    expected = {i: (int(near[i].sum()) - 1, component[i], component[i] == i) for i in range(240)}
    expected |= {r[0]: (0, r[0], True) for r in rows[240:]}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for sizes in ({}, {"shard": 8, "block": 10_000}, {"shard": 30, "block": 16}):  # with few and many slices and blocks
        assert {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(table, **sizes).collect()} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_dense_cluster_is_dealt_into_blocks(spark):
    """Slightly different copies of one vector, which no slice parts."""
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=32) + draw.normal(size=(3000, 32)) * 0.11).astype(np.float32)
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table, shard=500, block=400).collect()}
    links = near.sum(axis=1) - 1
    assert all(found[i] <= links[i] for i in range(3000))
    assert 1_000_000 < 0.999 * links.sum() <= sum(found.values())
