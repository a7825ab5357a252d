"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm.vector_codes import compress_vectors, entry_sums, grow, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string, block long"


def _apart(parts, book):
    return ((parts[:, None].astype(np.int64) - book) ** 2).sum(axis=2)


@pytest.mark.parametrize("spread", [0, 1, 3, 500])
def test_trees_give_exact_owners(spread):
    """Small spreads make many equal parts, equal entries and ties."""
    draw = np.random.default_rng(spread)
    parts = draw.integers(-spread, spread + 1, (700, 3)) + draw.integers(0, 3, (700, 1)) * 10 * spread
    book = parts[:40].copy()
    codes, errors = nearest(grow(parts), book)
    expected = _apart(parts, book)
    assert (codes == expected.argmin(axis=1)).all() and (errors == expected.min(axis=1)).all()
    sums = entry_sums(grow(parts), book)
    assert all((sums[i, :-1] == parts[codes == i].sum(axis=0)).all() and sums[i, -1] == (codes == i).sum() for i in range(40))


def _fitted(vectors, entries, rounds):
    """Codes, errors and codebooks by comparing everything."""
    codes, errors, books = [], 0, []
    for parts in np.split(np.floor(1024 * vectors).astype(np.int64), 4, axis=1):
        book = parts[:entries].copy()
        for _ in range(rounds):
            owner = _apart(parts, book).argmin(axis=1)
            book = np.array([parts[owner == i].sum(axis=0) // (owner == i).sum() if (owner == i).any() else book[i] for i in range(len(book))])
        codes.append(_apart(parts, book).argmin(axis=1))
        errors = errors + _apart(parts, book).min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in code) for code in zip(*codes, strict=True)], errors, np.array(books)


@pytest.mark.parametrize("n", [1, 9, 900])
def test_codes_equal_brute_force(spark, n, monkeypatch):
    monkeypatch.setattr("sensorlake.llm.vector_codes.BLOCK_ROWS", 100)
    draw = np.random.default_rng(n)
    vectors = draw.normal(size=(n, 8)).astype(np.float32)
    vectors[n // 2 :] = vectors[0]  # one vector has many copies
    rows = [(i, v.tolist(), i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 4]
    rows += [(-i, v, 1, None, None) for i, v in enumerate(odd, 1)] if n > 1 else []
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=16, rounds=3)
    codes, errors, expected = _fitted(vectors.astype(np.float64), 16, 3)
    assert (books == expected).all()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == list(zip(range(n), codes, errors.tolist(), strict=True))


def test_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0 and coded.columns == ["vec_id", "label", "code", "error"]


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="smaller"):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 4, 1, "", 1)], SCHEMA))
