"""Ranked search by shared terms, scoring equal documents once.

Each document is reduced to the terms that the queries use, with their
numbers of occurrences.  At that size many documents are the same, not only
copies.  Those with equal bags and equal length weight form a class: they
are brought together by a hash and compared in full.  A class is scored once
against all queries, and only classes among a query's best are opened into
their documents, in ascending order of their ids.

Scores are integers, so the ranking does not depend on the order of sums.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, settled

#: Queries are handled in groups of at most about so many bytes of text, which
#: bounds the vocabulary that is sent to the tasks.
GROUP_BYTES = 8 * 2**20

#: Scores that a task holds at once.
BLOCK_SCORES = 2**18

#: Lower-cases A-Z and turns every other ASCII character into a space but for
#: letters and digits; bytes of other characters stay.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: The ids of documents without one come last.
_LAST = 2**63 - 1


def terms(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null one."""
    return text.translate(TERMS).split() if text else []


@dataclass
class Queries:
    """A group of queries, numbered from 0, and the terms they use."""

    ids: list[int]
    numbers: dict[bytes, int]
    askers: list[np.ndarray]  # for each term the queries that hold it

    @classmethod
    def of(cls, rows: list[tuple[int, bytes | None]]) -> Queries:
        numbers: dict[bytes, int] = {}
        askers: list[list[int]] = []
        for query, (_, text) in enumerate(rows):
            for term in dict.fromkeys(terms(text)):
                if numbers.setdefault(term, len(askers)) == len(askers):
                    askers.append([])
                askers[numbers[term]].append(query)
        return cls([i for i, _ in rows], numbers, [np.array(a) for a in askers])


class Best:
    """The ``most`` best classes of each query so far."""

    def __init__(self, queries: int, most: int):
        self.most, self.least = most, np.ones(queries, np.int64)
        self.held = np.empty((4, 0), np.int64)  # query, score, first document, class

    def add(self, scores: np.ndarray, first: np.ndarray, classes: np.ndarray) -> None:
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        held = np.hstack([self.held, [query, scores[row, query], first[row], classes[row]]])
        held = held[:, np.lexsort((held[2], -held[1], held[0]))]
        place = np.arange(held.shape[1]) - np.searchsorted(held[0], held[0])
        self.held = held[:, place < self.most]
        last = held[:, place == self.most - 1]
        self.least[last[0]] = last[1]


def bags(docs: DataFrame, queries: Queries) -> DataFrame:
    """``(doc_id, n, bag)`` of every document with a term: how many terms its
    text has, and those that queries use as pairs of number and occurrences."""
    numbers = queries.numbers

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = terms(text.as_py())
                if not words:
                    continue
                known = Counter(map(numbers.get, words))
                known.pop(None, None)
                ids.append(doc_id.as_py())
                sizes.append(len(words))
                found.append(array("I", [x for pair in sorted(known.items()) for x in pair]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(counted, "doc_id long, n long, bag binary")


def _postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every entry of the rows' bags."""
    found = batch.column("bag")
    pairs = np.frombuffer(b"".join(found.to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)
    sizes = np.array([len(bag.as_buffer()) // 8 for bag in found])
    return np.repeat(np.arange(len(sizes)), sizes), pairs[:, 0], pairs[:, 1]


def document_frequencies(classes: DataFrame, vocabulary: int) -> np.ndarray:
    """In how many documents each term of the queries occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary, np.int64)
        for batch in batches:
            if batch.num_rows:
                row, term, _ = _postings(batch)
                np.add.at(found, term, batch.column("members").to_numpy()[row])
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "docs"])

    summed = classes.select("bag", "members").mapInArrow(counted, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    frequencies = np.zeros(vocabulary, np.int64)
    frequencies[summed["term"].to_numpy()] = summed["docs"].to_numpy()
    return frequencies


def best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, most: int) -> DataFrame:
    """``(query, score, first, class)``: each query's best classes.  Of equal
    scores, the class with the smallest document comes first; so no document
    among the best ``most`` can belong to another class."""
    askers, n = queries.askers, len(queries.ids)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n, most)
        for whole in batches:
            for start in range(0, whole.num_rows, size := max(1, BLOCK_SCORES // n)):
                batch = whole.slice(start, size)
                row, term, often = _postings(batch)
                gain = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * batch.column("m").to_numpy()[row]))
                order = np.argsort(term, kind="stable")
                row, gain = row[order], gain[order]
                used, starts = np.unique(term[order], return_index=True)
                scores = np.zeros((batch.num_rows, n), np.int64)
                for t, a, b in zip(used, starts, [*starts[1:], len(row)], strict=True):
                    scores[row[a:b, None], askers[t]] += gain[a:b, None]
                best.add(scores, batch.column("first").to_numpy(), batch.column("class").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.held], ["query", "score", "first", "class"])

    found = classes.select("class", "first", "m", "bag").mapInArrow(scored, "query long, score long, first long, class long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first", "class"))
    return found.withColumn("place", place).where(F.col("place") <= most).drop("place")


def _search(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    found = settled(bags(docs, queries))
    total = found.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # documents of average length have m = 100
    m = F.expr(f"50 + (cast(50 * n as decimal(38, 0)) * {total['docs']}) div {max(total['terms'], 1)}")
    found = found.where(F.length("bag") > 0).select("doc_id", m.alias("m"), F.xxhash64("bag").alias("hash"), "bag")
    alike = ["hash", "m", "bag"]
    classes = found.groupBy(*alike).agg(F.coalesce(F.min("doc_id"), F.lit(_LAST)).alias("first"), F.count("*").alias("members"))
    classes = settled(classes.withColumn("class", F.monotonically_increasing_id()))

    often = document_frequencies(classes, len(queries.askers))
    weights = np.array([floor(1000 * log((2 * total["docs"] + 2) / (2 * int(df) + 1))) for df in often], np.int64)
    best = settled(best_classes(classes, queries, weights, most))

    # at most ``most`` small rows for each query: safe to send to every task
    wanted = F.broadcast(best.select("class").distinct())
    opened = classes.join(wanted, "class").select("class", *alike)
    some = F.broadcast(opened.select("hash", "m").distinct())
    ids = F.row_number().over(Window.partitionBy(*alike).orderBy(F.asc_nulls_last("doc_id")))
    members = found.join(some, ["hash", "m"]).withColumn("nth", ids).where(F.col("nth") <= most)
    members = members.join(opened, alike).select("class", "doc_id")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.select("query", "score", "class").join(members, "class").withColumn("rank", F.row_number().over(order))
    named = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.where(F.col("rank") <= most).join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each row of ``items(item_id,
    text)`` the ``most`` rows of ``docs(doc_id, text)`` with the highest score
    above 0, equal scores by ascending ``doc_id``.

    Terms are runs of letters and digits, and of any characters beyond ASCII;
    only A-Z are lower-cased.  A rare term weighs more, and each further
    occurrence adds less, the more so in a long document.  Null and empty texts
    have no term, match nothing and are not counted.  Repeated rows are ranked
    each, a document without an id comes last among equals, and an empty
    table on either side gives no row.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = ceil(size / GROUP_BYTES)
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        queries = Queries.of([tuple(r) for r in rows])
        if queries.askers:
            found = _search(docs, queries, most)
            results = found if groups == 1 else results.unionByName(found)
    return results


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that each benchmark item resembles most."""
    return search(corpus(spark, folder), corpus(spark, folder, "benchmark"))
