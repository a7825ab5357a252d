"""Packing texts into training sequences of a fixed length.

Every text becomes token ids and is cut into full windows and one shorter
rest.  Which rests share a sequence is planned on the histogram of their
lengths, which has at most as many bars as a window has tokens, however many
texts there are:

1. shallow combinations (two to five lengths that fill a window exactly) are
   listed, and non-negative least squares finds how often to repeat each so
   that together they use up the histogram;
2. the repeat counts are rounded down to what the histogram still holds;
3. what is left is packed greedily, longest first.

Pieces of one length are numbered, and the plan says which numbers go where.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, each, settled
from sensorlake.llm.vocabulary import read_tokenizer, token_ids, tokenizer_file

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"


def cut_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Windows and rests of every text's ids, with a checksum of each piece's
    ids and its number among the pieces of equal length in its task."""
    definition = read_tokenizer(tokenizer)
    ending = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = token_ids(definition), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(each(batch.column(0)), each(batch.column(1)), strict=True):
                ids = encoder.ids(text) + ending
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def combinations(lengths: list[int], window: int) -> list[tuple[int, ...]]:
    """Combinations of up to five of the given lengths that fill a window:
    each length with its complement, or with its complement shared out
    evenly, or with a large and a small share of it."""
    there, found = set(lengths), set()
    for length in lengths:
        rest = window - length
        if not rest:
            found.add((length,))
        for n in (1, 2, 3, 4):
            share, more = divmod(rest, n)
            found.add(tuple(sorted([length] + [share + 1] * more + [share] * (n - more), reverse=True)))
        for part in (3, 4, 6):
            found.add(tuple(sorted([length, rest // part, rest - rest // part], reverse=True)))
    return sorted(c for c in found if set(c) <= there)


def repeat_counts(combos: list[tuple[int, ...]], histogram: dict[int, int], steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that
    their lengths add up to the histogram, by accelerated projected
    gradients."""
    width = max(map(len, combos))
    size = max(histogram) + 1
    slots = np.array([[*c, *[0] * (width - len(c))] for c in combos])  # length 0 fills unused slots
    target = np.zeros(size)
    target[list(histogram)] = list(histogram.values())

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(slots.ravel(), np.repeat(x, width), size)
        out[0] = 0
        return out

    spread = np.ones(len(combos))
    for _ in range(20):  # the largest eigenvalue bounds the step
        grown = used(spread)[slots].sum(axis=1)
        spread = grown / np.linalg.norm(grown)
    bound = np.linalg.norm(used(spread)[slots].sum(axis=1)) * 1.05
    x = ahead = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(steps):
        gap = used(ahead) - target
        gap[0] = 0
        nearer = np.maximum(0, ahead - gap[slots].sum(axis=1) / bound)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = nearer + (momentum - 1) / faster * (nearer - x)
        x, momentum = nearer, faster
    return x


def plan(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and how often to use each; they use up the histogram."""
    left, chosen = Counter(histogram), []

    def use(combo: tuple[int, ...], times: int) -> None:
        chosen.append((combo, times))
        for length in combo:
            left[length] -= times

    if combos := combinations(sorted(histogram), window):
        counts = repeat_counts(combos, histogram)
        for at in np.argsort(-counts, kind="stable"):
            needs = Counter(combos[at])
            if times := min(int(counts[at]), *(left[length] // n for length, n in needs.items())):
                use(combos[at], times)

    lengths = sorted(length for length, n in left.items() if n)
    while lengths:
        combo, room = [], window
        taken: Counter = Counter()
        at = len(lengths)
        while at and (at := bisect_right(lengths, room, hi=at)):
            length = lengths[at - 1]
            if taken[length] < left[length]:
                combo.append(length)
                taken[length] += 1
                room -= length
            else:
                at -= 1
        use(tuple(combo), min(left[length] // n for length, n in taken.items()))
        lengths = [length for length in lengths if left[length]]
    return chosen


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` and their places in sequences of at
    most ``window`` tokens: ``(doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset)``.

    ``end_id`` ends every text, so a null or empty text is a piece of one
    token.  Repeated rows are packed as often as they occur; a null id stays
    null; an empty table gives no sequence.
    """
    spark = docs.sparkSession
    pieces = settled(cut_pieces(docs, tokenizer, window, end_id))
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs, next_id, used = [], 0, Counter()
    for combo, times in plan(histogram, window):
        offset = 0
        for length in combo:
            runs.append((length, used[length], used[length] + times, next_id, offset))
            used[length] += times
            offset += length
        next_id += times
    places = spark.createDataFrame(runs, "run_length long, first long, past long, first_sequence long, offset long")

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    inside = (F.col("length") == F.col("run_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("past"))
    # the plan's size is bounded by the window, not by the texts
    return numbered.join(F.broadcast(places), inside).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document, packed into sequences of 2048 tokens."""
    return pack(corpus(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))
