"""Mixing sources to target weights.

Large sources crowd out small ones.  Raising each source's share of the
tokens to an exponent below one flattens the mixture; the exponent is found
by bisection, so that the mixture reaches a wanted entropy without repeating
any source too often.

The weights are realised by whole passes over each source and a part of one
more.  A source is dealt into blocks by a hash, every pass visits its blocks
in an order of its own, and the last pass stops at the block that meets the
source's token budget.  Each source's documents are spread evenly over the
whole mixture.  The most plentiful source is passed exactly once, so every
document is used.

Sources are planned in Spark, so there may be any number of them.  Only a
histogram of their sizes reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, each, settled
from sensorlake.llm.vocabulary import read_tokenizer, token_ids, tokenizer_file

#: Blocks of each source; a source's tokens miss their target by less than
#: one block.
BLOCKS = 64

#: Sources whose sizes differ by less than about one part in this number are
#: counted together when the exponent is chosen.  So at most 44 times as many
#: sizes reach the driver.
FINENESS = 1000

#: A plan of up to so many rows is broadcast, a larger one is not.
MOST_BROADCAST = 500_000


def tempered(tokens: list[float], exponent: float, times: list[int] | None = None) -> list[float]:
    """Weights in proportion to the token shares raised to the exponent.
    ``times`` says how many sources have each size, if not one."""
    times = times or [1] * len(tokens)
    largest = max(tokens)
    powers = [(n / largest) ** exponent for n in tokens]
    total = math.fsum(p * t for p, t in zip(powers, times, strict=True))
    return [p / total for p in powers]


def entropy(weights: list[float], times: list[int] | None = None) -> float:
    """Between 0 and 1, which equal weights have."""
    times = times or [1] * len(weights)
    return -math.fsum(t * w * math.log(w) for w, t in zip(weights, times, strict=True) if w) / math.log(sum(times)) if sum(times) > 1 else 1.0


def passes(tokens: list[float], weights: list[float]) -> list[float]:
    """Passes over each source, at least one."""
    needed = [w / n for n, w in zip(tokens, weights, strict=True)]
    return [n / min(needed) for n in needed]


def bisect(holds: Callable[[float], bool], steps: int = 50) -> float:
    """The smallest exponent between 0 and 1 for which a condition that holds
    at 1 still holds."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def choose_exponent(tokens: list[float], most_passes: float, target_entropy: float, times: list[int] | None = None) -> float:
    """The exponent nearest to the natural shares that reaches the target
    entropy, or as near to it as the limit on passes allows."""
    within_limit = bisect(lambda x: max(passes(tokens, tempered(tokens, x, times))) <= most_passes)
    if entropy(tempered(tokens, 1.0, times), times) >= target_entropy:
        return 1.0
    reached = 1 - bisect(lambda x: entropy(tempered(tokens, 1 - x, times), times) >= target_entropy)
    return max(within_limit, reached)


def source_key() -> Column:
    """Tells a null source from every named one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def block_of(text: str = "text") -> Column:
    """The block of a document: equal documents share it."""
    return F.pmod(F.xxhash64("doc_id", text), F.lit(BLOCKS)).cast("int").alias("block")


def with_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, source, source_key, block, tokens)``."""
    definition = read_tokenizer(tokenizer)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encoder = token_ids(definition)
        return pa.array([len(encoder.ids(t)) // 4 for t in each(texts)], pa.int64())

    return docs.select(F.col("doc_id").cast("long"), "source", source_key(), block_of(), tokens("text").alias("tokens"))


def plan_blocks(counted: DataFrame, most_passes: float, target_entropy: float, seed: int) -> DataFrame:
    """``(source_key, block, turn, start, share)``: which pass visits a block,
    and which part of the mixture, from 0 to 1, its documents are spread over."""
    blocks = settled(counted.groupBy("source_key", "block").agg(F.sum("tokens").alias("size")))
    totals = blocks.groupBy("source_key").agg(F.sum("size").alias("total"))
    alike = totals.where("total > 0").groupBy(F.round(F.log("total") * FINENESS).alias("scale"))
    sizes = alike.agg(F.avg("total").alias("tokens"), F.count("*").alias("times"), F.max("total").alias("largest")).orderBy("scale").collect()
    wanted = F.lit(1.0)
    if sizes:
        exponent = choose_exponent([r["tokens"] for r in sizes], most_passes, target_entropy, [r["times"] for r in sizes])
        flattened = F.pow(F.lit(float(max(r["largest"] for r in sizes))) / F.col("total"), F.lit(1 - exponent))
        wanted = F.when(F.col("total") > 0, F.least(flattened, F.lit(float(max(1.0, most_passes))))).otherwise(1.0)
    visits = blocks.join(totals.withColumn("wanted", wanted), "source_key").withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil("wanted").cast("int") - 1)))
    # a source has at most BLOCKS rows for each pass
    visited = Window.partitionBy("source_key").orderBy("turn", F.xxhash64(F.lit(seed), "turn", "source_key", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.greatest(F.col("wanted") * F.col("total"), F.lit(1.0))
    visits = visits.withColumn("before", F.coalesce(F.sum("size").over(visited), F.lit(0)))
    # a block joins the last pass if that brings the sum nearer to the budget
    visits = visits.where((F.col("turn") == 0) | (F.col("before") + F.col("size") / 2 <= budget))
    share = F.when(F.col("total") > 0, F.col("size") / budget).otherwise(1.0)
    plan = settled(visits.select("source_key", "block", "turn", (F.col("before") / budget).alias("start"), share.alias("share")))
    return F.broadcast(plan) if plan.count() <= MOST_BROADCAST else plan


def mix(docs: DataFrame, tokenizer: str, most_passes: float = 2.0, target_entropy: float = 0.98, seed: int = 7) -> DataFrame:
    """Where each row of ``docs(doc_id, source, text)`` stands in the mixture:
    ``(doc_id, source, tokens, turn, at)``, one row for each pass that uses it.
    Sorting by ``at`` and ``doc_id`` gives the order of training.

    Documents without a source form a source.  Null and empty texts have no
    tokens but stay in; repeated rows are used alike; an empty table gives no
    row.
    """
    counted = settled(with_tokens(docs, tokenizer))
    plan = plan_blocks(counted, most_passes, target_entropy, seed)
    within = (F.pmod(F.xxhash64("doc_id", "turn"), F.lit(1_000_003)) + 0.5) / 1_000_003
    at = F.least(F.lit(1.0), F.col("start") + F.col("share") * within)
    return counted.join(plan, ["source_key", "block"]).select("doc_id", "source", "tokens", "turn", at.alias("at"))


def mixed_rows(docs: DataFrame, tokenizer: str, most_passes: float = 2.0, target_entropy: float = 0.98, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` themselves, each as often as the mixture uses it."""
    counted = with_tokens(docs, tokenizer).groupBy("source_key", "block").agg(F.sum("tokens").alias("tokens"))
    plan = plan_blocks(counted, most_passes, target_entropy, seed)
    plan = plan.select(F.col("source_key").alias("_source"), F.col("block").alias("_block"))
    return docs.join(plan, (source_key() == F.col("_source")) & (block_of() == F.col("_block"))).drop("_source", "_block")


def mixed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document in the mixture of all sources."""
    return mix(corpus(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))
