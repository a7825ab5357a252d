"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the tables.  Its result is written as Parquet and read again, so a
lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, settled
from sensorlake.llm.language import identify, learn
from sensorlake.llm.mixing import mixed_rows
from sensorlake.llm.packing import pack
from sensorlake.llm.secrets import mask_secrets
from sensorlake.llm.simhash import near_duplicates
from sensorlake.llm.vocabulary import tokenizer_file
from sensorlake.session import new_run_dir

TOKENIZER = "byte_bpe_50k.json"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text is null or has no letter, and those whose
    language is doubtful; ``lang`` becomes the language found.  Other columns
    keep their values, whatever their names, and repeated rows stay."""
    rows = docs.select("text", F.struct("*").alias("row"))
    judged = identify(rows, learn(docs)).where("lang_pred != 'und' and not doubtful")
    return judged.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.
    Of several rows with that id the first by text stays; rows without an id
    stay."""
    kept = settled(near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").count())
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text", F.xxhash64(*docs.columns)))
    repeated = docs.join(kept.where("count > 1"), "doc_id", "left_semi").select(F.struct("*").alias("row"), first.alias("nth"))
    single = docs.join(kept.where("count = 1"), "doc_id", "left_semi")
    return single.unionByName(repeated.where("nth = 1").select("row.*")).unionByName(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets inside the texts; no document goes, and null texts stay."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources, each at most twice, so that no
    source crowds out the others.  Documents without a source form one, and
    those without text stay once."""
    return mixed_rows(docs, tokenizer_file(TOKENIZER))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents and their places in training sequences.  A
    null or empty text is a piece of one token, its end."""
    return pack(docs, tokenizer_file(TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs, output = corpus(spark, folder), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
