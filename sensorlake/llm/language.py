"""Language identification by compression.

A compressor that starts with text of some language as its dictionary writes
other text of that language shortest.  Each text's words are compressed once
per language, and the shortest result wins; between equal results, which very
short texts have, the more common language does.  The margin to the second
shortest is the score: when it is narrow, the language is doubtful.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import corpus, each

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[\P{L}]+")
UNKNOWN = "und"

#: Texts are compressed in parts of so many characters.  A longer part would
#: mostly be found in itself, not in the dictionaries.
PART = 4096


def learn(docs: DataFrame, per_language: int = 400, characters: int = 240_000, all_characters: int = 120_000_000) -> dict[str, bytes]:
    """A dictionary for each language of ``docs(text, lang)``, the most common
    language first.

    It is made of a sample: about ``per_language`` texts of each language,
    and from each a stretch at a random place, so long that together they have
    about ``characters``.  Rare languages give longer stretches, since a longer
    dictionary alone would win texts.  All dictionaries together have about
    ``all_characters``: the more languages there are, the shorter is each.
    These limits bound what reaches the driver.  Copies of a text count once, so that they do not crowd out the
    others.  Rows without text or language teach nothing."""
    usable = docs.select("text", "lang").where("text is not null and lang is not null")
    texts_of = usable.groupBy("lang", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("copies"))
    sizes = {r["lang"]: r["texts"] for r in texts_of.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    if not sizes:
        return {}
    characters = min(characters, all_characters // len(sizes))
    n = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    share, stretch = F.lit(per_language) / n, F.ceil(F.lit(characters) / F.least(n, F.lit(per_language))).cast("int")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    start = 1 + F.pmod(F.hash("text"), F.greatest(F.length("text") - stretch, F.lit(1)))
    chosen = usable.where(draw < share).dropDuplicates(["lang", "text"]).select("lang", F.substring("text", start, stretch).alias("text"))
    texts = defaultdict(list)
    for row in chosen.orderBy(F.xxhash64("text"), "text").collect():
        if len(texts[row["lang"]]) < 2 * per_language:
            texts[row["lang"]].append(distinct_words(row["text"]))
    return {lang: " ".join(texts[lang]).encode() for lang in sizes if texts[lang]}


def distinct_words(text: str) -> str:
    """Each word once: a repeated word says nothing more about the language,
    and would be found in the text itself, not in a dictionary."""
    return " ".join(dict.fromkeys(NOT_LETTERS.sub(" ", text.lower()).split()))


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...]):
        self.languages = [lang for lang, _ in dictionaries]
        self.compressors = []
        for _, data in dictionaries:
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            parameters = zstandard.ZstdCompressionParameters.from_level(6, source_size=PART, dict_size=len(data), write_content_size=0, write_checksum=0, write_dict_id=0)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=parameters))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        words = distinct_words(text)
        parts = [words[i : i + PART].encode() for i in range(0, len(words), PART)]
        sizes = [sum(len(c.compress(p)) for p in parts) for c in self.compressors]
        best, *others = sorted(range(len(sizes)), key=sizes.__getitem__)
        return self.languages[best], 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``score`` (0 to 1) and
    ``doubtful``: whether the score is not above ``least_margin``.

    A null text, or one without a letter, is ``und`` with score 0.  Columns
    of these names in ``docs`` are replaced.  Rows are judged one by one, so
    repeated rows are judged alike and an empty table gives no row."""
    known = tuple(dictionaries.items())

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        judge = Compressors(known)  # made in milliseconds, so no worker keeps it
        found = [judge.predict(t) for t in each(texts)]
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # called nondeterministic, so that a filter on the result does not judge every text a second time
    named = docs.withColumn("lang_pred", predicted.asNondeterministic()("text"))
    named = named.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred"))
    return named.withColumn("doubtful", F.col("score") <= least_margin)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  Two thirds of the documents, chosen
    by a checksum of their ids, teach; the others are held out."""
    docs = corpus(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs, learn(docs.where("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")
