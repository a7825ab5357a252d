"""Quality rules that judge a text by how a public tokenizer splits it.

A vocabulary made from ordinary text splits ordinary text into few, varied
tokens.  Encoded data, symbol runs and broken encodings need more tokens, fall
back to single bytes, or repeat the same few tokens.  Three measures show it:
characters per token, the share of byte-fallback tokens, and the entropy of
the tokens relative to the most that a text of this length can have.

What is usual differs by language and by length: longer texts repeat more
tokens.  So bands are quartiles over all texts of one language and about one
length that pass the plain counting rules.  Copies of a text count once, or a
text with very many copies would be the only usual one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sensorlake.llm.common import corpus, each, settled
from sensorlake.llm.vocabulary import STORED_WORDS, tokenizer_file

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Measures and the least half-width of their bands: languages whose texts
#: are all alike would otherwise reject every small difference.
MEASURES = {"chars_per_token": 0.1, "byte_share": 0.1, "token_entropy": 0.03}

#: Quartiles of few texts are uncertain.  Those of all lengths of the language
#: count with them, as much as so many texts.
WIDE_TEXTS = 10


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur at least twice, first ones included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):  # each place in a window has its own odd factor
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    starts[twice] += 1
    starts[twice + window] -= 1
    return int((np.cumsum(starts) > 0).sum())


def counts(data: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = b"".join(words)
    characters = len(letters.decode())
    return len(words), characters, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


class WordPieces(dict):
    """Maps a word to its token ids, two bytes each."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(len(self.pieces))])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= STORED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.pieces.encode(word.decode(), num_threads=1), np.uint16).tobytes()
        return ids

    def measures(self, words: list[bytes], characters: int) -> tuple[float | None, float | None, float | None]:
        """None where the text has no word."""
        if not words:
            return None, None, None
        found = np.bincount(np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint16), minlength=len(self.is_byte))
        total = int(found.sum())
        shares = found[found > 0] / total
        entropy = float(-(shares * np.log(shares)).sum() / np.log(total)) if total > 1 else 1.0
        return characters / total, float(found[self.is_byte].sum() / total), entropy


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> WordPieces:
    return WordPieces(model)


def measure(docs: DataFrame, model: str) -> DataFrame:
    """Counts, tokenizer measures and the text's hash for each row of
    ``docs(doc_id, text, lang)``."""
    proto = Path(model).read_bytes()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(proto)
        for batch in batches:
            rows = []
            for data in each(batch.column(2)):
                data = data or b""
                words = data.split()
                counted = counts(data, words)
                rows.append((*counted, *pieces.measures(words, counted[1])))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
            types = [pa.int64()] * 5 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "lang", "text_hash", *COUNTS, *MEASURES])

    schema = f"doc_id long, lang string, text_hash long, {', '.join(f'{c} long' for c in COUNTS)}, {', '.join(f'{m} double' for m in MEASURES)}"
    return docs.selectExpr("cast(doc_id as long) doc_id", "lang", "cast(text as binary) data", "xxhash64(text) text_hash").mapInArrow(measured, schema)


def base_failed() -> Column:
    """Too short, or more than 30 % of the words lie in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _bands(texts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{prefix}_{m}") for m in MEASURES]
    return texts.groupBy(*[F.col(k).alias(f"{prefix}_{k}") for k in keys]).agg(F.count("*").alias(f"{prefix}_n"), *quartiles)


def judge(docs: DataFrame, model: str, spread: float = 3.0) -> DataFrame:
    """Each row of ``docs(doc_id, text, lang)`` with its counts, measures,
    ``base_failed`` and ``kept``.

    A text is kept if it passes the counting rules and each measure lies
    within ``spread`` interquartile ranges of the quartiles of its language
    and length.  The fewer texts a length has, the more its quartiles are drawn
    to those of the whole language.  Texts without a language have bands of their own.  A null
    text has no words and fails, repeated rows are judged alike, and an empty
    table gives no row.
    """
    half_octave = F.floor(2 * F.log2(F.greatest("n_words", F.lit(1)))).alias("size")
    measured = settled(measure(docs, model).select("*", base_failed().alias("base_failed"), half_octave))
    texts = measured.where(~F.col("base_failed")).groupBy("lang", "size", "text_hash").agg(*[F.min(m).alias(m) for m in MEASURES])
    near, wide = _bands(texts, ["lang", "size"], "near"), _bands(texts, ["lang"], "wide")
    joined = measured.join(near, F.col("lang").eqNullSafe(F.col("near_lang")) & (F.col("size") == F.col("near_size")), "left")
    joined = joined.join(wide, F.col("lang").eqNullSafe(F.col("wide_lang")), "left")
    usual, trust = F.lit(True), F.col("near_n") / (F.col("near_n") + WIDE_TEXTS)
    for m, least in MEASURES.items():
        low, high = (trust * F.col(f"near_{m}")[i] + (1 - trust) * F.col(f"wide_{m}")[i] for i in (0, 1))
        slack = F.greatest(spread * (high - low), F.lit(least))
        usual = usual & F.col(m).between(low - slack, high + slack)
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    return joined.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "lang", *MEASURES)


def document_quality(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The quality verdict on every document."""
    return judge(corpus(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))
