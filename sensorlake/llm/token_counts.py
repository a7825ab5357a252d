"""Exact token counts, at the end of a text and at every prefix of it.

A merging tokenizer keeps a useful property: the tokens of a prefix are found
from those of shorter prefixes.  For each position of a word exactly one
token ends there and also stands next to the last token of the prefix before
it without merging with it.  One pass therefore stores, for every prefix, its
last token and its number of tokens.  Sums over words extend this to whole
texts, so the longest prefix within a token budget is looked up, not found by
encoding again.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sensorlake.llm.common import corpus, each
from sensorlake.llm.vocabulary import STORED_WORDS, UnassignedCharacter, byte_letters, check_characters, read_tokenizer, special_pattern, tokenizer_file

#: Words as lower-casing tokenizers with word ends split them; spaces vanish.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Control characters that Python takes for white space and tokenizers do not.
NOT_SPACES = regex.compile("[\x1c-\x1f]")

#: Words of up to so many bytes share their stored prefixes.
SHARED_LENGTH = 48

#: Runs of up to so many characters are remembered whole.
STORED_RUN = 1000

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"


def _store(store: dict, key: object, value: object) -> None:
    if len(store) >= STORED_WORDS:
        store.clear()
    store[key] = value


class PrefixCounts(dict):
    """Maps a run of characters without spaces to its number of tokens, and
    answers for prefixes."""

    def __init__(self, text: str):
        super().__init__()
        definition = json.loads(text)
        model = definition["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("prefix counts need a merging tokenizer with word ends")
        self.tokenizer = Tokenizer.from_str(text)
        self.special = special_pattern(definition)
        self.end = model["end_of_word_suffix"]
        self.vocabulary = set(model["vocab"])
        self.longest = max(map(len, self.vocabulary))
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = byte_letters()
        self.together: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.prefixes: dict[str, tuple[str, int]] = {}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            token = token[: -len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            never = len(self.ranks)
            rank, at = min((self.ranks.get(pair, never), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == never:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stand(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves these neighbouring tokens as they are."""
        key = (left, right)
        found = self.together.get(key)
        if found is None:
            found = self._merged([*self._symbols(left), *self._symbols(right)]) == [t for t in key if t]
            _store(self.together, key, found)
        return found

    def _prefix(self, word: str, at: int, end: str = "") -> tuple[str, int]:
        """The last token and the number of tokens of ``word[:at]``, which is
        a word of its own if ``end`` is given.  Open prefixes are stored by
        their text, so that words share them."""
        if not at:
            return "", 0
        key = word[:at]
        if not end and (known := self.prefixes.get(key)):
            return known
        for start in range(max(0, at - self.longest), at):
            token = word[start:at] + end
            if token in self.vocabulary:
                last, count = self._prefix(word, start)
                if self._stand(last, token):
                    if not end:
                        _store(self.prefixes, key, (token, count + 1))
                    return token, count + 1
        raise ValueError(f"no token ends at {at} in {word!r}")

    def _after(self, word: str, at: int, sizes: array, counts: array, end: str = "") -> tuple[int, int]:
        """The length of the last token of ``word[:at]`` and the number of its
        tokens, from those of all shorter prefixes."""
        for start in range(max(0, at - self.longest), at):
            token = word[start:at] + end
            if token in self.vocabulary and self._stand(word[start - sizes[start] : start], token):
                return at - start, counts[start] + 1
        raise ValueError(f"no token ends at {at} in a word of {len(word)} bytes")

    def _long_word(self, word: str) -> tuple[array, array]:
        """The last token's length and the number of tokens at every prefix of
        a long word, which shares them with no other: a few bytes each."""
        sizes, counts = array("H", [0]), array("Q", [0])
        for at in range(1, len(word)):
            size, count = self._after(word, at, sizes, counts)
            sizes.append(size)
            counts.append(count)
        return sizes, counts

    def _spelled(self, word: str) -> str:
        return "".join([self.letters[b] for b in word.encode()])

    def word_count(self, word: str) -> int:
        count = self.words.get(word)
        if count is None:
            check_characters(word)
            spelled = self._spelled(word)
            if len(spelled) > SHARED_LENGTH:
                return self._after(spelled, len(spelled), *self._long_word(spelled), self.end)[1]
            count = self._prefix(spelled, len(spelled), self.end)[1]
            _store(self.words, word, count)
        return count

    def __missing__(self, run: str) -> int:
        count = sum(map(self.word_count, WORDS.findall(run)))
        if len(run) <= STORED_RUN:
            _store(self, run, count)
        return count

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of the word's first 1, 2, ... characters, each taken as a
        word of its own, as it is when a text is cut there."""
        spelled = self._spelled(word)
        ends = accumulate(len(character.encode()) for character in word)
        if len(spelled) > SHARED_LENGTH:
            known = self._long_word(spelled)
            return [self._after(spelled, at, *known, self.end)[1] for at in ends]
        return [self._prefix(spelled, at, self.end)[1] for at in ends]

    @staticmethod
    def normal(text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; 0 for a null or empty one."""
        if not text:
            return 0
        try:
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                return sum(1 if i % 2 else self.count(p) for i, p in enumerate(parts))
            normal = self.normal(text)
            runs = WORDS.findall(normal) if NOT_SPACES.search(normal) else normal.split()
            return sum(map(self.__getitem__, runs))
        except UnassignedCharacter:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def fitting(self, text: str | None, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens.

        Where lower-casing changes a text's length, or it holds special
        strings, prefixes are compared by their counts instead; a prefix
        that ends inside the last word is then the shortest that fills the
        budget or more."""
        if not text:
            return 0
        normal = self.normal(text)
        if len(normal) != len(text) or (self.special and self.special.search(text)):
            return bisect_right(range(1, len(text) + 1), budget, key=lambda n: self.count(text[:n]))
        try:
            total = 0
            for word in WORDS.finditer(normal):
                more = self.word_count(word[0])
                if total + more > budget:
                    fits = [n for n, count in enumerate(self.word_prefixes(word[0]), 1) if total + count <= budget]
                    return word.start() + (fits[-1] if fits else 0)
                total += more
            return len(text)
        except UnassignedCharacter:
            return bisect_right(range(1, len(text) + 1), budget, key=lambda n: self.count(text[:n]))


@lru_cache(maxsize=2)
def prefix_counts(text: str) -> PrefixCounts:
    """The worker's counter for one tokenizer file, kept between tasks."""
    return PrefixCounts(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: the text's UTF-8 bytes and
    tokens, whether it has more than ``limit`` tokens, and how many of its
    characters fit that limit.

    ``tokenizer`` is the path of a tokenizer file.  A null text counts as
    empty.  Rows are counted one by one, without a shuffle, so repeated rows
    and null ids simply give a row each and an empty table gives none.
    """
    definition = read_tokenizer(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counts(definition)
        for batch in batches:
            rows = []
            for text in each(batch.column(1)):
                tokens = counter.count(text)
                fitting = counter.fitting(text, limit) if tokens > limit else len(text or "")
                rows.append((len((text or "").encode()), tokens, tokens > limit, fitting))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(counted, COUNTS_SCHEMA)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, against a limit of 2048 tokens."""
    return count_tokens(corpus(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizers))
