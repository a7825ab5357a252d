"""Token ids of whole texts, word by word.

Byte-level tokenizers first split a text into words by a fixed pattern and
then encode each word alone.  Texts repeat their words, so every worker
encodes a distinct word once and joins the stored ids, which gives the same
ids as encoding the text at ten times the speed.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import cached_property, lru_cache
from pathlib import Path

import regex
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level tokenizers.
BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Stored words of one worker; beyond this the store starts anew, to bound memory.
STORED_WORDS = 300_000


class UnassignedCharacter(Exception):
    """A word holds a character that this Unicode version does not know, so
    the tokenizer may split the text elsewhere."""


def check_characters(word: str) -> None:
    if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
        raise UnassignedCharacter(word)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text.  It is read once, where the job starts, and
    sent to the tasks: executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def special_pattern(definition: dict) -> regex.Pattern | None:
    """Matches the special strings that the tokenizer finds inside texts."""
    found = [regex.escape(t["content"]) for t in definition["added_tokens"]]
    return regex.compile(f"({'|'.join(sorted(found, key=len, reverse=True))})") if found else None


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable ones stand for themselves, the others follow from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


#: For words of few ids.
PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]


def _packed(ids: list[int]) -> bytes:
    return PACK[len(ids)](*ids) if len(ids) < len(PACK) else struct.pack(f"<{len(ids)}I", *ids)


class LooseSpace(Exception):
    """White space stands beside a space, so the words around it depend on it."""


class TokenIds(dict):
    """Maps a run of characters between spaces to the ids of a space and the
    run, as little-endian unsigned 32-bit integers."""

    def __init__(self, text: str):
        super().__init__()
        definition = json.loads(text)
        splitter = definition["pre_tokenizer"]
        if definition["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizers are encoded word by word")
        self.definition = text
        self.special = special_pattern(definition)
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        if any(vocabulary["".join(pair)] != 256 + rank for rank, pair in enumerate(merges)):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(of_letter.__getitem__, token)): rank for token, rank in vocabulary.items() if rank < 256 + len(merges)}
        self.merger = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, run: str) -> bytes:
        if not run or run[0].isspace() or run[-1].isspace():
            raise LooseSpace
        # a run of plain letters is one word, and needs no splitting
        ids = _packed(self.merger.encode_ordinary(" " + run)) if run.isascii() and run.isalpha() else self._by_words(" " + run)
        if len(self) >= STORED_WORDS:
            self.clear()
        self[run] = ids
        return ids

    def _by_words(self, text: str) -> bytes:
        check_characters(text)
        return b"".join([_packed(self.merger.encode_ordinary(word)) for word in BYTE_LEVEL.findall(text)])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """For texts that cannot go word by word; most workers never need it."""
        return Tokenizer.from_str(self.definition)

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def ids(self, text: str | None) -> bytes:
        """The whole text's ids; none for a null or empty text."""
        if not text:
            return b""
        try:
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                return b"".join(self._encode(p) if i % 2 else self.ids(p) for i, p in enumerate(parts))
            first, *others = text.split(" ")
            if not first or first[-1].isspace():
                return self._by_words(text)
            return self._by_words(first) + b"".join(map(self.__getitem__, others))
        except LooseSpace:
            return self._in_order(text)
        except UnassignedCharacter:
            return self._encode(text)

    def _in_order(self, text: str) -> bytes:
        try:
            return self._by_words(text)
        except UnassignedCharacter:
            return self._encode(text)


@lru_cache(maxsize=2)
def token_ids(text: str) -> TokenIds:
    """The worker's encoder for one tokenizer file, kept between tasks."""
    return TokenIds(text)
