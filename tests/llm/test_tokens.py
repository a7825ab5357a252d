"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm.packing import pack, plan
from sensorlake.llm.token_counts import count_tokens, prefix_counts
from sensorlake.llm.vocabulary import read_tokenizer, token_ids


def _sorted(rows):
    return sorted(rows, key=str)


def test_counts_equal_the_library(docs, nothing, rows, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    got = count_tokens(docs, path, limit=100).collect()
    expected = []
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 100))
    assert _sorted(tuple(r)[:4] for r in got) == _sorted(expected)
    assert count_tokens(nothing, path).count() == 0


TEXTS = st.text(st.sampled_from("abcdeTHE 's\n\t.,#1éİΣ日<|>"), max_size=60)


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, budget=st.integers(1, 12))
def test_the_longest_fitting_prefix(tokenizers, text, budget):
    counter = prefix_counts(read_tokenizer(f"{tokenizers}/word_bpe_49k.json"))
    counts = [len(counter.tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    assert counter.count(text) == counts[-1]
    if len(counter.normal(text)) == len(text):
        fitting = counter.fitting(text, budget)
        assert fitting == max(n for n, count in enumerate(counts) if count <= budget)


@settings(max_examples=150, deadline=None)
@given(text=TEXTS)
def test_ids_equal_the_library(tokenizers, text):
    encoder = token_ids(read_tokenizer(f"{tokenizers}/byte_bpe_50k.json"))
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.ids(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_pieces_restore_the_texts_and_fill_sequences(docs, nothing, rows, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pieces = pack(docs, path, window=64).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected.append((doc_id, start, len(piece), zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)), len(ids)))
    assert _sorted(tuple(r)[:5] for r in pieces) == _sorted(expected)
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
    assert pack(nothing, path).count() == 0


@pytest.mark.parametrize("histogram", [{5: 3}, {64: 2, 1: 1}, {n: 40 for n in range(1, 65)}, {33: 100}])
def test_the_plan_uses_up_the_histogram(histogram):
    used, sequences = Counter(), 0
    for combo, times in plan(histogram, 64):
        assert sum(combo) <= 64
        sequences += times
        for length in combo:
            used[length] += times
    assert used == histogram
    if len(histogram) == 64:
        assert sequences <= 1.01 * sum(length * n for length, n in histogram.items()) / 64 + 1


@pytest.mark.parametrize("letters, size", [("etaoin", 1_000_000), ("日本語文字", 110_000), ("ab", 49), ("né", 30)])
def test_one_unbroken_word(tokenizers, letters, size):
    draw = random.Random(size)
    word = "".join(draw.choices(letters, k=size))
    definition = read_tokenizer(f"{tokenizers}/word_bpe_49k.json")
    counter, library = prefix_counts(definition), Tokenizer.from_str(definition)
    assert counter.count(word) == len(library.encode(word, add_special_tokens=False).ids)
    short = word[:300]
    assert counter.word_prefixes(short) == [len(library.encode(short[:n], add_special_tokens=False).ids) for n in range(1, len(short) + 1)]
