"""Hashing of words and shingles, packing plans and byte-pair merges, without a session."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from twinledger.llm import fingerprint, packing, text
from twinledger.llm.byte_pairs import PATTERN, BytePairs, rank_table

# invented texts with odd white space, letters of several scripts, and no words at all
TEXTS = ["", " \t\n", "One", "one two three", "a b c d e", "A b\tc d\ne f", "a b c d e f a b c d e f",
         "Grüße aus Köln, çà et là!", None, "x" * 70_000, "word " * 30_000, "日本語 テキスト 👍🏽 a b c"]


def shingle_sets(value: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_shingles_match_sets_of_strings():
    got = []
    for _, _, units, bounds in text.slices(pa.array(TEXTS, pa.string())):
        grams, at = text.shingles(units, bounds)
        got += [set(grams[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
    wanted = [shingle_sets(x) for x in TEXTS]
    assert [len(x) for x in got] == [len(x) for x in wanted]
    for i in range(len(TEXTS)):
        for j in range(i):
            assert len(got[i] & got[j]) == len(wanted[i] & wanted[j])


def test_a_short_text_is_contained_in_a_long_one():
    # invented words; each short text has 15 shingles
    words = [f"w{i}" for i in range(4000)]
    parts = [" ".join(words[i:i + 19]) for i in range(0, 3900, 19)]
    whole, empty, *short = fingerprint.sketches(pa.array([" ".join(words), "", *parts]))
    found = [fingerprint.containment(x, whole) for x in short]
    assert set(found) == {1.0, None} and found.count(None) < len(found) / 4
    assert fingerprint.containment(empty, whole) == 1.0
    assert fingerprint.containment(whole, empty) == 0.0


@pytest.mark.parametrize("seed", range(4))
def test_packing_uses_every_token_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.concatenate((rng.integers(1, 3000, 400), rng.integers(1, 40_000, 9), [4096, 8192, 1]))
    windows, left = packing.packed(lengths[:(0, 1, 40, 412)[seed]].tolist())
    assert all(sum(n for _, _, n in w) == packing.WINDOW for w in windows)
    assert sum(n for _, _, n in left) < packing.WINDOW
    pieces = sorted(p for w in [*windows, left] for p in w)
    for d in range((0, 1, 40, 412)[seed]):
        at = 0
        for _, start, n in [p for p in pieces if p[0] == d]:
            assert start == at and n > 0
            at += n
        assert at == lengths[d]


def test_byte_pairs_match_the_library():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S").replace(
        r"[^\s", r"[^\s")
    wanted = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=rank_table(path), special_tokens={})
    pairs = BytePairs(path)
    odd = ["it's  we'll\r\n\r\n  12345 ---- <|endoftext|>", "\x1c\x1d a\x85b  c", "aaaaaaaaaaaaaaaaaaaaaaaa",
           "ab" * 3000, " ", "﻿​́"]
    for value in [x for x in TEXTS if x is not None and len(x) < 70_000] + odd:
        ids = pairs.encode(value)
        assert ids == wanted.encode_ordinary(value)
        assert pairs.decode(ids) == value.encode()
    assert pairs.encode(None) == []


def test_words_of_letters_are_encoded_without_a_search(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Every WORD here has only letters"
    wanted = packing.WordEncoder(path).tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "PARTS", None)
    found = packing.WordEncoder(path)([text])[0]
    assert np.frombuffer(found, "<u4").tolist() == [*wanted, 2]
