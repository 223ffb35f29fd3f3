"""Token counts and packing against the tokenizer library and brute force."""

import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playerpulse.llm.packing import best_fit, empty_bins, pack
from playerpulse.llm.token_counts import count_by_chunks, token_counts
from playerpulse.llm.tokens import WordTokenizer

# Texts made up for the tests: odd white space, special strings, marks, a giant word.
TEXTS = [None, "", " \n ", "Hello, WORLD's end", "x <|endoftext|> y <|ENDOFTEXT|>", "é ́a\xa0b c İ", "ab1" * 9000, "the cat sat. " * 4000]


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text(tokenizer_json, library):
    words = WordTokenizer(tokenizer_json)
    found = words.encode([text or "" for text in TEXTS], characters=50)
    assert [np.frombuffer(one, "<u4").tolist() for one in found] == [ids(library, text) for text in TEXTS]


def test_letters_and_marks_are_learnt_once(tokenizer_json, library, monkeypatch):
    words = WordTokenizer(tokenizer_json)
    learnt, ids_of = [], words._ids
    monkeypatch.setattr(words, "_ids", lambda library, texts: learnt.extend(texts) or ids_of(library, texts))
    texts = ["Straße%%% straße, straße.", "à### straße### à, À%%%", "it's à!'s x\x85y, \u2028 à-b a1. <|à ..."]  # made up
    found = list(words.encode(texts, characters=1))
    assert [np.frombuffer(one, "<u4").tolist() for one in found] == [ids(library, text) for text in texts]
    assert [learnt.count(part) for part in ("straße", "à", "###", "%%%")] == [1] * 4


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (64, 16), (1000, 100)])
def test_chunks_count_as_the_whole_text(tokenizer_json, library, chunk, overlap):
    words = WordTokenizer(tokenizer_json)
    for text in TEXTS[1:-2] + ["ab1" * 300 + " c d " * 50, "the cat sat. " * 300]:
        assert count_by_chunks(words, text, chunk, overlap) == len(ids(library, text))


def test_token_counts_of_a_table(documents, tokenizer_json, library):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, "a b")]
    found = token_counts(documents(rows), tokenizer_json, limit=3, chunk_from=5000).collect()
    expected = [(i, len((t or "").encode()), len(ids(library, t)), len(ids(library, t)) > 3) for i, t in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_counts(documents([]), tokenizer_json).count() == 0


def fewest_bins(lengths, size):
    return min(
        len(set(bins))
        for bins in product(range(len(lengths)), repeat=len(lengths))
        if max(np.bincount(bins, lengths)) <= size
    )


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=5))
def test_bins_are_valid_and_near_the_fewest(lengths):
    sizes = np.array(lengths)
    bins = empty_bins(sizes, best_fit(sizes, 10), 10)
    assert np.bincount(bins, sizes).max() <= 10
    assert len(set(bins.tolist())) <= fewest_bins(lengths, 10) + 1


def test_local_search_moves_and_exchanges():
    # bins {6}, {5,4}, {3,2}: the last is emptied by moving 3 and exchanging
    lengths = np.array([6, 5, 4, 3, 2])
    found = empty_bins(lengths, np.array([0, 1, 1, 2, 2]), 10)
    assert len(set(found.tolist())) == 2
    assert np.bincount(found, lengths).max() <= 10


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=2, max_size=40))
def test_local_search_ends_only_without_a_step(lengths):
    sizes = np.array(lengths)
    bins = empty_bins(sizes, np.arange(len(sizes)) // 2 if max(lengths) <= 15 else np.arange(len(sizes)), 30)
    fill = np.bincount(bins, sizes)
    assert fill.max() <= 30
    if np.count_nonzero(fill) == max(-(-sizes.sum() // 30), np.count_nonzero(2 * sizes > 30)):
        return
    for item, low in enumerate(bins):
        for other in set(bins) - {low}:
            held = np.sort(sizes[bins == other])
            for back in [0, *held, *(held[1:] + held[:-1])]:
                gain = sizes[item] - back
                assert gain <= 0 or fill[other] <= fill[low] or fill[other] + gain > 30


def test_packing_keeps_every_token_once(documents, tokenizer_json, library):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(3, TEXTS[3])]
    found = pack(documents(rows), tokenizer_json, size=64, group=20).collect()
    by_doc = {i: ids(library, t) + [0] for i, t in rows}
    for row in found:
        part = by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.start == 64 * row.piece and len(part) == row.length <= 64
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == row.ids_crc32
    assert sum(r.length for r in found) == sum(len(by_doc[i]) for i, _ in rows)
    sequences = {}
    for row in sorted(found, key=lambda r: r.offset):
        assert sequences.setdefault(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] += row.length
    assert max(sequences.values()) <= 64
    assert pack(documents([]), tokenizer_json).count() == 0
