"""Word splitting and n-gram hashing match plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from weekledger.llm.arrays import pack, pack_varints, unpack, unpack_varints
from weekledger.llm.text import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    iter_chunks,
    ngram_hashes,
)

TEXTS = st.lists(st.text("aAb1É ,\n\x00 ", max_size=25), max_size=6)
PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_words_and_byte_spans_match_regex(texts, separators):
    matches_by_text = [
        list(re.finditer(PATTERNS[separators], text.encode().lower())) for text in texts
    ]
    words = Words(pa.array(["cut off", *texts])[1:], separators)
    indices = np.arange(len(words.codes))
    assert words.counts.tolist() == [len(matches) for matches in matches_by_text]
    assert words.phrases(indices, indices + 1).to_pylist() == [
        match[0].decode() for matches in matches_by_text for match in matches
    ]
    assert list(zip(*words.byte_spans(indices, indices + 1))) == [
        match.span() for matches in matches_by_text for match in matches
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width, end_aligned):
    tokens_by_text = [text.encode().lower().split() for text in texts]
    ngrams = [
        tuple(
            tokens[max(0, i + 1 - width) : i + 1]
            if end_aligned
            else tokens[i : i + width]
        )
        for tokens in tokens_by_text
        for i in range(len(tokens))
    ]
    words = Words(pa.array(texts, pa.string()))
    hashes = ngram_hashes(words.hashes(), words.offsets, width, end_aligned).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=20), max_size=8).map(b" ".join), max_size=4)
)
def test_word_hashes_match_xxhash_for_any_length(texts):
    expected = [
        xxhash.xxh3_64_intdigest(word)
        for text in texts
        for word in text.lower().split()
    ]
    assert Words(pa.array(texts, pa.binary())).hashes().tolist() == expected


def test_only_long_words_are_hashed_individually(monkeypatch):
    words = [b"%d" % i + b"x" * (i % 12) for i in range(70_000)] + [b"y" * 17]
    original_digest = xxhash.xxh3_64_intdigest
    calls = []
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: calls.append(word) or original_digest(word),
    )
    assert Words(pa.array([b" ".join(words)])).hashes().tolist() == list(
        map(original_digest, words)
    )
    assert calls == words[-1:]


def test_chunks_have_bounded_size_and_do_not_split_rows():
    texts = ["a" * length for length in (3, 0, 40, 4, 4, 4, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=8)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 8 for chunk in chunks)


def test_pack_unpack_round_trip():
    packed = pack(np.arange(5), [0, 2, 2, 5])
    values, offsets = unpack(pa.chunked_array([packed[1:], packed[:1]]), np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 0, 1], [0, 0, 3, 5])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.sampled_from([0, -65, 64, 8192, -(2**63), 2**63 - 1]),
        )
    )
)
def test_varints_round_trip_any_int64_rows(rows):
    values = np.array(rows, np.int64).reshape(-1, 2)
    midpoint = len(rows) // 2
    packed = pack_varints(values, [0, midpoint, len(rows)])
    assert unpack_varints(packed).tolist() == values.ravel().tolist()
    assert unpack_varints(packed[1:]).tolist() == values[midpoint:].ravel().tolist()


def test_small_varints_take_one_byte():
    packed = pack_varints(np.array([-65, -64, 0, 63, 64, 2**63 - 1]), range(7))
    assert list(map(len, packed.to_pylist())) == [2, 1, 1, 1, 2, 10]
