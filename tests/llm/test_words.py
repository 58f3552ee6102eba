"""Test word tokenization and hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgehouse.llm.arrays import RankBitmap, slice_by_size
from lodgehouse.llm.words import (
    HashIndex,
    tokenize_alphanumeric,
    tokenize_whitespace,
    hash_ngrams,
)


def decode_words(words):
    flat_words = [
        bytes(words.data[start:end])
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    return [
        flat_words[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAÉ字\x00\xa0 \t\n\x0b\r", max_size=40), min_size=1))
def test_whitespace_tokens_and_hashes_match_regex_reference(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    assert decode_words(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(flat_words))
        == len(set(hashes))
        == len(set(zip(flat_words, hashes, strict=True)))
    )


def test_long_words_are_hashed_without_truncation():
    words = [
        f"{'x' * size}{suffix}" for size in (7, 8, 63, 64, 10**6) for suffix in "ab"
    ]
    hashes = tokenize_whitespace(pa.array(words * 2)).hashes().tolist()
    assert hashes[:10] == hashes[10:] and len(set(hashes)) == 10


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["«École»—it’s\xa042!", "", "漢字ok。"]))
    actual = [[word.decode() for word in text] for text in decode_words(words)]
    assert actual == [["école", "it", "s", "42"], [], ["漢", "字", "ok"]]


def test_ngrams_do_not_cross_document_boundaries():
    words = tokenize_whitespace(pa.array(["a b c d", "", "a", "b c d"]))
    start_indices, hashes = hash_ngrams(words.hashes(), words.offsets, 3)
    assert start_indices.tolist() == [0, 1, 5]
    assert hashes[1] == hashes[2] != hashes[0]


def test_hash_index_lookup_is_exact():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    for size in (0, 1, 5000):
        index = HashIndex(np.sort(hashes[:size]))
        query_indices, member_indices = index.find(hashes)
        assert query_indices.tolist() == list(range(size))
        assert np.array_equal(index.members[member_indices], hashes[:size])


def test_rank_bitmap_reports_rank_and_membership():
    members = np.array([0, 63, 64, 200])
    values = np.arange(257)
    bitmap = RankBitmap.of(members, 256)
    assert np.array_equal(bitmap.rank(values), np.searchsorted(members, values))
    assert np.array_equal(bitmap.holds(values), np.isin(values, members))


def test_slices_are_balanced_by_size():
    batches = slice_by_size(np.array([4, 4, 4, 50, 1, 1]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
