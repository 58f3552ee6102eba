"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lodgehouse.llm.arrays import unpack_strings, offsets_to_row_indices, mix64

# Element n keeps the first n bytes of a little-endian 64-bit word.
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Above this length, hashing words individually is cheaper than vectorised hashing.
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class WordSpans:
    """Words as byte ranges of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        windows, positions, remaining = (
            self._eight_bytes(),
            self.starts,
            self.ends - self.starts,
        )

        def update_hash(state: np.ndarray) -> np.ndarray:
            return mix64(
                state
                ^ (windows[positions] & _PREFIX_MASKS.take(remaining, mode="clip"))
            )

        hashes = update_hash(
            remaining.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        for word in np.flatnonzero(remaining > _LONG_WORD_BYTES):
            hashes[word] = xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        active = np.flatnonzero((remaining > 8) & (remaining <= _LONG_WORD_BYTES))
        positions, remaining = positions[active] + 8, remaining[active] - 8
        while len(active):
            hashes[active] = update_hash(hashes[active])
            has_more = remaining > 8
            active, positions, remaining = (
                active[has_more],
                positions[has_more] + 8,
                remaining[has_more] - 8,
            )
        return hashes

    def stems(self, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size (up to 8 bytes), yield the indices and prefix hashes of longer words."""
        prefixes = self._eight_bytes()[self.starts]
        lengths = self.ends - self.starts
        for size in sizes:
            word_indices = np.flatnonzero(lengths > size)
            yield word_indices, mix64(prefixes[word_indices] & _PREFIX_MASKS[size])

    def _eight_bytes(self) -> np.ndarray:
        """Return the 8-byte window at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


class HashIndex:
    """A lookup index over a small sorted array of hashes. Most misses take a single probe."""

    def __init__(self, members: np.ndarray):
        self.members = members
        self._shift = 64 - (16 * len(members) + 1).bit_length()
        self._first = np.full(1 << 64 - self._shift, -1, np.int32)
        buckets, first_indices = np.unique(members >> self._shift, return_index=True)
        self._first[buckets] = first_indices

    def __reduce__(self) -> tuple:
        return HashIndex, (self.members,)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in ``hashes`` and their indices in ``members``."""
        member_indices = self._first[(hashes >> self._shift).view(np.int64)]
        positions = np.flatnonzero(member_indices >= 0)
        member_indices = member_indices[positions].astype(np.int64)
        hashes = hashes[positions]
        collisions = np.flatnonzero(self.members[member_indices] != hashes)
        member_indices[collisions] = np.searchsorted(
            self.members[:-1], hashes[collisions]
        )
        is_match = self.members[member_indices] == hashes
        return positions[is_match], member_indices[is_match]


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    data, offsets = _append_space(pc.ascii_lower(texts))
    return _mask_to_word_spans(
        data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    )


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. Each Han or kana character is one word.

    Non-ASCII characters count as letters, except Latin-1 symbols and general or CJK punctuation.
    """
    data, offsets = _append_space(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    lead_positions = np.flatnonzero(
        (data == 0xC2) | (data - np.uint8(0xE2) <= 0xE9 - 0xE2)
    )
    prefixes = data[lead_positions].astype(np.int64) << 8 | data[lead_positions + 1]
    symbols = lead_positions[prefixes < 0xC300]
    is_punctuation = np.isin(prefixes, (0xE280, 0xE281, 0xE380))
    word_mask[symbols[:, None] + np.arange(2)] = False
    word_mask[lead_positions[is_punctuation][:, None] + np.arange(3)] = False

    ideographs = lead_positions[prefixes > 0xE380]
    word_mask[ideographs[:, None] + np.arange(3)] = False
    words = _mask_to_word_spans(data, offsets, word_mask)
    if not len(ideographs):
        return words
    starts = np.sort(np.concatenate([words.starts, ideographs]))
    ends = np.sort(np.concatenate([words.ends, ideographs + 3]))
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word n-gram that does not cross a text boundary."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for shift in range(1, n):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += hashes[shift : shift + count]
    is_valid = np.ones(count, bool)
    cross_boundary = (offsets[1:, None] - np.arange(1, n)).ravel()
    is_valid[cross_boundary[(cross_boundary >= 0) & (cross_boundary < count)]] = False
    return np.flatnonzero(is_valid), ngram_hashes[is_valid]


def _append_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return unpack_strings(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _mask_to_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
