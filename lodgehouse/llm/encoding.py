"""Fast, cached tokenization with the same ids as the ``tokenizers`` or ``sentencepiece`` library.

Texts are split at safe boundaries, where the tokenizer would start a new token anyway. Most
segments are single words, so nearly all are cache hits and only misses are sent to the library.
Splitting also avoids encoding a very long text in a single call.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgehouse.llm.arrays import (
    slice_by_size,
    unpack_strings,
    sum_rows,
    take_rows,
    to_binary_array,
)

# A worker clears its segment cache once it reaches roughly this size.
MEMO_BYTES = 256 << 20
CACHE_ENTRY_BYTES = 120

# Uncached segments are sent to the library in batches of about this size.
CALL_BYTES = 16 << 10

# Candidate sets of delimiters to split before, most aggressive first.
_DELIMITER_CANDIDATES = (b" \n", b" ")

# A delimiter set is safe if it preserves the ids of every pair of these words with every separator.
_PROBE_WORDS = (*"of Thé, it's 's 12 a. so?! \u0301e ΟΣ 字 ▁".split(), "\xa0", "")
_PROBE_SEPARATORS = (" ", "\n", "  ", " \n", "\n ", "\n\n", "\r\n", "\t ")

# Plain words use only the alphabets below this code point: Latin, Greek and Cyrillic.
_ALPHABETS_END = 0x530


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` or ``.model`` tokenizer and return a lazy loader, cached per worker."""
    suffix = Path(path).suffix
    if suffix not in (".json", ".model"):
        raise ValueError(f"expected a .json or .model tokenizer file, not {path}")
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _load_encoder(suffix, content.value)


@lru_cache(maxsize=1)
def _load_encoder(suffix: str, content: bytes) -> Encoder:
    # Spark gives each task one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(suffix, content)


class Encoder:
    """A tokenizer that adds no special tokens and applies no truncation or padding."""

    def __init__(self, suffix: str, content: bytes):
        self._pieces = (
            SentencePieceProcessor(model_proto=content) if suffix == ".model" else None
        )
        added_tokens, fast_paths = [], [None]
        if self._pieces is None:
            self._tokenizer = Tokenizer.from_buffer(content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            added_tokens = [
                str(token)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            fast_paths.insert(0, _PlainWordEncoder(self._tokenizer))
            self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        else:
            self.vocabulary_size = self._pieces.vocab_size()
        self._choose_method(added_tokens, fast_paths)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        segment_idx, segment_offsets, ids, offsets = self._segment(texts)
        ids, offsets = take_rows(ids, offsets, segment_idx)
        return ids, offsets[segment_offsets]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materialising the full id array."""
        segment_idx, segment_offsets, _, offsets = self._segment(texts)
        return sum_rows(np.diff(offsets).take(segment_idx), segment_offsets)

    def _choose_method(self, added_tokens: Sequence[str], fast_paths: Sequence) -> None:
        """Select the most aggressive delimiters and fast path that match the library on probes."""
        pairs = [(left, right) for left in _PROBE_WORDS for right in _PROBE_WORDS]
        pairs += [("a", token) for token in added_tokens]
        probes = [
            separator.join((*pair, *pair))
            for pair in pairs
            for separator in _PROBE_SEPARATORS
        ]
        expected = list(chain.from_iterable(self._library(probes)))
        for delimiters, fast_path in (
            *product(_DELIMITER_CANDIDATES, fast_paths),
            (b"", None),
        ):
            self.cuts, self.shortcut, self._memo, self._memo_bytes = (
                delimiters,
                fast_path,
                {},
                0,
            )
            if self.ids(pa.array(probes))[0].tolist() == expected:
                return

    def _library(self, texts: list[str]) -> list[list[int]]:
        if self._pieces is not None:
            return self._pieces.encode(texts, num_threads=1)
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _segment(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Split texts into dictionary-encoded segments and tokenize the distinct ones.

        Returns each segment's dictionary index, each text's segment offset, and the token ids and
        offsets of the dictionary entries.
        """
        if self._pieces is not None:
            # Make SentencePiece's implicit leading space explicit so all segments have one form.
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = unpack_strings(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[_find_safe_split_points(data, self.cuts)] = True
        # Don't split at a text's last character: the byte after it belongs to the next text.
        is_start[text_offsets - 1] = False
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        segments = to_binary_array(data, starts).dictionary_encode()
        packed_ids, offsets = unpack_strings(
            pa.array(self._recall(segments.dictionary), pa.binary())
        )
        segment_offsets = np.searchsorted(starts, text_offsets)
        return (
            segments.indices.to_numpy(),
            segment_offsets,
            packed_ids.view(np.int32),
            offsets // 4,
        )

    def _recall(self, distinct_segments: pa.Array) -> list[bytes]:
        """Return the packed token ids of each segment, encoding and caching any cache misses."""
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._memo.get, segments))
        miss_indices = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        uncached = [segments[idx] for idx in miss_indices]
        for idx, segment, ids in zip(
            miss_indices, uncached, self._encode(uncached), strict=True
        ):
            packed_ids[idx] = self._memo[segment] = ids
            self._memo_bytes += len(segment) + len(ids) + CACHE_ENTRY_BYTES
        return packed_ids

    def _encode(self, segments: list[bytes]) -> list[bytes]:
        # Strip the leading space for SentencePiece, which adds it back itself.
        texts = [segment.decode()[self._pieces is not None :] for segment in segments]
        packed_ids = (
            list(map(self.shortcut, texts)) if self.shortcut else [None] * len(texts)
        )
        fallback_indices = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        for batch_slice in slice_by_size(
            np.array([len(segments[idx]) for idx in fallback_indices], int), CALL_BYTES
        ):
            batch_ids = self._library(
                [texts[idx] for idx in fallback_indices[batch_slice]]
            )
            for idx, ids in zip(fallback_indices[batch_slice], batch_ids, strict=True):
                packed_ids[idx] = array("i", ids).tobytes()
        return packed_ids


class _PlainWordEncoder:
    """Fast path that passes plain words directly to the tokenizer model, at a third of the cost.

    The normaliser and pre-tokenizer output for each letter is precomputed.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer is None:
                return [text]
            return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        @lru_cache(maxsize=4096)
        def encode_affix(affix: str) -> list[int]:
            return tokenizer.encode(affix, add_special_tokens=False).ids

        pre_tokens = {
            c: preprocess(f"a{c}a")
            for c in map(chr, range(_ALPHABETS_END))
            if c.isalpha()
        }
        letter_map = {
            letter: parts[0][1:-1]
            for letter, parts in pre_tokens.items()
            if len(parts) == 1
        }
        self._spelling = str.maketrans(
            letter_map | {" ": "".join(preprocess(" a"))[:-1]}
        )
        word_pattern = f" ?[a{''.join(letter_map)}]+"
        punctuation_pattern = f"[{re.escape(string.punctuation)}]{{0,4}}"
        self._parts = re.compile(
            f"(\n?)({word_pattern})({punctuation_pattern})"
        ).fullmatch
        self._tokenize = tokenizer.model.tokenize
        self._around = encode_affix

    def __call__(self, segment: str) -> bytes | None:
        """Return the packed token ids of a plain word with optional punctuation, otherwise None."""
        match = self._parts(segment)
        if not match:
            return None
        prefix, word, suffix = match.groups()
        ids = [token.id for token in self._tokenize(word.translate(self._spelling))]
        return array("i", self._around(prefix) + ids + self._around(suffix)).tobytes()


def _find_safe_split_points(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Return the byte positions of ``delimiters`` that have non-whitespace on both sides."""
    is_delimiter = np.zeros(max(len(data) - 2, 0), bool)
    for byte in delimiters:
        is_delimiter |= data[1:-1] == byte
    positions = np.flatnonzero(is_delimiter & (data[2:] > 0x20)) + 1
    preceding_bytes = data.take(positions - 2, mode="clip").astype(
        np.int32
    ) << 8 | data.take(positions - 1)
    return positions[~_build_whitespace_suffix_table().take(preceding_bytes)]


@cache
def _get_whitespace_chars() -> frozenset[str]:
    """Return the Unicode whitespace characters and the SentencePiece space marker."""
    return frozenset(filter(str.isspace, map(chr, range(sys.maxunicode + 1)))) | {
        "\u180e",
        "▁",
    }


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 suffixes that may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for char in _get_whitespace_chars():
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table.ravel()
