"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

from lodgehouse.llm.arrays import slice_by_size, offsets_to_row_indices, take_rows

MATCH, MISMATCH, GAP = 2, -1, -1

# Pairs of similar size are batched, with about this many cells per scoring matrix row in a batch.
_MAX_BATCH_CELLS = 1 << 16

# Each cell packs the score into the high bits and the alignment's start position into the low bits,
# so a single maximum propagates both.
_START_BITS = 32


def align(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> np.ndarray:
    """Align each ragged row of ``items`` with the corresponding row of ``passages``.

    Returns three rows: the best score, and the ``start`` and exclusive ``stop`` word positions of
    the aligned passage span. All three are 0 if no words match.
    """
    item_lengths = np.diff(item_offsets)
    passage_lengths = np.diff(passage_offsets)
    result = np.zeros((3, len(item_lengths)), np.int64)
    size_buckets = np.frexp(item_lengths)[1] * 64 + np.frexp(passage_lengths)[1]
    for bucket in np.unique(size_buckets):
        bucket_indices = np.flatnonzero(size_buckets == bucket)
        for batch_slice in slice_by_size(
            passage_lengths[bucket_indices] + 1, _MAX_BATCH_CELLS
        ):
            pair_indices = bucket_indices[batch_slice]
            padded_items = _pad_rows(*take_rows(items, item_offsets, pair_indices))
            padded_passages = _pad_rows(
                *take_rows(passages, passage_offsets, pair_indices)
            )
            result[:, pair_indices] = _align_padded(*padded_items, *padded_passages)
    return result


def compute_score_upper_bounds(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on each pair's ``align`` score without filling a scoring matrix.

    The bound is the best passage span's score when any word found in the item counts as a match.
    """
    pair_indices = offsets_to_row_indices(passage_offsets)
    item_keys = np.sort(
        offsets_to_row_indices(item_offsets) << 32 | items.astype(np.uint32)
    )
    passage_keys = pair_indices << 32 | passages.astype(np.uint32)
    in_item = (
        np.append(item_keys, -1)[np.searchsorted(item_keys, passage_keys)]
        == passage_keys
    )
    scores = np.where(in_item, MATCH, max(MISMATCH, GAP))
    # Offset each pair's prefix sums below all earlier ones, so no span crosses a pair boundary.
    prefix_sums = np.cumsum(scores) - pair_indices * (MATCH * len(scores))
    bounds = np.zeros(len(passage_offsets) - 1, np.int64)
    np.maximum.at(
        bounds, pair_indices, prefix_sums - np.minimum.accumulate(prefix_sums - scores)
    )
    return bounds


def _pad_rows(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad ragged rows into a matrix and return it with a mask of the non-padding cells."""
    lengths = np.diff(offsets)
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix, mask


def _align_padded(
    items: np.ndarray,
    item_mask: np.ndarray,
    passages: np.ndarray,
    passage_mask: np.ndarray,
) -> np.ndarray:
    pair_indices = np.arange(len(items))
    positions = np.arange(passages.shape[1] + 1)
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    row = np.tile(positions, (len(items), 1))
    best = np.zeros((3, len(items)), np.int64)
    for word, word_mask in zip(items.T, item_mask.T, strict=True):
        is_match = (passages == word[:, None]) & passage_mask & word_mask[:, None]
        diagonal = row[:, :-1] + np.where(is_match, match, mismatch)
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), positions[1:])
        # With a linear gap penalty, one cumulative maximum handles all gaps along a row.
        row = np.maximum.accumulate(row - gap * positions, axis=1) + gap * positions
        stop = (row >> _START_BITS).argmax(axis=1)
        score, start = np.divmod(row[pair_indices, stop], 1 << _START_BITS)
        best = np.where(score > best[0], [score, start, stop], best)
    return best
