"""An adaptive context-mixing range coder for blocks of token ids.

Each id is coded under a weighted mixture of three predictions:

- order 2: the id predicted from the previous two ids;
- order 1: the id predicted from the previous id;
- order 0: the frequency of each id so far.

The weights depend on the recent accuracy of the first two in their contexts, and are learnt by
online expectation-maximisation. State is reset for each block and all arithmetic uses integers, so
blocks decode independently and identically on every machine.

A block is split into lanes of ``LANE_IDS`` consecutive ids. Each lane has its own coder, but all
lanes share the model and advance in lockstep, so each step is vectorised across lanes.

Layout, little-endian: ``LHRC``, u32 CRC-32 of the remaining bytes; u32 number of ids, u32
vocabulary size, u32 CRC-32 of the ids as u32; a u16 word count per lane; each lane's 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from lodgehouse.llm.arrays import lengths_to_offsets

MAGIC = b"LHRC"
LANE_IDS = 256
MAX_VOCABULARY = 1 << 19

_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")

_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS
_ORDER_2_SLOTS = 1 << 18

# A prediction is stored as its id followed by two bits of confidence. A hit raises the confidence
# and a miss lowers it; a miss at confidence 0 replaces the id.
_MAX_CONFIDENCE = 3

# Frequencies and weights are re-estimated from the ids coded so far before each of these steps.
_REFRESH_STEPS = frozenset({1, 3, 8, 20, 48, 112})
_LEARNING_STEPS = frozenset(step - lag for step in _REFRESH_STEPS for lag in (1, 2))


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def crc32_of_ids(ids: np.ndarray) -> int:
    """Return the CRC-32 of ids serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress any number of ids below ``vocabulary_size`` into one self-contained block."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary must have between 1 and {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
        raise ValueError(f"ids must lie between 0 and {vocabulary_size - 1}")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    model = _MixtureModel(n_lanes, vocabulary_size)
    encoder = _RangeEncoder(n_lanes, n_steps)
    for symbols in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        encoder.narrow(*model.observe(symbols))
    body = _HEADER.pack(len(ids), vocabulary_size, crc32_of_ids(ids)) + encoder.finish()
    return _FRAME.pack(MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    body = memoryview(block)[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    n_ids, vocabulary_size, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    model = _MixtureModel(n_lanes, vocabulary_size)
    decoder = _RangeDecoder(n_lanes, body[_HEADER.size :])
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for symbols in decoded:
        model.predict()
        symbols[:] = model.symbols_at(decoder.targets())
        decoder.narrow(*model.observe(symbols))
    ids = decoded.T.ravel()[:n_ids].view(np.uint32)
    if crc32_of_ids(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // LANE_IDS), 1)
    return n_lanes, -(-n_ids // n_lanes)


class _MixtureModel:
    """Adaptive model used by both encoder and decoder. Alternate ``predict`` and ``observe``."""

    def __init__(self, n_lanes: int, vocabulary_size: int):
        self.step = 0
        self.last = np.zeros(n_lanes, np.int64)
        self.pair = np.zeros(n_lanes, np.int64)
        self.order_1 = np.zeros(vocabulary_size, np.int32)
        self.order_2 = np.zeros(_ORDER_2_SLOTS, np.int32)
        self.counts = np.zeros(vocabulary_size, np.int64)
        self.uncounted = []
        # ``credit`` accumulates the EM responsibilities for the coded ids, by order and state.
        conf_2, conf_1, _ = np.indices(
            (_MAX_CONFIDENCE + 1, _MAX_CONFIDENCE + 1, 2)
        ).reshape(3, -1)
        prior = [np.full(len(conf_1), 8), 1 + conf_1**2, 1 + conf_2**2]
        self.credit = np.array(prior) << _WEIGHT_BITS
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's two predicted ids and the mixture weights for their state."""
        if self.step in _REFRESH_STEPS:
            self._refresh()
        self.entry_1, self.entry_2 = self.order_1[self.last], self.order_2[self.pair]
        self.guess_1, self.guess_2 = self.entry_1 >> 2, self.entry_2 >> 2
        self.trust_1, self.trust_2 = (
            self.entry_1 & _MAX_CONFIDENCE,
            self.entry_2 & _MAX_CONFIDENCE,
        )
        self.state = (
            self.trust_2 * 8 + self.trust_1 * 2 + (self.guess_1 == self.guess_2)
        )
        weights = self.weights.take(self.state)
        self.weight_1, self.weight_2 = weights & 0xFF, weights >> _WEIGHT_BITS
        self.weight_0 = (1 << _WEIGHT_BITS) - self.weight_1 - self.weight_2
        self.weight_1 <<= _FREQUENCY_BITS
        self.weight_2 <<= _FREQUENCY_BITS

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracts the probability mass of both predictions, then inverts the order-0 CDF.
        """
        if self.id_at is None:
            ids = np.arange(
                len(self.counts), dtype=np.min_scalar_type(len(self.counts))
            )
            self.id_at = np.repeat(ids, self.frequency)
        second_is_lower = self.guess_2 < self.guess_1
        start_1 = (
            self.weight_0 * self.below.take(self.guess_1)
            + self.weight_2 * second_is_lower
        )
        start_2 = (
            self.weight_0 * self.below.take(self.guess_2)
            + self.weight_1 * ~second_is_lower
        )
        mass = np.minimum(np.maximum(targets, start_1) - start_1, self.weight_1)
        mass += np.minimum(np.maximum(targets, start_2) - start_2, self.weight_2)
        return self.id_at.take(
            (targets - mass).view(np.uint32) // self.weight_0.view(np.uint32)
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        index = symbols.astype(np.int64)
        hit_1 = self.guess_1 == symbols
        hit_2 = self.guess_2 == symbols
        start = self.weight_0 * self.below[index]
        start += self.weight_1 * (self.guess_1 < symbols)
        start += self.weight_2 * (self.guess_2 < symbols)
        order_0 = self.weight_0 * self.frequency[index]
        masses = order_0, self.weight_1 * hit_1, self.weight_2 * hit_2
        width = masses[0] + masses[1] + masses[2]

        if self.step in _LEARNING_STEPS:
            for responsibility, mass in zip(self.credit, masses, strict=True):
                np.add.at(
                    responsibility,
                    self.state,
                    (mass.astype(np.int64) << _WEIGHT_BITS) // width,
                )
        # When lanes share a context, the last lane's update overwrites the others.
        new_entry = symbols << 2
        self.order_1[self.last] = _update_context_entry(
            self.entry_1, self.trust_1, hit_1, new_entry
        )
        self.order_2[self.pair] = _update_context_entry(
            self.entry_2, self.trust_2, hit_2, new_entry
        )
        self.last, self.pair = index, (self.last * 40_503 + index) & (
            _ORDER_2_SLOTS - 1
        )
        self.uncounted.append(symbols)
        self.step += 1
        return start, width

    def _refresh(self) -> None:
        size = len(self.counts)
        total = 1 << _FREQUENCY_BITS
        if self.uncounted:
            self.counts += np.bincount(np.concatenate(self.uncounted), minlength=size)
        smoothed = self.counts * 32 + 1
        frequency = smoothed * (total - size) // smoothed.sum() + 1
        frequency[frequency.argmax()] += total - frequency.sum()
        self.frequency = frequency.astype(np.int32)
        self.below = lengths_to_offsets(frequency).astype(np.int32)
        weights = self.credit * ((1 << _WEIGHT_BITS) - 3) // self.credit.sum(axis=0) + 1
        self.weights = (weights[2] << _WEIGHT_BITS | weights[1]).astype(np.int32)
        self.credit = self.credit // 2 + 1
        self.uncounted, self.id_at = [], None


def _update_context_entry(
    entry: np.ndarray, confidence: np.ndarray, hit: np.ndarray, new_entry: np.ndarray
) -> np.ndarray:
    after_miss = new_entry + (confidence > 0) * (entry - 1 - new_entry)
    return after_miss + hit * (entry + (confidence < _MAX_CONFIDENCE) - after_miss)


class _RangeEncoder:
    """A 64-bit range encoder per lane that emits 32-bit words and propagates carries at the end."""

    def __init__(self, n_lanes: int, n_steps: int):
        self.low = np.zeros(n_lanes, np.uint64)
        self.range = np.full(n_lanes, np.iinfo(np.uint64).max)
        self.carry = np.zeros(n_lanes, bool)
        self.words = np.zeros((n_steps + 1) * n_lanes, np.uint64)
        self.next = np.arange(n_lanes)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self.range >> _TOTAL_BITS
        self._advance(unit * start.astype(np.uint64))
        self.range = unit * width.astype(np.uint64)
        self._put_out(np.flatnonzero(self.range < _WORD))

    def finish(self) -> bytes:
        # Rounding up to a whole word stays within the range. The decoder reads zeros after it.
        n_lanes = len(self.low)
        self._advance(np.uint64(_WORD - 1))
        self._put_out(np.arange(n_lanes))
        counts = self.next // n_lanes
        words = self.words.reshape(-1, n_lanes)[: counts.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        used = np.arange(len(words)) < counts[:, None]
        return counts.astype("<u2").tobytes() + words.astype("<u4").T[used].tobytes()

    def _advance(self, amount: np.ndarray) -> None:
        self.low += amount
        self.carry |= self.low < amount

    def _put_out(self, lanes: np.ndarray) -> None:
        low, positions = self.low[lanes], self.next[lanes]
        self.words[positions] = (low >> _WORD_BITS) + self.carry[lanes] * np.uint64(
            _WORD
        )
        self.next[lanes] = positions + len(self.low)
        self.carry[lanes] = False
        self.low[lanes] = low << _WORD_BITS
        self.range[lanes] <<= _WORD_BITS


class _RangeDecoder:
    """Decoder for ``_RangeEncoder`` output. ``code`` is the coded value minus the lower bound."""

    def __init__(self, n_lanes: int, data: memoryview):
        offsets = lengths_to_offsets(np.frombuffer(data, "<u2", n_lanes))
        self.words = np.insert(
            np.frombuffer(data, "<u4", offset=2 * n_lanes), offsets[1:], 0
        )
        starts = offsets[:-1] + np.arange(n_lanes)
        self.code = (
            self.words[starts].astype(np.uint64) << _WORD_BITS | self.words[starts + 1]
        )
        self.range = np.full(n_lanes, np.iinfo(np.uint64).max)
        self.next = starts + 2

    def targets(self) -> np.ndarray:
        self.unit = self.range >> _TOTAL_BITS
        return (self.code // self.unit).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self.code -= self.unit * start.astype(np.uint64)
        self.range = self.unit * width.astype(np.uint64)
        lanes = np.flatnonzero(self.range < _WORD)
        positions = self.next[lanes]
        self.code[lanes] = self.code[lanes] << _WORD_BITS | self.words[positions]
        self.next[lanes] = positions + 1
        self.range[lanes] <<= _WORD_BITS
