"""N-best segmentation of texts into SentencePiece pieces.

A text's lattice has a node after every byte and an edge for every piece that matches the bytes
between two nodes. A forward Viterbi pass computes the best score from the start to each node.
That score is an exact heuristic for a backward A* search, which therefore yields complete paths
in descending order of score (Soong and Huang, 1991).

Pieces never cross word boundaries, so the Viterbi pass is vectorised over the distinct words of a
batch. A text's N best paths can differ from the best path only in the N - 1 words with the
smallest score margins, so A* searches only the sequence of those words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lodgehouse.llm.arrays import (
    RankBitmap,
    unpack_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_rows,
    take_rows,
    to_binary_array,
)

# Scores are fixed-point multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-16

_SPACE, _SPACE_SIGN = ord(" "), "▁"
_INFINITE_COST = 1 << 60


class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with their log-probabilities and a trie.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so they are converted
    using Zipf's law: the piece of rank ``r`` has probability proportional to ``1 / (r + 1)``.
    Out-of-vocabulary characters fall back to byte pieces, which have the lowest score.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        probe = " ﬁ  A\t"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_SIGN
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not (preserves_text and processor.is_byte(int(self.byte_ids[0]))):
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )

        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        piece_to_id = {
            processor.id_to_piece(i).replace(_SPACE_SIGN, " ").encode(): i
            for i in regular_ids
        }
        if any(b" " in piece.lstrip(b" ") for piece in piece_to_id):
            raise ValueError("the model's pieces must not span words")
        id_to_piece = {i: piece for piece, i in piece_to_id.items()}
        id_to_piece |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array([id_to_piece.get(i, b"") for i in ids], pa.binary())

        scores = np.array([processor.get_score(i) for i in regular_ids])
        if np.array_equal(scores, np.rint(scores)):
            zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(ids), round((scores.min() - 1) / SCORE_UNIT))
        self.scores[regular_ids] = np.rint(scores / SCORE_UNIT)

        prefixes = {
            piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)
        }
        states = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = [
            states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix
        ]
        self._trie = RankBitmap.of(np.array(transitions), len(states) * 256)
        self._piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in states], np.int32
        )

    def matches(self, data: np.ndarray, stops: np.ndarray) -> Iterator[tuple]:
        """Yield (length, starts, ids) of the pieces in ``data`` that end by ``stops[start]``."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_lengths = np.zeros(len(data), np.int8)
        char_lengths[starts] = sizes = np.diff(starts, append=len(data))
        char_starts = starts
        has_piece = np.zeros(len(data), bool)
        state, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            transition = state * 256 + data[starts + length]
            active = np.flatnonzero(self._trie.holds(transition))
            starts = starts[active]
            state = self._trie.rank(transition[active]) + 1
            length = length + 1
            ids = self._piece_at[state]
            terminal = np.flatnonzero(ids >= 0)
            match_starts = starts[terminal]
            has_piece[match_starts[char_lengths[match_starts] == length]] = True
            yield length, match_starts, ids[terminal]
            active = np.flatnonzero(starts + length < stops[starts])
            starts, state = starts[active], state[active]
        oov_positions = np.flatnonzero(np.repeat(~has_piece[char_starts], sizes))
        yield 1, oov_positions, self.byte_ids[data[oov_positions]].astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added during encoding."""
        data, byte_offsets = unpack_strings(self._spellings.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets])
        trimmed = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), trimmed, texts)


class Lattice:
    """Segmentation lattices for a batch of words, with their forward Viterbi scores.

    Node ``n`` follows the ``n``-th byte of the concatenated words. All words share start node 0.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = unpack_strings(words)
        sizes, self.ends = np.diff(offsets), offsets[1:]
        word_starts = np.repeat(offsets[:-1], sizes)
        matches = list(vocabulary.matches(data, np.repeat(self.ends, sizes)))
        source = np.concatenate([starts for _, starts, _ in matches])
        target = np.concatenate([starts + length for length, starts, _ in matches])
        depth = (target - word_starts[source]).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )
        source *= source != word_starts[source]

        # Sort edges by target depth so a node's score is final before its outgoing edges are used.
        order = np.argsort(depth, kind="stable")
        self.source = source[order]
        self.target = target[order]
        self.piece = np.concatenate([ids for _, _, ids in matches])[order]
        path_scores = vocabulary.scores[self.piece]
        self.forward = np.full(len(data) + 1, -_INFINITE_COST)
        self.forward[0] = 0
        for start, stop in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            path_scores[start:stop] += self.forward[self.source[start:stop]]
            np.maximum.at(
                self.forward, self.target[start:stop], path_scores[start:stop]
            )
        # Score lost by entering a node through this edge instead of its best incoming edge.
        self.loss = self.forward[self.target] - path_scores

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's best ids as ragged rows, and its margin over the second-best path."""
        # Break ties between incoming edges by taking the last one, which is the longest piece.
        tied = np.flatnonzero(self.loss == 0)
        best_edge = np.zeros(len(self.forward), np.int64)
        np.maximum.at(best_edge, self.target[tied], tied)
        loss = self.loss.copy()
        loss[best_edge[self.target[tied]]] = _INFINITE_COST
        node_margins = np.full(len(self.forward), _INFINITE_COST)
        np.minimum.at(node_margins, self.target, loss)

        word = np.arange(len(self.ends))
        node = self.ends
        steps = []
        margins = np.full(len(word), _INFINITE_COST)
        lengths = np.zeros(len(word), np.int64)
        while len(word):
            edge = best_edge[node]
            margins[word] = np.minimum(margins[word], node_margins[node])
            lengths[word] += 1
            steps.append((word, self.piece[edge]))
            node = self.source[edge]
            word, node = word[node > 0], node[node > 0]
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for offset_from_end, (word, pieces) in enumerate(steps, 1):
            ids[offsets[word + 1] - offset_from_end] = pieces
        return ids, offsets, margins


class BackwardSearch:
    """Backward A* search over a sequence of words in a lattice."""

    def __init__(self, lattice: Lattice):
        order = np.argsort(lattice.target, kind="stable")
        # Memory views give fast access to Python ints without storing an object per element.
        columns = (lattice.loss, lattice.source, lattice.piece)
        self._loss, self._source, self._piece = (
            memoryview(column[order]) for column in columns
        )
        in_degree = np.bincount(lattice.target, minlength=len(lattice.forward))
        self._into = memoryview(lengths_to_offsets(in_degree))
        self._ends = memoryview(lattice.ends)

    def paths(
        self, words: Sequence[int], limit: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield up to ``limit`` paths, best first, as (loss against the best path, ids per word).

        A partial path's priority is its score plus the forward score of its node. Relative to the
        best total, this equals the sum of its edge losses. Because priorities are exact, the heap
        can safely be pruned to the number of paths left to yield.
        """
        # Pop the newest entry among equal priorities, so ties are explored depth first.
        tiebreaker = count(0, -1)
        last_word = len(words) - 1
        heap = [(0, next(tiebreaker), last_word, self._ends[words[last_word]], None)]
        while heap and limit:
            if len(heap) > 16 * limit:
                heap = sorted(heap)[:limit]
            loss, _, word, node, suffix = heapq.heappop(heap)
            if node == 0 and word == 0:
                yield loss, _group_by_word(suffix)
                limit -= 1
                continue
            if node == 0:
                word, node = word - 1, self._ends[words[word - 1]]
            for edge in range(self._into[node], self._into[node + 1]):
                successor = word, self._source[edge], (word, self._piece[edge], suffix)
                heapq.heappush(
                    heap, (loss + self._loss[edge], next(tiebreaker), *successor)
                )


def _group_by_word(suffix: tuple | None) -> list[list[int]]:
    steps = []
    while suffix:
        steps.append(suffix)
        suffix = suffix[2]
    return [[step[1] for step in group] for _, group in groupby(steps, itemgetter(0))]


@dataclass(frozen=True)
class Segmentations:
    """The best ``ids`` for a batch of texts as ragged rows, with ``scores`` and ``alternatives``.

    An alternative is ``(score, edits)``. An edit ``(start, length, ids)`` replaces that slice of
    the best ids. Edits are sorted by descending start so they can be applied sequentially.
    """

    ids: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    alternatives: list[list[tuple]]


def segment(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> Segmentations:
    """Return up to ``n_best`` highest-scoring segmentations of each full text."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, text_offsets = unpack_strings(prefixed)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    first_word = np.searchsorted(starts, text_offsets)
    encoded = to_binary_array(data, starts).dictionary_encode()
    words = encoded.indices.to_numpy().astype(np.int64)

    lattice = Lattice(vocabulary, encoded.dictionary)
    word_ids, word_offsets, margins = lattice.best_paths()
    totals = sum_rows(lattice.forward[lattice.ends][words], first_word)
    ids, id_offsets = take_rows(word_ids, word_offsets, words)
    offsets = id_offsets[first_word]

    candidates = _select_smallest_margins(margins[words], first_word, n_best - 1)
    distinct_words, search_words = np.unique(words[candidates], return_inverse=True)
    search = BackwardSearch(
        Lattice(vocabulary, encoded.dictionary.take(distinct_words))
    )
    alternatives = [[] for _ in range(len(texts))]
    for row, (first, stop) in enumerate(
        pairwise(np.searchsorted(candidates, first_word).tolist())
    ):
        if first == stop:
            continue
        edit_starts = (id_offsets[candidates[first:stop]] - offsets[row]).tolist()
        (_, best_path), *other_paths = search.paths(
            search_words[first:stop].tolist(), n_best
        )
        for loss, path in other_paths:
            changes = zip(edit_starts, best_path, path, strict=True)
            edits = [
                (start, len(old), new) for start, old, new in changes if new != old
            ]
            alternatives[row].append(
                ((int(totals[row]) - loss) * SCORE_UNIT, edits[::-1])
            )
    return Segmentations(ids, offsets, totals * SCORE_UNIT, alternatives)


def _select_smallest_margins(
    margins: np.ndarray, offsets: np.ndarray, limit: int
) -> np.ndarray:
    """Return sorted indices of each text's ``limit`` smallest finite margins, earliest on ties."""
    offsets = np.unique(offsets)
    rows = offsets_to_row_indices(offsets)
    selected = [np.zeros(0, np.int64)]
    for _ in range(limit if len(margins) else 0):
        min_margins = np.minimum(
            np.minimum.reduceat(margins, offsets[:-1]), _INFINITE_COST - 1
        )
        tied = np.flatnonzero(margins == min_margins[rows])
        selected.append(tied[np.diff(rows[tied], prepend=-1) != 0])
        margins[selected[-1]] = _INFINITE_COST
    return np.sort(np.concatenate(selected))
