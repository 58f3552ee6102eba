"""Detect benchmark items in training documents, including edited copies.

1. Every word n-gram in an item is a seed. A first scan finds the seeds that occur in the corpus.
   Frequent seeds are not dropped, because a repeated leak makes its own seeds frequent.
2. A second scan extracts the passages around those seeds, each sized for its matching items. No
   other text is stored or shuffled.
3. Passages are joined to items on the seed. Each candidate pair is scored with Smith-Waterman
   alignment, unless an upper bound on its score already rules out a leak.

Both scans look up seeds in a size-bounded Bloom filter, and the joins then remove its false
positives, so the benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.alignment import MATCH, align, compute_score_upper_bounds
from lodgehouse.llm.arrays import (
    unpack_lists,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from lodgehouse.llm.corpus import (
    map_text_batches,
    row_key,
    sanitised_text,
    exclude_documents,
)
from lodgehouse.llm.words import tokenize_alphanumeric, hash_ngrams
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

SEED_WORDS = 3

# Score thresholds, in matching words. An alignment that reaches SURE_WORDS is a leak regardless of
# item length; one below LEAST_WORDS is a leak only if it matches the whole item.
SURE_WORDS, LEAST_WORDS = 13, 8

# The Bloom filter has one 12-byte slot per seed, capped at 2 ** MAX_FILTER_BITS slots (48 MB).
MAX_FILTER_BITS = 22

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "passage_start"]

# An alignment window extends at most this many item lengths from its seed.
_WINDOW_FACTOR = 3


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter: a seed's high bits select a slot, and its low bits three bits in it.

    ``longest`` stores, per slot, the maximum word count of any item with a seed in that slot.
    """

    bits: np.ndarray
    longest: np.ndarray

    def slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the slot index of each n-gram."""
        return (ngrams >> 65 - len(self.bits).bit_length()).view(np.int64)

    def may_hold(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams that pass the filter."""
        bits = self.bits[self.slots(ngrams)]
        indices = np.flatnonzero((bits >> (ngrams & 63) & 1) != 0)
        bits, ngrams = bits[indices], ngrams[indices]
        return indices[
            (bits >> (ngrams >> 6 & 63) & bits >> (ngrams >> 12 & 63) & 1) != 0
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item found in it.

    Texts are compared as lower-case words without punctuation. A matching word scores 2, and a
    substitution, deletion or insertion -1. ``similarity`` is ``score`` divided by the item's
    maximum score. A leak has at least ``min_similarity``; see also ``SURE_WORDS``. The word range
    ``[start, stop)`` is the best match in the document, with ties broken by earliest position.

    A match needs ``seed_words`` consecutive unedited words, so a sufficiently long verbatim span
    is always found. The result for a document does not depend on the other documents.
    Items that are null, empty or shorter than ``seed_words`` never match. Documents are keyed by
    ``doc_id`` and ``text_hash``, and items by ``item_id`` and text: duplicate rows count once, and
    null ids are reported as null.
    """
    items = materialize(_tokenize_benchmark(benchmark, seed_words), "items")
    seeds = items.select(
        "item", "length", F.posexplode("seeds").alias("item_place", "seed")
    )
    texts = documents.select(*row_key(), sanitised_text())
    similarity_words = F.least(F.col("length") * min_similarity, F.lit(SURE_WORDS))
    min_leak_words = F.greatest(similarity_words, F.least("length", F.lit(LEAST_WORDS)))
    matched_seeds = materialize(
        _filter_matching_seeds(texts, seeds, seed_words), "present-seeds"
    )
    passages = materialize(
        _extract_candidate_passages(texts, matched_seeds, seed_words), "passages"
    )

    hits = passages.select(*_PASSAGE_KEY, F.inline("hits"))
    # Bucket seeds by implied item start into bands one item length wide, each aligned once.
    band = F.floor((F.col("place") - F.col("item_place")) / F.col("length")).alias(
        "band"
    )
    candidates = lookup(hits, matched_seeds, ["seed"], "inner").select(
        *_PASSAGE_KEY, "item", "length", band
    )
    candidate_passages = lookup(
        candidates.distinct(), passages, _PASSAGE_KEY, "inner", null_safe=["doc_id"]
    )
    # Pad the window by one item length on each side to allow for insertions.
    windows = candidate_passages.selectExpr(
        *_DOCUMENT_KEY,
        "item",
        "greatest((band - 1) * length, passage_start) AS window_start",
        "(band + 3) * length - window_start AS window_size",
        "slice(words, window_start - passage_start + 1, window_size) AS window",
    )
    items_with_threshold = items.drop("seeds").withColumn(
        "leak_score", MATCH * min_leak_words
    )
    alignments = _align_candidates(
        lookup(windows, items_with_threshold, ["item"], "inner")
    ).filter("score >= leak_score")

    best_alignment = F.min(F.struct(-F.col("score"), "start", "stop", "score")).alias(
        "best"
    )
    leaks = alignments.groupBy(*_DOCUMENT_KEY, "item", "item_id", "length").agg(
        best_alignment
    )
    similarity = (F.col("best.score") / (MATCH * F.col("length"))).alias("similarity")
    return leaks.select(
        *_DOCUMENT_KEY, "item_id", "best.score", similarity, "best.start", "best.stop"
    )


def build_leak_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top-scoring leak for each input row.

    Ties are broken by the smallest ``item_id``. The leak columns are null for uncontaminated rows.
    """
    leak_cols = ["item_id", "score", "similarity", "start", "stop"]
    top_leak = F.min(F.struct(-F.col("score"), *leak_cols)).alias("best")
    leak_summary = leaks.groupBy(*_DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), top_leak
    )
    return lookup(
        documents.select(*row_key()), leak_summary, _DOCUMENT_KEY, null_safe=["doc_id"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"best.{name}" for name in leak_cols),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    contaminated_keys = (
        find_leaks(documents, benchmark).select(*_DOCUMENT_KEY).distinct()
    )
    return exclude_documents(documents, materialize(contaminated_keys, "contaminated"))


def _tokenize_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        seed_starts, seeds = hash_ngrams(hashes, words.offsets, seed_words)
        return [
            batch["item"],
            batch["item_id"],
            np.diff(words.offsets),
            to_list_array(hashes.astype(np.int32), words.offsets),
            to_list_array(
                seeds.view(np.int64), np.searchsorted(seed_starts, words.offsets)
            ),
        ]

    items = benchmark.select("item_id", sanitised_text()).distinct()
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item long, item_id {id_type}, length long, item_words array<int>, seeds array<long>"
    return map_text_batches(
        items.withColumn("item", F.xxhash64("item_id", "text")), tokenize_batch, schema
    )


def _filter_matching_seeds(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return the ``seeds`` rows that occur in ``texts``. The rest would only add false positives."""
    bloom = _broadcast_bloom_filter(seeds)

    def find_candidate_seeds(batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        _, ngrams = hash_ngrams(words.hashes(), words.offsets, seed_words)
        return [np.unique(ngrams[bloom.value.may_hold(ngrams)]).view(np.int64)]

    candidate_seeds = map_text_batches(
        texts.select("text"), find_candidate_seeds, "seed long"
    ).distinct()
    return lookup(seeds, candidate_seeds, ["seed"], "semi")


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Merge overlapping word spans around seed hits into passages, each with its ``hits``."""
    bloom = _broadcast_bloom_filter(seeds)

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        ngram_starts, ngrams = hash_ngrams(hashes, words.offsets, seed_words)
        hit_idx = bloom.value.may_hold(ngrams)
        positions = ngram_starts[hit_idx]
        ngrams = ngrams[hit_idx]
        doc_idx = np.searchsorted(words.offsets, positions, "right") - 1
        doc_starts = words.offsets[doc_idx]
        radius = _WINDOW_FACTOR * bloom.value.longest[bloom.value.slots(ngrams)].astype(
            np.int64
        )
        # A wide span may contain the spans of earlier and later seeds.
        span_starts = np.minimum.accumulate(
            np.maximum(positions - radius, doc_starts)[::-1]
        )[::-1]
        span_stops = np.maximum.accumulate(
            np.minimum(positions + radius, words.offsets[doc_idx + 1])
        )
        is_first_hit = np.ones(len(positions), bool)
        is_first_hit[1:] = span_starts[1:] >= span_stops[:-1]
        first_hits = np.flatnonzero(is_first_hit)
        hit_offsets = np.append(first_hits, len(positions))
        lengths = span_stops[hit_offsets[1:] - 1] - span_starts[first_hits]
        hits = pa.StructArray.from_arrays(
            [ngrams.view(np.int64), positions - doc_starts], ["seed", "place"]
        )
        return [
            *(batch[name].take(doc_idx[first_hits]) for name in _DOCUMENT_KEY),
            (span_starts - doc_starts)[first_hits],
            to_list_array(
                hashes[concat_ranges(span_starts[first_hits], lengths)].astype(
                    np.int32
                ),
                lengths_to_offsets(lengths),
            ),
            to_list_array(hits, hit_offsets),
        ]

    schema = (
        "doc_id long, text_hash long, passage_start long, words array<int>,"
        " hits array<struct<seed long, place long>>"
    )
    return map_text_batches(texts, extract_passages, schema)


def _align_candidates(pairs: DataFrame) -> DataFrame:
    """Align the (item, window) pairs whose score upper bound reaches ``leak_score``."""
    passthrough_cols = [*_DOCUMENT_KEY, "item", "item_id", "length", "leak_score"]

    def unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return *unpack_lists(batch["item_words"]), *unpack_lists(batch["window"])

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            batch = input_batch.filter(
                compute_score_upper_bounds(*unpack_sequences(input_batch))
                >= input_batch["leak_score"].to_numpy()
            )
            score, *span = align(*unpack_sequences(batch))
            start, stop = span + batch["window_start"].to_numpy()
            columns = [*batch.select(passthrough_cols).columns, score, start, stop]
            yield pa.record_batch(
                columns, [*passthrough_cols, "score", "start", "stop"]
            )

    schema = f"{pairs.select(passthrough_cols).schema.toDDL()}, score long, start long, stop long"
    return pairs.mapInArrow(align_batches, schema)


def _broadcast_bloom_filter(seeds: DataFrame) -> Broadcast[_SeedBloomFilter]:
    index_bits = min(max(seeds.count().bit_length(), 10), MAX_FILTER_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    seeds_by_slot = seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("slot")
    )
    slot_table = seeds_by_slot.agg(
        F.bit_or(F.expr(bitmask_expr)), F.max("length")
    ).toArrow()
    slots, bits, max_lengths = (column.to_numpy() for column in slot_table.columns)
    bloom = _SeedBloomFilter(
        np.zeros(1 << index_bits, np.uint64), np.zeros(1 << index_bits, np.int32)
    )
    bloom.bits[slots], bloom.longest[slots] = bits.view(np.uint64), max_lengths
    return seeds.sparkSession.sparkContext.broadcast(bloom)
