"""Toxicity scoring with a factorization machine over hashed terms.

Each text is represented as a set of hashed words and stems, so an insult counts the same regardless
of text length. The model learns pairwise interactions as well as per-term weights: a word may be
harmless alone but toxic alongside the mention of a group.

No term is discarded. The most predictive and most frequent terms get dedicated feature slots, and
the rest are hashed into a fixed number of shared slots, which bounds the model size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import unpack_lists, mix64, to_list_array
from lodgehouse.llm.corpus import (
    slice_by_bytes,
    doc_id,
    sample_labels,
    map_text_batches,
    sanitised_text,
)
from lodgehouse.llm.factorization import FactorizationMachine, fit_factorization_machine
from lodgehouse.llm.words import HashIndex, tokenize_alphanumeric, hash_ngrams
from lodgehouse.scratch import materialize

THRESHOLD = 0.3

# Prefix lengths for stemming, which lets inflected forms of a word share features.
STEM_BYTES = (4, 5, 6, 7)

# A repeated word or stem with at least this relative frequency in a text adds an emphasis term.
STRESS_SHARE = 0.005

# Shingle size in words. Labelled texts with the same MinHash are treated as duplicates.
COPY_SHINGLE_WORDS = 5

# The probability assigned to every text when there is no training data.
_DEFAULT_PRIOR_STD = 0.01

# A term is the upper 48 bits of a hash. The low 16 hold the text index, or 1 as the emphasis flag.
_SPARE = np.uint64(0xFFFF)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of sorted term hashes.

    ``terms`` map in order to the first slots of ``machine``. All other terms share the rest.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic. Null is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index_terms = _build_term_indexer(
                self.terms, len(self.machine.factors) - len(self.terms)
            )
            for texts in batches:
                for row_slice in slice_by_bytes(texts):
                    yield pa.array(
                        self.machine.probabilities(*index_terms(texts[row_slice]))
                    )

        return toxicity(sanitised_text())


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    n_predictive_terms: int = 2048,
    n_frequent_terms: int = 512,
    rank: int = 8,
    shared_slots: int = 8192,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents that have a ``toxic`` label of 0 or 1.

    Texts are deduplicated first, or every word of a duplicated text would look predictive.
    Dedicated slots go to the top ``n_predictive_terms`` by association with toxicity and the top
    ``n_frequent_terms`` by document frequency. All other terms are hashed into ``shared_slots``.
    Other label values are ignored, and conflicting labels count as toxic. With no labels, the model
    scores every text 0.01.
    """
    if shared_slots < 1:
        raise ValueError("a model needs at least one shared slot")
    if n_predictive_terms + n_frequent_terms + shared_slots > np.iinfo(np.int16).max:
        raise ValueError("a model can have 32,767 slots at most")
    sample = F.broadcast(sample_labels(labels, "toxic", max_rows))
    texts = documents.select(doc_id(), sanitised_text())
    labelled = materialize(texts.join(sample, "doc_id"), "labelled")
    train_df = labelled.join(
        F.broadcast(_deduplicate_labelled(labelled)), "doc_id", "semi"
    )
    n_rows, n_toxic = train_df.agg(F.count("*"), F.sum("label")).first()
    if not n_rows:
        weights = np.array([0, np.log(_DEFAULT_PRIOR_STD / (1 - _DEFAULT_PRIOR_STD))])
        machine = FactorizationMachine(weights, np.zeros((1, rank)))
        return ToxicityModel(np.zeros(0, np.uint64), machine)

    term_stats = materialize(
        _compute_term_llr(train_df, (n_toxic + 0.5) / (n_rows + 1)), "terms"
    )
    predictive = (
        term_stats.filter("evidence > 0")
        .orderBy(F.desc("evidence"), "term")
        .limit(n_predictive_terms)
    )
    frequent = term_stats.orderBy(F.desc("texts"), "term").limit(n_frequent_terms)
    vocabulary = predictive.unionByName(frequent).toArrow()
    terms, first_indices = np.unique(
        vocabulary["term"].to_numpy().view(np.uint64), return_index=True
    )
    # Terms with a lower log-likelihood ratio are regularised more strongly towards 0.
    llr = np.append(
        vocabulary["evidence"].to_numpy()[first_indices], np.zeros(shared_slots)
    )
    prior_scale = np.clip(llr / 8, 0.3, 2) ** 3
    index_terms = _build_term_indexer(terms, shared_slots)

    def encode_batch(batch: pa.RecordBatch) -> list:
        slots, offsets = index_terms(batch["text"])
        return [
            batch["doc_id"],
            batch["label"],
            to_list_array(slots.astype(np.int16), offsets),
        ]

    encoded = map_text_batches(
        train_df, encode_batch, "doc_id long, label int, terms array<short>"
    )
    table = encoded.orderBy("doc_id", "terms").limit(max_rows).toArrow()
    machine = fit_factorization_machine(
        *unpack_lists(table["terms"]), table["label"].to_numpy(), prior_scale, rank
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    A null or empty text is scored on the bias alone. Null and duplicate ids are passed through.
    """
    scored = documents.select(doc_id(), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    return documents.filter(model.score() < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of each text and the corresponding text indices."""
    words, keys = tokenize_alphanumeric(texts), []
    text_of_word = words.text_of_word.view(np.uint64)
    for word_indices, hashes in (
        (slice(None), words.hashes()),
        *words.stems(STEM_BYTES),
    ):
        keys.append(hashes & ~_SPARE | text_of_word[word_indices])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    terms = keys & ~_SPARE
    text_indices = (keys & _SPARE).view(np.int64)
    is_emphasised = (counts > 1) & (
        counts >= STRESS_SHARE * np.diff(words.offsets)[text_indices]
    )
    return np.concatenate([terms, terms[is_emphasised] | 1]), np.concatenate(
        [text_indices, text_indices[is_emphasised]]
    )


def _build_term_indexer(
    terms: np.ndarray, shared_slots: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps texts to a ragged array of their distinct feature slots."""
    index = HashIndex(terms)

    def index_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_terms, text_indices = _extract_terms(texts)
        slots = len(terms) + (mix64(batch_terms) % shared_slots).view(np.int64)
        positions, dedicated_slots = index.find(batch_terms)
        slots[positions] = dedicated_slots
        pairs = np.sort(text_indices << 32 | slots)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs & 0xFFFFFFFF, np.searchsorted(
            pairs >> 32, np.arange(len(texts) + 1)
        )

    return index_terms


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    def compute_minhash(batch: pa.RecordBatch) -> list:
        words = tokenize_alphanumeric(batch["text"])
        first_words, shingles = hash_ngrams(
            words.hashes(), words.offsets, COPY_SHINGLE_WORDS
        )
        minhashes = batch["text_hash"].to_numpy().view(np.uint64) | np.uint64(1 << 63)
        np.minimum.at(minhashes, words.text_of_word[first_words], shingles >> 1)
        return [batch["doc_id"], batch["label"], minhashes.view(np.int64)]

    hashed = labelled.withColumn("text_hash", F.xxhash64("text"))
    signatures = map_text_batches(
        hashed, compute_minhash, "doc_id long, label int, signature long"
    )
    ids = signatures.groupBy("signature", "label").agg(F.min("doc_id").alias("doc_id"))
    return materialize(ids.select("doc_id").distinct(), "originals")


def _compute_term_llr(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute the one-sided toxicity log-likelihood ratio of each term in two or more texts."""

    def count_terms(batch: pa.RecordBatch) -> list:
        batch_terms, text_indices = _extract_terms(batch["text"])
        terms, n_texts = np.unique(batch_terms, return_counts=True)
        toxic_term_indices = np.searchsorted(
            terms, batch_terms[batch["label"].to_numpy()[text_indices] == 1]
        )
        n_toxic = np.bincount(toxic_term_indices, minlength=len(terms))
        return [terms.view(np.int64), n_texts, n_toxic]

    partial_counts = map_text_batches(
        train_df, count_terms, "term long, texts long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    n_texts, n_toxic = F.col("texts"), F.col("toxic")

    def compute_class_llr(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n_texts * rate))
        ).otherwise(0.0)

    llr = compute_class_llr(n_toxic, base_rate) + compute_class_llr(
        n_texts - n_toxic, 1 - base_rate
    )
    one_sided_llr = F.when(n_toxic > n_texts * base_rate, llr).otherwise(0.0)
    return counts.filter(n_texts > 1).withColumn("evidence", one_sided_llr)
