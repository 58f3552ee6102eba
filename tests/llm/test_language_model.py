"""Test the Pitman-Yor sampler against exact distributions and scores against a Python reference.

Customers, tables and dishes are the standard Chinese restaurant process terms.
"""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lodgehouse.llm import language_model, perplexity
from lodgehouse.llm.language_model import fit_language_model, extract_bigrams
from lodgehouse.llm.parcels import records
from lodgehouse.llm.perplexity import score_documents
from lodgehouse.llm.seating import STIRLING_TABLE_LIMIT, PitmanYor
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_rows

SEEDS = np.arange(20_000, dtype=np.uint64)


def generate_bigram_text(seed):
    """Generate fixed word pairs, skewed by one hot bigram that makes up much of the text."""
    return " ".join(
        f"{word} {word}s of The"
        for word in generate_text(seed, 25).replace("a", " ").split()
    )


TRAINING_ROWS = [
    *((doc_id, generate_bigram_text(doc_id)) for doc_id in range(300)),
    *EDGE_CASE_ROWS[:8],
    EDGE_CASE_ROWS[4],
]
HELD_OUT_ROWS = [(doc_id, generate_bigram_text(doc_id)) for doc_id in range(300, 340)]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "PLANNING_SHARE", 0.5)
        patch.setattr(perplexity, "PLANNING_SHARE", 0.5)
        patch.setattr(language_model, "MIN_SHARDS", 5)
        yield fit_language_model(make_documents(spark, TRAINING_ROWS))


def test_sampled_table_counts_match_exact_distribution():
    discount, weight, seatings = 0.6, 1.7, {(): 1.0}
    for _ in range(6):
        next_seatings = defaultdict(float)
        for sizes, mass in seatings.items():
            next_seatings[(*sizes, 1)] += mass * weight
            for i, size in enumerate(sizes):
                next_seatings[(*sizes[:i], size + 1, *sizes[i + 1 :])] += mass * (
                    size - discount
                )
        seatings = next_seatings
    exact = np.bincount(list(map(len, seatings)), list(seatings.values()))
    samples = PitmanYor(discount, 1).draw_tables(
        np.full(20_000, 6), np.full(20_000, weight), SEEDS
    )
    assert np.bincount(samples) / 20_000 == pytest.approx(
        exact / exact.sum(), abs=0.012
    )


@pytest.mark.parametrize("weight", [1e-6, 2.0, 60.0, 3000.0])
def test_asymptotic_sampler_matches_exact_sampler_at_cutoff(weight):
    exact, asymptotic = (
        PitmanYor(0.75, 1).draw_tables(
            np.full(3000, count), np.full(3000, weight), SEEDS[:3000]
        )
        for count in (STIRLING_TABLE_LIMIT, STIRLING_TABLE_LIMIT + 1)
    )
    assert asymptotic.mean() == pytest.approx(exact.mean(), rel=0.1)
    assert asymptotic.std() == pytest.approx(exact.std(), rel=0.2, abs=0.05)


def test_fitted_model_satisfies_invariants(model):
    token_counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize(text)
    )
    assert (model.n_tokens, model.n_words) == (token_counts.total(), len(token_counts))
    in_vocab_mass = sum(prob for (prob,) in collect_rows(model.vocabulary, "parent"))
    assert in_vocab_mass + model.unknown == pytest.approx(1)
    bigram_stats = collect_rows(
        model.restaurants.select(records("dishes", "count", "mean_tables"))
    )
    assert all(1 <= mean_tables <= count for count, mean_tables in bigram_stats)
    assert any(mean_tables % 1 for _, mean_tables in bigram_stats)
    assert len(model.sharding.split.members) >= 2


@pytest.mark.parametrize(("passes", "task_tokens"), [(1, 10**6), (2, 1000)])
def test_scores_match_reference_implementation(spark, model, passes, task_tokens):
    def get_bigrams(text):
        return list(pairwise([0, *extract_bigrams(pa.array([text or ""]))[1].tolist()]))

    bigram_counts = Counter(
        bigram for _, text in TRAINING_ROWS for bigram in get_bigrams(text)
    )
    bigram_stats = collect_rows(
        model.restaurants.select(records("dishes", "context", "word", "mean_tables"))
    )
    bigram_tables = Counter(
        dict.fromkeys(bigram_counts, 1) | {(v, w): mean for v, w, mean in bigram_stats}
    )
    context_counts = Counter()
    context_tables = Counter()
    for bigram in bigram_counts:
        context_counts[bigram[0]] += bigram_counts[bigram]
        context_tables[bigram[0]] += bigram_tables[bigram]
    parent_probs = dict(collect_rows(model.vocabulary, "word", "parent"))
    token_counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize(text)
    )
    d = model.process.discount
    s = model.process.strength
    total = token_counts.total()

    rows = [*TRAINING_ROWS[:20], *HELD_OUT_ROWS, *EDGE_CASE_ROWS]
    expected = defaultdict(lambda: np.zeros(4))
    for doc_id, text in rows:
        for token, (v, w) in zip(tokenize(text), get_bigrams(text), strict=True):
            backoff_mass = (s + d * context_tables[v]) * parent_probs.get(
                w, model.unknown
            )
            bigram_prob = (
                bigram_counts[v, w] - d * bigram_tables[v, w] + backoff_mass
            ) / (s + context_counts[v])
            unigram_prob = (token_counts[token] + 0.5) / (
                total + 0.5 * (len(token_counts) + 1)
            )
            expected[doc_id] += [
                1,
                token in token_counts,
                math.log10(unigram_prob),
                math.log10(bigram_prob),
            ]
    scored_df = score_documents(make_documents(spark, rows), model, passes, task_tokens)
    actual = {
        doc_id: row for doc_id, *row in collect_rows(scored_df.drop("perplexity"))
    }
    assert actual == {
        doc_id: pytest.approx(row.tolist(), rel=1e-9)
        for doc_id, row in expected.items()
    }
    assert all(
        actual[doc_id][3] > 0.7 * actual[doc_id][2] for doc_id, _ in HELD_OUT_ROWS
    )


def test_handles_empty_input(spark, model):
    assert score_documents(make_documents(spark, []), model, passes=1).collect() == []
    empty_model = fit_language_model(make_documents(spark, []), rounds=2)
    scored_df = score_documents(
        make_documents(spark, [(1, "a b")]), empty_model, passes=1
    )
    assert collect_rows(scored_df) == [(1, 3, 0, 0, 0, 1)]
