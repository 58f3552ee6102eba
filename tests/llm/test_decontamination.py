"""Test alignment against a reference Smith-Waterman, and detection of injected benchmark leaks."""

import numpy as np
import pytest

from lodgehouse.llm import decontamination
from lodgehouse.llm.alignment import align, compute_score_upper_bounds
from lodgehouse.llm.arrays import lengths_to_offsets
from lodgehouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    capture_materialized,
)
from tests.support import sort_nulls_first, collect_rows

# Synthetic benchmark items.
TEMPLATE = "which of the following is true"
ITEMS = [
    (item_id, f"{TEMPLATE} {generate_text(500 + item_id, 24)}") for item_id in range(4)
]
EDGE_CASE_ITEMS = [
    (7, None),
    (8, ""),
    (9, "two words"),
    (None, generate_text(600, 20)),
    (10, generate_text(601, 900)),
]


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def to_ragged_array(rows):
    return np.concatenate(rows), lengths_to_offsets(list(map(len, rows)))


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def wrap_in_filler(seed, passage):
    return f"{generate_text(seed, 200)} {passage} {generate_text(seed + 1, 200)}"


def test_alignment_scores_and_spans_match_smith_waterman():
    rng = np.random.default_rng(0)
    items = [rng.integers(5, size=rng.integers(15)) for _ in range(300)]
    passages = [rng.integers(5, size=rng.integers(40)) for _ in range(300)]
    alignments = align(*to_ragged_array(items), *to_ragged_array(passages)).T
    for item, passage, (score, start, stop) in zip(
        items, passages, alignments, strict=True
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:stop])
        )


def test_score_upper_bounds_hold_and_separate_short_overlaps_from_copies():
    rng = np.random.default_rng(1)
    items = [rng.integers(-9, 9, size=rng.integers(15)) for _ in range(300)]
    passages = [rng.integers(-9, 9, size=rng.integers(40)) for _ in range(300)]
    items += [np.arange(30)] * 2
    passages += [np.arange(-20, 50), np.arange(27, 90)]
    bounds = compute_score_upper_bounds(
        *to_ragged_array(items), *to_ragged_array(passages)
    )
    assert all(bounds >= list(map(smith_waterman, items, passages)))
    assert list(bounds[-2:]) == [60, 6]


def test_flags_edited_copies_but_not_clean_documents(spark):
    words = ITEMS[1][1].split()
    injected = {
        1: (0, ITEMS[0][1].upper().replace(" ", ",\n")),
        2: (
            1,
            " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(words)),
        ),
        3: (1, " ".join([*words[:10], "added", "words", *words[10:18], *words[21:]])),
        4: (10, " ".join(EDGE_CASE_ITEMS[-1][1].split()[400:420])),
        5: (None, EDGE_CASE_ITEMS[-2][1]),
    }
    rows = [
        (doc_id, wrap_in_filler(doc_id, text)) for doc_id, (_, text) in injected.items()
    ]
    rows += [
        (6, f"{generate_text(6, 30_000)} {ITEMS[2][1]}"),
        (None, ITEMS[2][1]),
        rows[0],
        *EDGE_CASE_ROWS,
    ]
    rows += [(doc_id, wrap_in_filler(doc_id, TEMPLATE)) for doc_id in range(100, 160)]
    docs_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, [*ITEMS, ITEMS[0], *EDGE_CASE_ITEMS])

    leaks = find_leaks(docs_df, benchmark_df).toArrow()
    assert collect_rows(leaks, "doc_id", "item_id", "score", "start", "stop") == [
        (None, 2, 60, 0, 30),
        (1, 0, 60, 200, 230),
        (2, 1, 43, 200, 229),
        (3, 1, 49, 200, 229),
        (4, 10, 40, 200, 220),
        (5, None, 40, 200, 220),
        (6, 2, 60, 30_000, 30_030),
    ]
    report_df = build_leak_report(docs_df, spark.createDataFrame(leaks))
    assert collect_rows(report_df, "doc_id", "contaminated") == sort_nulls_first(
        (doc_id, i < 8) for i, (doc_id, _) in enumerate(rows)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_rows(clean_df, "doc_id", "text") == sort_nulls_first(rows[8:])


def test_detects_frequent_leaks_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 1)
    edited = [
        "changed" if i % 4 == 3 else word for i, word in enumerate(ITEMS[1][1].split())
    ]
    excerpt = EDGE_CASE_ITEMS[-1][1].split()[100:113]
    injected = [
        (3, ITEMS[3][1]),
        (1, " ".join(edited)),
        (10, " ".join(excerpt)),
        (None, TEMPLATE),
    ]
    rows = [
        (doc_id, wrap_in_filler(doc_id, injected[doc_id % 4][1]))
        for doc_id in range(400)
    ]
    leaks_df = find_leaks(
        make_documents(spark, rows), make_benchmark(spark, [*ITEMS, *EDGE_CASE_ITEMS])
    )
    expected = [
        (doc_id, injected[doc_id % 4][0]) for doc_id in range(400) if doc_id % 4 < 3
    ]
    assert collect_rows(leaks_df, "doc_id", "item_id") == expected


@pytest.mark.parametrize("copies", [1, 21, 1000])
def test_detects_heavily_edited_copy_at_any_frequency(spark, copies):
    # Synthetic edits: replace the 4th and 7th of every 7 words, plus the last word (9 of 30).
    words = generate_text(700, 30).split()
    edited = [
        "changed" if i % 7 in (3, 6) or i == 29 else word
        for i, word in enumerate(words)
    ]
    rows = [
        (doc_id, wrap_in_filler(2000 + doc_id, " ".join(edited)))
        for doc_id in range(copies)
    ]
    rows += [(-seed, wrap_in_filler(seed, " ".join(words[:3]))) for seed in range(1, 6)]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, [*ITEMS, (5, " ".join(words))]),
    )
    expected = [
        (doc_id, 5, smith_waterman(words, edited), 200) for doc_id in range(copies)
    ]
    assert collect_rows(leaks_df, "doc_id", "item_id", "score", "start") == expected


def test_detects_copy_when_only_boilerplate_matches_exactly(spark):
    # Synthetic edits: replace every third word after the template.
    words = ITEMS[2][1].split()
    edited = [
        "changed" if i > 4 and i % 3 == 2 else word for i, word in enumerate(words)
    ]
    rows = [
        (doc_id, wrap_in_filler(doc_id, TEMPLATE if doc_id else " ".join(edited)))
        for doc_id in range(100)
    ]
    leaks_df = find_leaks(make_documents(spark, rows), make_benchmark(spark, ITEMS))
    assert collect_rows(leaks_df, "doc_id", "item_id", "score") == [
        (0, 2, smith_waterman(words, edited))
    ]


def test_long_item_does_not_widen_passages_for_short_items(spark, monkeypatch):
    materialized = capture_materialized(decontamination, monkeypatch)

    def make_numbered_words(prefix, count):
        return [f"{prefix}{i}" for i in range(count)]

    short = make_numbered_words("short", 10)
    long = make_numbered_words("long", 3000)
    filler = make_numbered_words("filler", 5000)
    texts = [[*filler, *short, *filler], [*short, *filler, *long[:20], *filler, *short]]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, make_benchmark(spark, [(1, " ".join(short)), (2, " ".join(long))])
    )
    expected = [(0, 1, 5000, 5010), (1, 1, 0, 10), (1, 2, 5010, 5030)]
    assert collect_rows(leaks_df, "doc_id", "item_id", "start", "stop") == expected
    (passage,) = materialized["passages"].filter("doc_id = 0").collect()
    assert len(passage.words) < 7 * len(short)


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            make_documents(spark, []), make_benchmark(spark, ITEMS)
        ).collect()
        == []
    )
    clean_df = drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS)
