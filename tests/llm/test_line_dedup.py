"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from lodgehouse.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import sort_nulls_first, collect_rows


def make_corpus():
    rng = random.Random(1)
    shared_lines = [
        "Menu",
        " menu\t",
        "MENU\r",
        "É",
        "é",
        "",
        "  ",
        *(f"rare {n}" for n in range(60)),
    ]

    def make_text(doc_id):
        body_lines = rng.choices(shared_lines, k=rng.randint(0, 6))
        return "\n".join(["on every page", *body_lines, f"own {doc_id}"])

    long_text = "\n".join(f"menu\nline {n}" for n in range(3000))
    return [
        *((doc_id, make_text(doc_id)) for doc_id in range(150)),
        (150, long_text),
        *EDGE_CASE_ROWS,
    ]


def reference_line_dedup(rows, min_docs, keep_first):
    def get_dedup_keys(text):
        return [line.encode().strip().lower() for line in (text or "").split("\n")]

    occurrences = defaultdict(list)
    for document in sort_nulls_first(set(rows)):
        for position, key in enumerate(get_dedup_keys(document[1])):
            occurrences[key].append((document, position))
    duplicate_keys = {
        key
        for key, locations in occurrences.items()
        if key and len({doc for doc, _ in locations}) >= min_docs
    }
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            lines[position]
            for position, key in enumerate(get_dedup_keys(row[1]))
            if key not in duplicate_keys
            or (keep_first and occurrences[key][0] == (row, position))
        ]
        yield row[0], len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_docs", "keep_first"), [(10, False), (10, True), (2, True), (1, False)]
)
def test_retained_lines_match_reference_implementation(spark, min_docs, keep_first):
    docs_df = make_documents(spark, make_corpus())
    deduped_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_docs, keep_first)
    )
    actual = collect_rows(
        deduped_df.select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    )
    assert actual == sort_nulls_first(
        reference_line_dedup(make_corpus(), min_docs, keep_first)
    )


def test_drops_line_at_threshold_of_ten_distinct_documents(spark):
    rows = [
        (doc_id, f"ten\nten\nown {doc_id}\n" + ("nine" if doc_id else "x"))
        for doc_id in range(10)
    ]
    bitmaps_df = build_keep_bitmaps(make_documents(spark, [*rows, rows[1]]))
    assert collect_rows(bitmaps_df, "doc_id", "kept_runs") == [
        (doc_id, [{"start": 2, "stop": None}]) for doc_id in range(10)
    ]


def test_plan_has_one_range_shuffle_and_no_text_column_or_python_udfs(spark):
    plan = (
        build_keep_bitmaps(make_documents(spark, make_corpus()))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange rangepartitioning")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "text#" not in plan and "Python" not in plan and "Arrow" not in plan


def test_line_dedup_preserves_all_rows_and_columns(spark):
    docs_df = make_documents(spark, make_corpus())
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_texts = [
        old and new
        for (_, old), (*_, new) in zip(
            make_corpus(), reference_line_dedup(make_corpus(), 10, False)
        )
    ]
    expected = [
        (doc_id, text, None if text is None else len(text), "clash")
        for (doc_id, _), text in zip(make_corpus(), expected_texts, strict=True)
    ]
    assert collect_rows(
        deduped_df, "doc_id", "text", "n_chars", "kept_runs"
    ) == sort_nulls_first(expected)
    assert drop_duplicate_lines(make_documents(spark, [])).collect() == []
