"""Test the built-in corpus queries and the end-to-end pipeline on a directory of Parquet tables."""

import re
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lodgehouse.llm import queries
from lodgehouse.llm.__main__ import main
from lodgehouse.llm.corpus import resolve_tokenizer_path
from lodgehouse.llm.sentence_pieces import decode_pieces
from lodgehouse.llm.statements import statement
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.llm.test_embedding_dedup import generate_clustered_vectors
from tests.llm.test_simhash import simhash
from tests.llm.test_tokens import library
from tests.support import (
    assert_same_table,
    data_folder,
    sort_nulls_first,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sample():
    return data_folder("sf0.01")


def read_texts(data_dir, table_name="documents", key="doc_id"):
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"), key, "text")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_token_counts_and_file_index(spark, sample):
    counts = [
        (doc_id, text, len(library("byte_bpe_50k.json")(text)))
        for doc_id, text in read_texts(sample)
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in counts
    ]
    assert collect_rows(queries.token_counts(spark, sample)) == expected

    ids_by_doc = {
        doc_id: np.array([*library("word_bpe_49k.json")(text), 1], "<u4")
        for doc_id, text in read_texts(sample)
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_rows(queries.token_file_index(spark, sample)) == expected


def test_shared_line_report(spark, sample):
    expected = run_sql(sample, statement("shared_line_report"))
    assert_same_table(queries.shared_line_report(spark, sample), expected)


def test_embedding_duplicates(spark, tmp_path):
    vectors = [*generate_clustered_vectors(200, 16).tolist(), None, [0.0] * 16]
    table = pa.table(
        {"vec_id": range(202), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(tmp_path, statement("embedding_duplicates"))
    assert_same_table(queries.embedding_duplicates(spark, tmp_path), expected)


def test_piece_segmentations_via_cli(spark, sample, tmp_path):
    main(["piece_segmentations", sample, str(tmp_path / "pieces")])
    actual = collect_rows(
        spark.read.parquet(str(tmp_path / "pieces")), "doc_id", "round_trip"
    )
    assert actual == [(doc_id, True) for doc_id, _ in read_texts(sample)]


def test_simhash_duplicates(spark):
    data_dir = data_folder("sf0.001")
    actual = collect_rows(
        queries.simhash_duplicates(spark, data_dir), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{simhash(text):016x}") for doc_id, text in read_texts(data_dir)
    ]


@pytest.mark.parametrize(
    ("query", "label", "verdict"),
    [
        (queries.toxicity_scores, "toxic", "predicted"),
        (queries.quality_scores, "quality", "keep"),
    ],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, query, label, verdict
):
    data_dir = data_folder("sf0.1")
    true_labels = dict(
        collect_rows(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", label)
    )
    actual = collect_rows(query(spark, data_dir), "doc_id", "held_out", verdict)
    assert [row[:2] for row in actual] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id, _ in read_texts(data_dir)
    ]
    for class_label in (0, 1):
        predictions = [
            pred
            for doc_id, held_out, pred in actual
            if held_out and true_labels.get(doc_id) == class_label
        ]
        assert predictions.count(class_label) > 0.9 * len(predictions)


def test_benchmark_leaks_flags_documents_containing_an_item(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for _, text in read_texts(sample, "benchmark", "item_id")]
    texts = [(doc_id, normalize(text)) for doc_id, text in read_texts(sample)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_rows(queries.benchmark_leaks(spark, sample), "doc_id", "contaminated")
        == expected
    )


def test_language_model_outperforms_unigram_baseline(spark, sample, tmp_path):
    folds = [
        {"doc_id": doc_id, "held_out": assign_fold(doc_id, 5) == 1}
        for doc_id, _ in read_texts(sample)
    ]
    pq.write_table(pa.Table.from_pylist(folds), tmp_path / "folds.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample, "documents.parquet"))
    scores = queries.language_model_scores(spark, sample).toArrow()
    expected = run_sql(tmp_path, statement("word_frequency_scores"))
    assert_same_table(scores.select(expected.column_names), expected)
    model_score, baseline_score = np.sum(
        collect_rows(scores.filter(scores["held_out"]), "score", "base_score"), axis=0
    )
    assert 0.9 * baseline_score < model_score < 0


def test_pipeline_removes_boilerplate_duplicates_toxicity_and_leaks(spark, tmp_path):
    # The toxic terms and the benchmark item are synthetic.
    item = generate_text(5000, 30)
    clean_rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(100, 300)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 50)} nitwit blockhead")
        for doc_id in range(300, 340)
    ]
    copied_rows = [
        (400, f" {clean_rows[0][1]} "),
        (2000, f"{generate_text(99, 40_000)} x"),
        (402, f"See {item}"),
    ]
    boilerplate_rows = [
        (doc_id, f"Home | Search\n{text}") for doc_id, text in clean_rows
    ]
    docs_df = make_documents(
        spark, [*boilerplate_rows, *toxic_rows, *copied_rows, *EDGE_CASE_ROWS]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 300)} for doc_id in range(100, 340, 2)
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    text_col = decode_pieces(
        spark, resolve_tokenizer_path(queries.PIECE_MODEL), "ids"
    ).alias("text")
    duplicate_edge_cases = {
        (1001, ""),
        (1002, " "),
        (1003, "\n"),
        (None, None),
        (1005, "Two Words"),
    }
    unique_edge_cases = [
        (doc_id, text or "")
        for doc_id, text in set(EDGE_CASE_ROWS) - duplicate_edge_cases
    ]
    assert collect_rows(encoded_df.select("doc_id", text_col)) == sort_nulls_first(
        [*clean_rows, *unique_edge_cases]
    )

    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        result_df = stage(spark, make_documents(spark, []), str(tmp_path))
        assert result_df.collect() == []
        assert result_df.dtypes == docs_df.dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
