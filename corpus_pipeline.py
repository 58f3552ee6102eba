"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. All stages except
the last preserve their input columns. Every stage treats null text as empty and a null id as a
regular id, reads text without truncation, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.llm import (
    decontamination,
    line_dedup,
    sentence_pieces,
    simhash,
    toxicity,
)
from lodgehouse.llm.corpus import (
    configure_session,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from lodgehouse.llm.queries import PIECE_MODEL
from lodgehouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(read_documents(spark, sf_dir), labels)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Rows are kept even if no text remains."""
    configure_session(spark)
    return line_dedup.drop_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster and deduplicate repeated rows."""
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's n-best SentencePiece segmentations, with a round-trip check of the first."""
    configure_session(spark)
    return sentence_pieces.encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate results are materialized as Parquet in shared scratch space.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
