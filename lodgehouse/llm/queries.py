"""Jobs that run each corpus operator on a directory of tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.llm import (
    decontamination,
    embedding_dedup,
    line_dedup,
    quality,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
)
from lodgehouse.llm.corpus import (
    in_fold,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from lodgehouse.llm.language_model import fit_language_model
from lodgehouse.llm.perplexity import score_documents
from lodgehouse.llm.token_counts import count_tokens
from lodgehouse.scratch import scratch_path

END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 1024
PIECE_MODEL = "piece_bpe_32k.model"


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read them back to index each document."""
    documents = read_documents(spark, data_dir)
    path = scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(documents, path, tokenizer_path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path, with_ids=False)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents and hash each document's remaining text."""
    documents = read_documents(spark, data_dir)
    cleaned = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", digest)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of three."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_documents(spark, data_dir)
    counts = count_tokens(documents, resolve_tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by co-training, holding out a quarter of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return quality.score_quality(documents, labels).withColumn("held_out", held_out)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's top four SentencePiece segmentations and round-trip the best one."""
    documents = read_documents(spark, data_dir)
    return sentence_pieces.encode_pieces(documents, resolve_tokenizer_path(PIECE_MODEL))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matching item and its position."""
    documents = read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_leak_report(documents, leaks)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on 80% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
