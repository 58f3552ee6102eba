"""Score documents with a sharded ``LanguageModel``.

Bigrams are shuffled to the shard that holds their context, which sums their log-probabilities by
document. A word unseen in that shard can only come from a new table, so the shard contributes the
new-table probability, and a join with the vocabulary supplies the parent probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import lengths_to_offsets, mix64
from lodgehouse.llm.corpus import doc_id, map_text_batches, sanitised_text
from lodgehouse.llm.language_model import (
    PLANNING_SHARE,
    SHARD_TOKENS,
    LanguageModel,
    ShardPlan,
    hash_bigrams,
    sample_for_planning,
    sum_by_keys,
    extract_bigrams,
)
from lodgehouse.llm.parcels import (
    CheckpointStore,
    group_by_destination,
    pack_longs,
    unpack_longs,
    pack,
    packed_records_type,
    records,
    unpack_records,
)
from lodgehouse.llm.seating import PitmanYor
from lodgehouse.operators.frames import create_small_df, union_all
from lodgehouse.operators.joins import lookup

_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "score")
_PARTIAL_SCORE_SCHEMA = "doc_id long, word long, n_tokens long, n_known long, log_counts double, score double"


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    passes: int = 3,
    task_tokens: int = 2 * SHARD_TOKENS,
) -> DataFrame:
    """Return one row per ``doc_id``, with the log10 probability of its full text as ``score``.

    A token's probability is averaged over all combinations of its context's and the parent's
    sampled seatings. The other columns are ``n_tokens``, ``n_known`` (tokens seen in training),
    per-token ``perplexity``, and ``base_score``, the score under a unigram model with add-0.5
    smoothing.

    A null or empty text is one end token. Rows with the same ID, including null, are summed as one
    document. Each of the ``passes`` processes a subset of the shards, so more passes take more time
    and less disk. A shard that receives more than ``task_tokens`` is replicated across tasks.
    """
    texts = documents.select(doc_id(), sanitised_text())
    replicas = _estimate_shard_replicas(texts, model.sharding, task_tokens)
    shards = range(model.sharding.shards)
    pass_size = math.ceil(len(shards) / passes)
    partial_scores = union_all(
        CheckpointStore("partial-scores").store(
            _score_pass(texts, model, replicas, shards[start:][:pass_size])
        )
        for start in shards[::pass_size]
    )
    n_tokens = F.col("n_tokens")
    unseen_scores = lookup(
        partial_scores.filter("word IS NOT NULL"), model.vocabulary, ["word"]
    ).withColumns(
        {
            "n_known": F.when(F.col("count") > 0, n_tokens).otherwise(0),
            "log_counts": n_tokens * F.log10(F.coalesce("count", F.lit(0)) + 0.5),
            "score": F.col("score")
            + n_tokens * F.log10(F.coalesce("parent", F.lit(model.unknown))),
        }
    )
    all_scores = partial_scores.filter("word IS NULL").unionByName(
        unseen_scores.select(partial_scores.columns)
    )
    totals = all_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    log_total = F.log10(F.lit(model.n_tokens + 0.5 * (model.n_words + 1)))
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - n_tokens * log_total).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / n_tokens).alias("perplexity"),
    )


def _estimate_shard_replicas(
    texts: DataFrame, sharding: ShardPlan, task_tokens: int
) -> np.ndarray:
    """Estimate how many tasks each shard needs, since a very frequent bigram overloads its shard."""

    def count_by_shard(batch: pa.RecordBatch) -> tuple:
        return np.unique(
            sharding.shard_of(*extract_bigrams(batch["text"])[:2]), return_counts=True
        )

    partial_counts = map_text_batches(
        sample_for_planning(texts), count_by_shard, "shard long, n long"
    )
    shards, token_counts = partial_counts.groupBy("shard").sum("n").toArrow().columns
    replicas = np.ones(sharding.shards, np.int64)
    replicas[shards.to_numpy()] = np.ceil(
        token_counts.to_numpy() / PLANNING_SHARE / task_tokens
    )
    return replicas


def _score_pass(
    texts: DataFrame, model: LanguageModel, replicas: np.ndarray, shard_range: range
) -> DataFrame:
    """Sum scores in ``shard_range`` by document, and also by ``word`` if unseen in its shard."""
    sharding, process = model.sharding, model.process
    split_totals = model.split_customers, model.split_tables

    def partition_bigrams(batch: pa.RecordBatch) -> tuple:
        contexts, words, lengths = extract_bigrams(batch["text"])
        shards = sharding.shard_of(contexts, words)
        positions = np.flatnonzero(
            (shards >= shard_range.start) & (shards < shard_range.stop)
        )
        starts = lengths_to_offsets(lengths)
        shards = shards[positions]
        doc_indices = np.searchsorted(starts, positions, "right") - 1
        # Salt by document ID and token position, so a retried task picks the same replica.
        salt = (
            batch["doc_id"].fill_null(0).to_numpy()[doc_indices] * 1_000_003
            + positions
            - starts[doc_indices]
        )
        replica_ids = (mix64(salt.view(np.uint64)) >> 1).view(np.int64) % replicas[
            shards
        ]
        tasks, order, offsets = group_by_destination(
            replica_ids * sharding.shards + shards
        )
        positions = positions[order]
        doc_indices = doc_indices[order]
        run_offsets = np.union1d(offsets, np.flatnonzero(np.diff(doc_indices)) + 1)
        doc_runs = {
            "doc_id": batch["doc_id"].take(doc_indices[run_offsets[:-1]]),
            "n_tokens": np.diff(run_offsets),
        }
        tokens = pack_longs(contexts[positions], offsets), pack_longs(
            words[positions], offsets
        )
        return tasks, pack(doc_runs, np.searchsorted(run_offsets, offsets)), *tokens

    def score_task(packed: pa.Table, shard: pa.Table) -> pa.Table:
        contexts = unpack_longs(packed["contexts"])
        words = unpack_longs(packed["words"])
        counts, probs = _predict(
            shard, contexts, words, process, sharding, split_totals
        )
        return _aggregate_by_document(
            unpack_records(packed["owners"]), words, counts, np.log10(probs)
        )

    doc_runs_type = packed_records_type(doc_id="long", n_tokens="long")
    schema = f"task long, owners {doc_runs_type}, contexts binary, words binary"
    packed = map_text_batches(texts, partition_bigrams, schema)
    # A range predicate lets the scan skip the row groups of all other shards.
    shards = model.restaurants.filter(
        F.col("shard").between(shard_range[0], shard_range[-1])
    )
    shard_vocabulary = _pack_shard_vocabulary(shards, model.vocabulary)
    shard_data = shards.drop("menu").unionByName(
        shard_vocabulary, allowMissingColumns=True
    )
    hot_shards = [
        (shard, int(replicas[shard])) for shard in np.flatnonzero(replicas > 1).tolist()
    ]
    replicas_df = F.broadcast(
        create_small_df(texts.sparkSession, hot_shards, "shard long, copies long")
    )
    tasks_expr = f"sequence(shard, coalesce(copies, 1) * {sharding.shards} - 1, {sharding.shards})"
    replicated = shard_data.join(replicas_df, "shard", "left").withColumn(
        "task", F.explode(F.expr(tasks_expr))
    )
    scores = (
        packed.groupBy("task")
        .cogroup(replicated.groupBy("task"))
        .applyInArrow(score_task, _PARTIAL_SCORE_SCHEMA)
    )
    return scores.groupBy("doc_id", "word").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _pack_shard_vocabulary(shards: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pack the vocabulary rows for each shard's words into a binary column."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, *columns = (
                column.to_numpy().view(np.int64) for column in batch.columns
            )
            shard, order, offsets = group_by_destination(shard)
            entries = pack_longs(
                np.column_stack(columns)[order].ravel(), len(columns) * offsets
            )
            yield pa.record_batch([shard, entries], ["shard", "parent"])

    joined = lookup(
        shards.select("shard", records("menu", "word")), vocabulary, ["word"], "inner"
    )
    entries = joined.select("shard", "word", "count", "parent")
    return entries.mapInArrow(pack_batches, "shard long, parent binary")


def _predict(
    shard: pa.Table,
    contexts: np.ndarray,
    words: np.ndarray,
    process: PitmanYor,
    sharding: ShardPlan,
    split_totals: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's training count and its probability given the context.

    A word unseen in this shard gets a count of 0 and only the new-table probability.
    """
    bigrams = unpack_records(shard["dishes"])
    totals = unpack_records(shard["contexts"])
    singleton_keys = unpack_longs(shard["singles"])
    bigram_context_indices = _find_key_indices(bigrams["context"], totals["context"])
    total_tables = np.bincount(
        bigram_context_indices, bigrams["mean_tables"], len(totals)
    )
    # Put split contexts first, so that lookups find their totals across all shards.
    context_keys = np.concatenate(
        [sharding.split.members.view(np.int64), totals["context"]]
    )
    total_customers = np.concatenate([split_totals[0], totals["count"], [0]])
    total_tables = np.concatenate(
        [split_totals[1], total_tables + totals["singles"].to_numpy(), [0]]
    )
    context_indices = _find_key_indices(contexts, context_keys)

    repeated_keys = hash_bigrams(bigrams["context"], bigrams["word"])
    bigram_indices = _find_key_indices(
        hash_bigrams(contexts, words), np.concatenate([singleton_keys, repeated_keys])
    )
    customers, tables = (
        np.concatenate([np.ones(len(singleton_keys)), bigrams[name], [0]])[
            bigram_indices
        ]
        for name in ("count", "mean_tables")
    )
    shard_words, counts, parent_bits = (
        unpack_longs(shard["parent"]).reshape(-1, 3).T.copy()
    )
    word_indices = _find_key_indices(words, shard_words)
    parent_probs = np.append(parent_bits.view(np.float64), 1)[word_indices]
    seating_counts = (
        customers,
        tables,
        total_customers[context_indices],
        total_tables[context_indices],
    )
    return np.append(counts, 0)[word_indices], process.predict(
        *seating_counts, parent_probs
    )


def _aggregate_by_document(
    doc_runs: pa.Table, words: np.ndarray, counts: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Aggregate token scores into ``_PARTIAL_SCORE_SCHEMA`` rows.

    Words seen in the shard are summed per run of tokens from one document, and unseen words per
    document and word.
    """
    starts = lengths_to_offsets(doc_runs["n_tokens"].to_numpy())[:-1]
    is_seen = counts > 0

    def sum_seen_by_run(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * is_seen, starts)

    seen_sums = dict.fromkeys(["n_tokens", "n_known"], sum_seen_by_run(1))
    seen_sums |= {
        "log_counts": sum_seen_by_run(np.log10(counts + 0.5)),
        "score": sum_seen_by_run(scores),
    }
    unseen_positions = np.flatnonzero(~is_seen)
    unseen_tokens = {
        "doc_id": doc_runs["doc_id"].take(
            np.searchsorted(starts, unseen_positions, "right") - 1
        ),
        "word": words[unseen_positions],
        "n_tokens": np.ones_like(unseen_positions),
        "score": scores[unseen_positions],
    }
    unseen_scores = sum_by_keys(
        pa.table(unseen_tokens), ["doc_id", "word"], "n_tokens", "score"
    )
    seen_scores = pa.table({"doc_id": doc_runs["doc_id"], **seen_sums})
    return pa.concat_tables([unseen_scores, seen_scores], promote_options="default")


def _find_key_indices(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the first index of each ``wanted`` key in ``keys``, or ``len(keys)`` if missing."""
    indices = pc.index_in(np.asarray(wanted), pa.array(np.asarray(keys)))
    return indices.fill_null(len(keys)).to_numpy()
