"""A distributed hierarchical Pitman-Yor bigram language model.

The model uses the Chinese restaurant representation. Each context (the previous token) has a
restaurant whose customers are the tokens that followed it and whose dishes are the distinct words.
Every table there contributes a customer to the parent restaurant that all contexts share. The
parent's base distribution is uniform over the known tokens and one unknown token.

Restaurants are sharded by context, and those of frequent contexts are also split by word to limit
skew. Each sampling round runs Gibbs sweeps within each shard and then resamples the parent. As in
distributed samplers for topic models (Newman et al., 2009), state from outside a shard is held
fixed during a round: the parent's probabilities, and other shards' table counts for split
contexts.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which
is also its first context. Tokens are identified by 64-bit hashes. No counts are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import mix64
from lodgehouse.llm.corpus import arrow_schema, doc_id, map_text_batches, sanitised_text
from lodgehouse.llm.parcels import (
    CheckpointStore,
    group_by_destination,
    pack_longs,
    unpack_longs,
    collect_packed_records,
    pack,
    packed_records_type,
    records,
    unpack_records,
)
from lodgehouse.llm.seating import PitmanYor
from lodgehouse.llm.words import HashIndex, tokenize_whitespace
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

SHARD_TOKENS = 1_500_000
MIN_SHARDS = 64

# Fraction of texts sampled to estimate load. This only affects how the work is partitioned.
PLANNING_SHARE = 0.01

END = 0

# A singleton bigram always has one table, so only repeated bigrams (``dishes``) need sampling.
_BIGRAMS_TYPE = packed_records_type(
    context="long",
    word="long",
    count="long",
    singles="long",
    tables="long",
    mean_tables="double",
)
_SEATING_SCHEMA = (
    f"shard long, dishes {_BIGRAMS_TYPE}, served {packed_records_type(word='long', tables='long')},"
    f" split_tables {packed_records_type(context='long', tables='long', mean_tables='double')}"
)
_CONTEXT_TOTALS_TYPE = packed_records_type(context="long", count="long", singles="long")
_SHARD_COUNTS_SCHEMA = (
    f"{_SEATING_SCHEMA}, singles binary, menu {packed_records_type(word='long', count='long', singles='long')},"
    f" contexts {_CONTEXT_TOTALS_TYPE}, split {_CONTEXT_TOTALS_TYPE}, once long, twice long"
)


@dataclass(frozen=True)
class ShardPlan:
    """The number of ``shards`` and the hot contexts ``split`` across them (at most four per shard)."""

    shards: int
    split: HashIndex

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard ID of each bigram."""
        keys = contexts.copy()
        positions = self.find_split(contexts)[0]
        keys[positions] += words[positions]
        return (keys.view(np.uint64) % np.uint64(self.shards)).view(np.int64)

    def find_split(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of split contexts in ``contexts`` and their indices in ``split``."""
        return self.split.find(contexts.view(np.uint64))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, with table counts averaged over the samples.

    ``restaurants`` holds, per ``shard``, the ``hash_bigrams`` keys of its singleton bigrams
    (``singles``) and packed records of its repeated bigrams (``dishes``), ``contexts`` and distinct
    words (``menu``). ``vocabulary`` holds the ``count`` and ``parent`` probability of each ``word``.
    ``unknown`` is the parent probability of an out-of-vocabulary word. The two arrays hold the
    totals for the split contexts.
    """

    sharding: ShardPlan
    process: PitmanYor
    restaurants: DataFrame
    split_customers: np.ndarray
    split_tables: np.ndarray
    vocabulary: DataFrame
    unknown: float
    n_tokens: int
    n_words: int


def fit_language_model(
    documents: DataFrame,
    rounds: int = 3,
    sweeps: int = 4,
    strength: float = 10.0,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Fit on all texts in full, using ``rounds`` of ``sweeps`` Gibbs sweeps with fixed seeds.

    The first round is burn-in, and all later sweeps are averaged. IDs may be null, duplicate rows
    are each counted, and a null or empty text is one end token. A model fitted on no texts contains
    only the unknown token, with probability 1.
    """
    if rounds < 2 or sweeps < 1 or strength <= 0:
        raise ValueError(
            "need two rounds or more, a sweep in each, and a positive strength"
        )
    texts = documents.select(doc_id(), sanitised_text())
    sharding = _plan_shards(texts, shard_tokens)
    shard_counts = CheckpointStore("restaurants").store(
        _count_bigrams_by_shard(texts, sharding)
    )
    process = PitmanYor.from_counts(
        *_collect_sums(shard_counts, "once", "twice"), strength
    )
    split_customers, split_singletons = _sum_split_contexts(
        shard_counts, sharding, "split", "count", "singles"
    )

    parent = _ParentRestaurant(shard_counts, strength)
    seating = shard_counts
    checkpoints = CheckpointStore("seating")
    parent.reseat(seating, 0)
    for round_number in range(rounds):
        (tables,) = _sum_split_contexts(seating, sharding, "split_tables", "tables")
        sampler = _GibbsSampler(
            sharding, process, split_singletons + tables, round_number, sweeps
        )
        parent_probs = parent.chances_by_shard(seating)
        sampler_input = seating.select("shard", "dishes").join(parent_probs, "shard")
        seating = checkpoints.store(sampler_input.mapInArrow(sampler, _SEATING_SCHEMA))
        parent.reseat(seating, round_number + 1)

    (tables,) = _sum_split_contexts(seating, sharding, "split_tables", "mean_tables")
    static_counts = shard_counts.select("shard", "singles", "contexts", "menu")
    return LanguageModel(
        sharding,
        process,
        static_counts.unionByName(
            seating.select("shard", "dishes"), allowMissingColumns=True
        ),
        split_customers,
        split_singletons + tables,
        parent.words.select("word", "count", F.col("mean_chance").alias("parent")),
        parent.mean_unknown,
        parent.n_tokens,
        parent.n_words,
    )


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hashes, the token hashes, and the number of tokens in each text."""
    words = tokenize_whitespace(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END)
    return np.roll(tokens, 1), tokens, np.diff(words.offsets) + 1


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each (context, word) pair."""
    return mix64((np.asarray(contexts) + 1).view(np.uint64)).view(
        np.int64
    ) ^ np.asarray(words)


def sample_for_planning(texts: DataFrame) -> DataFrame:
    """Sample ``PLANNING_SHARE`` of the texts deterministically, regardless of partitioning."""
    return texts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(round(1 / PLANNING_SHARE))) == 0
    )


def sum_by_keys(table: pa.Table, keys: list[str], *names: str) -> pa.Table:
    """Group by ``keys`` and sum the named columns."""
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in names]
    )
    return sums.rename_columns({f"{name}_sum": name for name in names}).select(
        [*keys, *names]
    )


def _collect_sums(rows: DataFrame, *expressions: str) -> list[int]:
    return [
        total or 0
        for total in rows.selectExpr(*(f"sum({e})" for e in expressions)).first()
    ]


def _plan_shards(texts: DataFrame, shard_tokens: int) -> ShardPlan:
    """Choose the number of shards, and split any context that would exceed a quarter of a shard."""

    def count_contexts(batch: pa.RecordBatch) -> tuple:
        return np.unique(extract_bigrams(batch["text"])[0], return_counts=True)

    partial_counts = map_text_batches(
        sample_for_planning(texts), count_contexts, "context long, n long"
    )
    context_counts = materialize(
        partial_counts.groupBy("context").agg(F.sum("n").alias("n")), "context-loads"
    )
    (n_sampled,) = _collect_sums(context_counts, "n")
    n_shards = max(math.ceil(n_sampled / PLANNING_SHARE / shard_tokens), MIN_SHARDS)
    hot_contexts = (
        context_counts.filter(F.col("n") > n_sampled / (4 * n_shards))
        .toArrow()["context"]
        .to_numpy()
    )
    return ShardPlan(n_shards, HashIndex(np.sort(hot_contexts.view(np.uint64))))


def _count_bigrams_by_shard(texts: DataFrame, sharding: ShardPlan) -> DataFrame:
    """Return one row of counts per shard, with each bigram initialised to one table."""

    def partition_bigrams(batch: pa.RecordBatch) -> tuple:
        contexts, words, _ = extract_bigrams(batch["text"])
        bigrams = _merge_bigram_counts(contexts, words, np.ones_like(words))
        shards = sharding.shard_of(
            bigrams["context"].to_numpy(), bigrams["word"].to_numpy()
        )
        shards, order, offsets = group_by_destination(shards)
        return shards, *(
            pack_longs(column.to_numpy()[order], offsets) for column in bigrams.columns
        )

    def aggregate_shard(shard: tuple, rows: pa.Table) -> pa.Table:
        columns = {
            name: unpack_longs(rows[name]) for name in ("context", "word", "count")
        }
        bigrams = _merge_bigram_counts(**columns)
        counts = bigrams["count"].to_numpy()
        bigrams = bigrams.append_column(
            "singles", pa.array((counts == 1).astype(np.int64))
        )
        contexts = sum_by_keys(bigrams, ["context"], "count", "singles")
        repeated = bigrams.filter(counts > 1).drop_columns("singles")
        repeated = repeated.take(
            np.argsort(repeated["context"].to_numpy(), kind="stable")
        )
        singleton_counts = contexts["singles"].take(
            pc.index_in(repeated["context"], contexts["context"])
        )
        repeated, initial_tables = repeated.append_column(
            "singles", singleton_counts
        ), np.ones(len(repeated), np.int64)
        row = [
            *_build_seating_row(
                shard[0], repeated, initial_tables, initial_tables, sharding
            ),
            [hash_bigrams(bigrams["context"], bigrams["word"])[counts == 1].tobytes()],
            pack(sum_by_keys(bigrams, ["word"], "count", "singles")),
            pack(contexts),
            pack(contexts.take(sharding.find_split(contexts["context"].to_numpy())[0])),
            [np.sum(counts == 1)],
            [np.sum(counts == 2)],
        ]
        return pa.table(row, schema=output_schema)

    output_schema = arrow_schema(_SHARD_COUNTS_SCHEMA)
    packed = map_text_batches(
        texts,
        partition_bigrams,
        "shard long, context binary, word binary, count binary",
    )
    return packed.groupBy("shard").applyInArrow(aggregate_shard, _SHARD_COUNTS_SCHEMA)


def _merge_bigram_counts(
    context: np.ndarray, word: np.ndarray, count: np.ndarray
) -> pa.Table:
    """Sum the counts for each distinct bigram."""
    keys = hash_bigrams(context, word)
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    unique_indices = order[group_starts]
    totals = np.add.reduceat(count[order], group_starts)
    return pa.table(
        {
            "context": context[unique_indices],
            "word": word[unique_indices],
            "count": totals,
        }
    )


def _build_seating_row(
    shard: pa.Scalar,
    bigrams: pa.Table,
    tables: np.ndarray,
    mean_tables: np.ndarray,
    sharding: ShardPlan,
) -> list:
    """Build a row of a shard's repeated bigrams and its table counts by word and by split context."""
    static_columns = {
        name: bigrams[name] for name in ("context", "word", "count", "singles")
    }
    bigrams = pa.table(
        static_columns
        | {"tables": tables, "mean_tables": mean_tables.astype(np.float64)}
    )
    split = bigrams.take(sharding.find_split(bigrams["context"].to_numpy())[0])
    totals = sum_by_keys(bigrams, ["word"], "tables"), sum_by_keys(
        split, ["context"], "tables", "mean_tables"
    )
    return [[shard], pack(bigrams), *map(pack, totals)]


def _sum_split_contexts(
    shards: DataFrame, sharding: ShardPlan, packed_column: str, *names: str
) -> np.ndarray:
    """Sum the named fields of a packed column across shards, in ``sharding.split`` order."""
    partial_sums = shards.select(records(packed_column, "context", *names))
    sums = partial_sums.groupBy("context").sum(*names).toArrow()
    totals = np.zeros((len(names), len(sharding.split.members)))
    totals[:, sharding.find_split(sums["context"].to_numpy())[1]] = np.array(
        sums.columns[1:]
    )
    return totals


@dataclass(frozen=True)
class _GibbsSampler:
    """Runs one round of Gibbs sweeps over the context restaurants of each input shard."""

    sharding: ShardPlan
    process: PitmanYor
    split_tables: np.ndarray
    round: int
    sweeps: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            resampled = self._reseat(
                row["shard"][0],
                unpack_records(row["dishes"]),
                unpack_records(row["parent"]),
            )
            yield pa.record_batch(
                resampled, ["shard", "dishes", "served", "split_tables"]
            )

    def _reseat(self, shard: pa.Scalar, bigrams: pa.Table, parent: pa.Table) -> list:
        parent_probs = (
            parent["chance"]
            .take(pc.index_in(bigrams["word"], parent["word"]))
            .to_numpy()
        )
        customers, tables, mean_tables = (
            bigrams[n].to_numpy() for n in ("count", "tables", "mean_tables")
        )
        contexts, first_indices, context_indices = np.unique(
            bigrams["context"], True, True
        )
        fixed_tables = bigrams["singles"].to_numpy()[first_indices].astype(np.float64)
        positions, split_indices = self.sharding.find_split(contexts)
        fixed_tables[positions] = (
            self.split_tables[split_indices]
            - np.bincount(context_indices, tables)[positions]
        )

        rng = np.random.default_rng([shard.as_py(), self.round])
        keys = hash_bigrams(bigrams["context"], bigrams["word"]).view(np.uint64)
        for sweep in range(self.sweeps):
            new_table_weights = self.process.draw_openness(
                fixed_tables + np.bincount(context_indices, tables), rng
            )
            seeds = keys + rng.integers(2**64, dtype=np.uint64)
            tables = self.process.draw_tables(
                customers, new_table_weights[context_indices] * parent_probs, seeds
            )
            n_samples = max((self.round - 1) * self.sweeps + sweep + 1, 1)
            mean_tables = mean_tables + (tables - mean_tables) / n_samples
        return _build_seating_row(shard, bigrams, tables, mean_tables, self.sharding)


class _ParentRestaurant:
    """The unigram restaurant shared by all contexts. ``words`` has one row per vocabulary word."""

    def __init__(self, counted: DataFrame, strength: float):
        self._shelf = CheckpointStore("parent")
        by_word = counted.select(records("menu", "word", "count", "singles")).groupBy(
            "word"
        )
        totals = by_word.agg(
            F.sum("count").alias("count"), F.sum("singles").alias("singles")
        )
        self.words = self._shelf.store(totals).withColumn("mean_chance", F.lit(0.0))
        stats = _collect_sums(
            self.words, "count", "1", "int(count = 1)", "int(count = 2)"
        )
        self.n_tokens, self.n_words, n_singletons, n_doubletons = stats
        self.process = PitmanYor.from_counts(n_singletons, n_doubletons, strength)
        self.all_tables = self.n_words
        self.mean_unknown = 0.0

    def chances_by_shard(self, seating: DataFrame) -> DataFrame:
        """Return the packed ``parent`` probabilities of the words in each shard's repeated bigrams."""
        shard_words = seating.select("shard", records("served", "word"))
        joined = lookup(shard_words, self.words, ["word"], "inner")
        return joined.groupBy("shard").agg(
            collect_packed_records("word", "chance").alias("parent")
        )

    def reseat(self, seating: DataFrame, round_number: int) -> None:
        """Resample with one customer per context table, and update ``chance`` and its running mean."""
        process = self.process
        base_prob = 1 / (self.n_words + 1)
        rng = np.random.default_rng(round_number)
        weight = process.draw_openness(self.all_tables, rng) * base_prob
        salt = rng.integers(2**64, dtype=np.uint64)

        @F.arrow_udf("long")
        def sample_tables(word: pa.Array, customers: pa.Array) -> pa.Array:
            seeds = word.to_numpy().view(np.uint64) + salt
            weights = np.full(len(seeds), weight)
            return pa.array(process.draw_tables(customers.to_numpy(), weights, seeds))

        state_columns = ["count", "singles", "mean_chance"]
        repeated_counts = seating.select(records("served", "word", "tables")).toDF(
            "word", "customers"
        )
        singleton_counts = self.words.select(
            "word", *state_columns, F.col("singles").alias("customers")
        )
        sums = (F.sum(name).alias(name) for name in (*state_columns, "customers"))
        word_counts = (
            singleton_counts.unionByName(repeated_counts, True)
            .groupBy("word")
            .agg(*sums)
        )
        resampled = self._shelf.store(
            word_counts.withColumn("tables", sample_tables("word", "customers"))
        )

        total_customers, self.all_tables = _collect_sums(
            resampled, "customers", "tables"
        )
        totals = (total_customers, self.all_tables, base_prob)
        n_samples = max(round_number - 1, 1)
        prob = process.predict(resampled.customers, resampled.tables, *totals)
        mean_prob = resampled.mean_chance
        self.words = resampled.withColumns(
            {"chance": prob, "mean_chance": mean_prob + (prob - mean_prob) / n_samples}
        )
        self.mean_unknown += (
            process.predict(0, 0, *totals) - self.mean_unknown
        ) / n_samples
