"""Many-to-one joins that handle key skew on the left side.

None of these joins forces a table broadcast. Spark broadcasts the right side if it is small
enough and shuffles it otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.operators.frames import estimate_size_bytes
from lodgehouse.operators.packing import choose_group_count, packed_left_join
from lodgehouse.session import shuffle_partitions

# ``salted_lookup`` salts every key that accounts for at least this fraction of the rows.
HOT_KEY_THRESHOLD = 0.01

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 16

# Maximum number of versions of a key that ``as_of_join`` collects into one row.
BLOCK_VERSIONS = 64

# Maximum size, in 64-bit words, of the Bloom filter that ``sift`` broadcasts.
MAX_FILTER_WORDS = 2**20


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark estimates ``table`` to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: Collection[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing skew join optimization.

    Join keys listed in ``null_safe`` use null-safe equality. ``where`` is an extra join condition.

    Adaptive query execution splits skewed partitions of ``rows`` only if both sides come directly
    from a shuffle. A table just grouped by the join key would skip its shuffle and silently disable
    the optimization, so its keys are wrapped in a no-op expression to force that shuffle.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    key_exprs = [
        f"greatest({name}, {name}) AS {alias}" for name, alias in aliases.items()
    ]
    right = table.selectExpr("*", *key_exprs).drop(*on)
    key_conditions = (
        f"{name} {'<=>' if name in null_safe else '='} {alias}"
        for name, alias in aliases.items()
    )
    condition = F.expr(" AND ".join(key_conditions))
    if where is not None:
        condition &= where
    return rows.join(right, condition, how).drop(*aliases.values())


def semi_join(
    rows: DataFrame, keys: DataFrame, non_null_keys: Collection[str] = ()
) -> DataFrame:
    """Return rows that match a row of ``keys`` on all its columns, using null-safe equality.

    List columns that are never null in ``rows`` in ``non_null_keys`` so that Spark can use
    bucketing on them.
    """
    return lookup(
        rows,
        keys,
        keys.columns,
        "semi",
        null_safe=set(keys.columns) - set(non_null_keys),
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in ``keys``, the complement of ``semi_join``."""
    return lookup(rows, keys, keys.columns, "anti", null_safe=keys.columns)


def sift(
    rows: DataFrame, key: Sequence[Column], wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible ``key`` matches in ``wanted`` and the rest, without shuffling them.

    ``wanted`` must be materialized and have the same types as ``key``. Only its Bloom filter is
    broadcast. The false positive rate is below 1%, but rises once the filter reaches its size cap.
    """
    key_count = wanted.count()
    if not key_count:
        return rows.filter("false"), rows
    num_words = min(math.ceil(key_count / 3), MAX_FILTER_WORDS)

    def get_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash, mask = F.xxhash64(*columns), F.lit(0)
        for shift in (40, 46, 52, 58):
            bit = F.shiftrightunsigned(key_hash, shift).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            )
        return F.pmod(key_hash, F.lit(num_words)), mask

    word_index, mask = get_word_and_mask(wanted.columns)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_and_mask(key)
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )


def salted_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a table with unique keys, salting hot keys in proportion to their frequency.

    A fixed-size frequent-items sketch detects hot keys, including null. The salt is derived from
    the first column of ``rows``, which should be the row ID. Only hot keys are replicated in
    ``table``. The sketch needs an extra scan of the keys, so use ``lookup`` unless ``rows`` is
    materialized. Salting is skipped if ``table`` can be broadcast, since ``rows`` is not shuffled.
    """
    hot_key_fractions = {} if fits_broadcast(table) else _estimate_hot_keys(rows, on)[0]
    return _lookup_with_salt(rows, table, on, hot_key_fractions)


def packed_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join like ``salted_lookup``, shuffling about half the bytes.

    Use this when the full result is needed. Both sides are shuffled in compressed columnar form
    when their data types and sizes allow it; see ``packing``.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on)
    hot_key_fractions, row_count = _estimate_hot_keys(rows, on)
    num_groups = choose_group_count([rows, table], on, row_count)
    if not num_groups:
        return _lookup_with_salt(rows, table, on, hot_key_fractions)
    salted, replicated = _add_salt(rows, table, on, hot_key_fractions, num_groups)
    return packed_left_join(salted, replicated, [*on, "_salt"], num_groups).drop(
        "_salt"
    )


def as_of_join(events: DataFrame, history: DataFrame, key: str, at: str) -> DataFrame:
    """Join each event to the version of its key that was valid at the time in column ``at``.

    ``history`` holds non-overlapping [``valid_from``, ``valid_to``) intervals, with a null
    ``valid_to`` for the current version. Unmatched events get nulls; events are never dropped or
    duplicated.

    A plain range join would compare each event with its key's entire history, and the key with the
    most events tends to have the longest history. Instead, versions are collected into sorted
    blocks. Each event joins the block covering its timestamp and binary searches for its version.
    """
    value_columns = [
        name for name in history.columns if name not in (key, "valid_from", "valid_to")
    ]
    version_number = F.row_number().over(Window.partitionBy(key).orderBy("valid_from"))
    with_block_id = history.withColumn(
        "_block", F.ceil(version_number / BLOCK_VERSIONS)
    )
    blocks = with_block_id.groupBy(key, "_block").agg(
        F.min("valid_from").alias("_from"),
        F.max_by("valid_to", "valid_from").alias("_to"),
        F.sort_array(
            F.collect_list(F.struct("valid_from", "valid_to", *value_columns))
        ).alias("_all"),
    )
    in_block_range = F.expr(f"_from <= {at} AND ({at} < _to OR _to IS NULL)")
    joined = lookup(events, blocks, [key], where=in_block_range).withColumn(
        "_last", F.lit(0)
    )

    step = BLOCK_VERSIONS
    while step := step // 2:
        has_started = f"get(_all, _last + {step}).valid_from <= {at}"
        joined = joined.withColumn(
            "_last", F.expr(f"if({has_started}, _last + {step}, _last)")
        )
    valid_version = F.expr(
        f"if(get(_all, _last).valid_to <= {at}, NULL, get(_all, _last))"
    )
    joined = joined.withColumn("_valid", valid_version)
    return joined.select(*events.columns, *(f"_valid.{name}" for name in value_columns))


def _estimate_hot_keys(rows: DataFrame, on: Sequence[str]) -> tuple[dict, int]:
    """Return each hot key's estimated row fraction, by key hash, and the total row count."""
    top_k = round(1 / HOT_KEY_THRESHOLD)
    sketch = F.expr(f"approx_top_k(xxhash64({', '.join(on)}), {top_k}, {20 * top_k})")
    total, top_keys = rows.agg(F.count("*"), sketch).first()
    return {
        key_hash: count / total
        for key_hash, count in top_keys
        if count >= HOT_KEY_THRESHOLD * total
    }, total


def _add_salt(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_key_fractions: dict,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, replicating each ``table`` row once per salt of its key."""
    salt_counts = [
        math.ceil(fraction * SALTS_PER_PARTITION * num_partitions)
        for fraction in hot_key_fractions.values()
    ]
    salt_counts_by_hash = F.map_from_arrays(
        F.lit(list(hot_key_fractions)).cast("array<bigint>"),
        F.lit(salt_counts).cast("array<int>"),
    )
    join_keys = [
        F.col(field.name).try_cast(field.dataType) for field in rows.select(*on).schema
    ]
    num_salts = F.coalesce(
        F.try_element_at(salt_counts_by_hash, F.xxhash64(*join_keys)), F.lit(1)
    )
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(rows.columns[0]), num_salts).cast("int")
    )
    return salted, table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def _lookup_with_salt(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_key_fractions: dict
) -> DataFrame:
    if not hot_key_fractions:
        return lookup(rows, table, on)
    salted, replicated = _add_salt(
        rows, table, on, hot_key_fractions, shuffle_partitions(rows.sparkSession)
    )
    return lookup(salted, replicated, [*on, "_salt"]).drop("_salt")
