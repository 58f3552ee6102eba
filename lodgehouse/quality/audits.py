"""Raw log audits: load statistics, duplicate keys and out-of-order arrivals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, Entity
from lodgehouse.operators.frames import create_small_df, union_all
from lodgehouse.operators.incremental import INITIAL_WATERMARK
from lodgehouse.operators.joins import lookup
from lodgehouse.plans import models
from lodgehouse.plans.schedule import Schedule

RawLogs = Mapping[Entity, DataFrame]


def find_duplicate_keys(raw_logs: RawLogs) -> DataFrame:
    """Return typed keys that occur in more than one raw row, with their row and load counts."""
    key_counts_df = (
        _union_raw_logs(raw_logs)
        .groupBy("entity", "key_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("ingested_at").alias("loads"),
        )
    )
    return key_counts_df.filter("occurrences > 1")


def find_stale_overwrites(raw_logs: RawLogs) -> DataFrame:
    """Return keys whose current row has an older ``created_at`` than another of their rows.

    This is a side effect of last-write-wins deduplication: a redelivered old version overwrites
    a newer one.
    """
    keyed_df = _union_raw_logs(raw_logs).filter("key_value IS NOT NULL")
    latest_df = keyed_df.groupBy("key_value", "entity").agg(
        F.expr("max(struct(ingested_at, created_at)) AS arrived"),
        F.expr(
            "max(struct(created_at, -unix_micros(ingested_at), ingested_at)) AS created"
        ),
    )
    return latest_df.filter("arrived.created_at < created.created_at").selectExpr(
        "entity",
        "key_value",
        "arrived.created_at AS current_created_at",
        "arrived.ingested_at AS current_ingested_at",
        "created.created_at AS newest_created_at",
        "created.ingested_at AS newest_ingested_at",
    )


def find_same_load_conflicts(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys with conflicting rows within a single load.

    ``settled`` is true if ``created_at`` alone resolves the conflict.
    """
    version_key = [entity.key, "ingested_at"]
    keyed_df = models.cast_raw(raw_df, entity).filter(F.col(entity.key).isNotNull())
    variants_df = keyed_df.groupBy("ingested_at", *entity.fields).count()
    created_at_counts_df = variants_df.groupBy(*version_key, "created_at").agg(
        F.sum("count").alias("rows"), F.count("*").alias("tied")
    )
    conflicts_df = created_at_counts_df.groupBy(*version_key).agg(
        F.sum("rows").alias("delivered_rows"),
        F.sum("tied").alias("variants"),
        F.max("created_at").alias("latest_created_at"),
        F.max_by("tied", "created_at").eqNullSafe(1).alias("settled"),
    )
    return conflicts_df.filter("variants > 1")


def audit_loads(raw_logs: RawLogs) -> DataFrame:
    """Report row, file, replay and key counts, and the previous load time, per entity and load."""
    load_key = ["entity", "ingested_at"]
    raw_df = _union_raw_logs(raw_logs)
    files_df = raw_df.groupBy(*load_key, "source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("key_value").isNull()).alias("keyless"),
    )
    first_load_ts = F.min("ingested_at").over(
        Window.partitionBy("entity", "source_file")
    )
    loads_df = (
        files_df.withColumn("replayed", F.col("ingested_at") > first_load_ts)
        .groupBy(*load_key)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("*").alias("files"),
            F.count_if("replayed").alias("replayed_files"),
            F.sum("keyless").alias("null_key_rows"),
        )
    )
    grouped = raw_df.filter("key_value IS NOT NULL").groupBy("entity", "key_value")
    new_key_counts_df = (
        grouped.agg(F.min("ingested_at").alias("ingested_at"))
        .groupBy(*load_key)
        .count()
    )
    load_window = Window.partitionBy("entity").orderBy("ingested_at")
    return loads_df.join(new_key_counts_df, load_key, "left").select(
        *load_key,
        "total_rows",
        "files",
        "replayed_files",
        F.coalesce("count", F.lit(0)).alias("new_keys"),
        "null_key_rows",
        F.lag("ingested_at").over(load_window).alias("previous_ingested_at"),
    )


def compute_high_water_marks(raw_logs: RawLogs, schedule: Schedule) -> DataFrame:
    """Return each entity's high-water mark before and after each run, with row and key counts.

    A run reads exactly the rows that first become available to it, so no run has to be executed.
    """
    run_key = ["entity", "run_no"]
    raw_df = _union_raw_logs(raw_logs).withColumn("run_no", schedule.run_number())
    read_stats_df = raw_df.groupBy(*run_key).agg(
        F.count("*").alias("rows_read"), F.max("ingested_at").alias("newest")
    )
    run_number_aggs = [
        F.max(F.when(F.col("run_no") == run.number, run.number)) for run in schedule
    ]
    grouped = raw_df.filter("key_value IS NOT NULL").groupBy("entity", "key_value")
    key_runs_df = grouped.agg(F.array(*run_number_aggs).alias("runs")).select(
        "entity",
        F.array_min("runs").alias("first_run"),
        F.explode("runs").alias("run_no"),
    )
    upsert_counts_df = key_runs_df.groupBy(*run_key).agg(
        F.expr("count_if(run_no = first_run) AS keys_inserted"),
        F.expr("count_if(run_no > first_run) AS keys_updated"),
    )

    entity_runs = [(entity.name, run.number) for entity in raw_logs for run in schedule]
    runs_df = create_small_df(
        raw_df.sparkSession, entity_runs, "entity string, run_no int"
    )
    run_window = Window.partitionBy("entity").orderBy("run_no")
    watermark_before, watermark_after = (
        F.max("newest").over(
            run_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (-1, 0)
    )
    return (
        runs_df.join(read_stats_df, run_key, "left")
        .join(upsert_counts_df, run_key, "left")
        .fillna(0)
        .select(
            *run_key,
            F.coalesce(watermark_before, F.lit(INITIAL_WATERMARK)).alias("mark_before"),
            "rows_read",
            "keys_inserted",
            "keys_updated",
            F.coalesce(watermark_after, F.lit(INITIAL_WATERMARK)).alias("mark_after"),
        )
    )


def find_missed_by_creation_cursor(
    raw_df: DataFrame, entity: Entity, schedule: Schedule
) -> DataFrame:
    """Return rows that a watermark on ``created_at`` instead of ``ingested_at`` would skip.

    ``reason`` is ``known_key`` for an update or redelivery, and ``new_key`` for a late arrival.
    """
    key = entity.key
    typed_df = models.cast_raw(raw_df, entity).withColumn(
        "run_no", schedule.run_number()
    )
    prior_df = typed_df.filter(F.col("run_no") < len(schedule))
    later_runs = F.sequence(F.col("run_no") + 1, F.lit(len(schedule)))
    watermarks_df = (
        prior_df.groupBy("run_no")
        .agg(F.max("created_at").alias("newest"))
        .select(F.explode(later_runs).alias("run_no"), "newest")
        .groupBy("run_no")
        .agg(F.max("newest").alias("newest"))
    )
    # Safe to broadcast: there is only one watermark per run.
    joined_df = typed_df.filter("run_no > 1").join(
        F.broadcast(watermarks_df), "run_no", "left"
    )
    joined_df = joined_df.withColumn(
        "created_mark", F.coalesce("newest", F.lit(INITIAL_WATERMARK))
    )
    missed_df = joined_df.filter("created_at IS NULL OR created_at <= created_mark")

    first_seen_df = prior_df.groupBy(key).agg(F.min("run_no").alias("first_run"))
    return lookup(missed_df, first_seen_df, [key]).selectExpr(
        "run_no",
        key,
        "created_at",
        "ingested_at",
        "created_mark",
        "if(first_run < run_no, 'known_key', 'new_key') AS reason",
    )


def _union_raw_logs(raw_logs: RawLogs) -> DataFrame:
    """Union raw logs as ``entity``, the typed key as a string, ``created_at`` and audit columns."""
    return union_all(
        models.cast_raw(raw_df, entity).selectExpr(
            f"'{entity.name}' AS entity",
            f"cast({entity.key} AS string) AS key_value",
            "created_at",
            *AUDIT_COLUMNS,
        )
        for entity, raw_df in raw_logs.items()
    )
