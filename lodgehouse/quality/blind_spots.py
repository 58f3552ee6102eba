"""Reports on known limitations: skipped files, ID variants, missed versions and ordering conflicts.

Tracking files by name, matching IDs exactly, scheduled snapshots and last-write-wins deduplication
are all deliberate trade-offs. These reports measure the impact of each on a given dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.functions.money import amount_sums, booking_revenue, combine_amount_sums
from lodgehouse.operators.joins import lookup
from lodgehouse.plans.schedule import Schedule
from lodgehouse.scratch import materialize
from lodgehouse.sources.csv_files import HIDDEN_PATH


def classify_deliveries(deliveries_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Classify each delivered file by its scheduled ingestion outcome and count its ``records``.

    ``deliveries_df`` has ``file_id``, ``entity``, ``file_name``, ``delivered_at`` and ``content``.
    The ``outcome`` is ingested; overwritten, if the same name was redelivered before the next run;
    ignored, if an earlier run already processed that name; not_csv; or hidden, if the name or a
    subfolder starts with ``_`` or ``.``.
    """
    file_key = ["entity", "file_name"]
    nonblank_line_count = F.regexp_count("content", F.lit(r"[^\s﻿][^\n]*"))
    files_df = deliveries_df.select(
        "file_id",
        *file_key,
        "delivered_at",
        schedule.run_number("delivered_at").alias("run_no"),
        F.greatest(nonblank_line_count - 1, F.lit(0)).cast("bigint").alias("records"),
    )
    # The first run to discover a file name ingests the latest delivery made before that run.
    ingested_delivery = F.expr(
        "max(struct(-run_no, delivered_at, file_id, run_no)) AS read"
    )
    outcome = (
        F.when(~F.col("file_name").endswith(".csv"), "not_csv")
        .when(F.col("file_name").rlike(HIDDEN_PATH), "hidden")
        .when(F.expr("file_id = read.file_id"), "ingested")
        .when(F.expr("run_no = read.run_no"), "overwritten")
        .otherwise("ignored")
    )
    joined_df = lookup(
        files_df, files_df.groupBy(*file_key).agg(ingested_delivery), file_key, "inner"
    )
    return joined_df.withColumn("outcome", outcome).drop("read")


def find_booking_id_variants(bookings_df: DataFrame) -> DataFrame:
    """Return IDs shared by multiple current bookings after trimming and lowercasing.

    ``surplus_revenue`` is the revenue of all but the most recently ingested variant. It is
    double-counted if the variants are in fact the same booking.
    """
    normalized_id = F.lower(F.trim("booking_id")).alias("plain_id")
    normalized_df = bookings_df.filter("booking_id IS NOT NULL").select(
        normalized_id, "ingested_at", "booking_id", booking_revenue().alias("earned")
    )
    revenue_df = materialize(normalized_df, "spellings")
    variants_df = revenue_df.groupBy("plain_id").agg(
        F.expr("count(*) AS spellings"),
        F.expr("max(struct(ingested_at, booking_id)).booking_id AS latest"),
    )
    is_earlier = F.expr("booking_id != latest")
    duplicates_df = lookup(
        revenue_df, variants_df.filter("spellings > 1"), ["plain_id"], "inner"
    )
    surplus_revenue = combine_amount_sums(*amount_sums("earned")).alias(
        "surplus_revenue"
    )
    return (
        duplicates_df.filter(is_earlier)
        .groupBy("plain_id", "spellings")
        .agg(surplus_revenue)
    )


def find_missed_versions(history_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Return versions in a full history that start and end between consecutive snapshots.

    ``run_no`` is the first run after the version was superseded.
    """
    versions_df = history_df.withColumn("run_no", schedule.run_number("valid_from"))
    closed_df = versions_df.filter("valid_to IS NOT NULL")
    return closed_df.filter(F.col("run_no") == schedule.run_number("valid_to"))


def find_ordering_conflicts(changes_df: DataFrame, key: str) -> DataFrame:
    """Return keys in a CDC feed whose final state would be wrong without sequence numbers.

    ``last_seq`` is the true last change. ``arrival_seq`` is the last by arrival order, and
    ``update_time_seq`` the last when ordered by ``updated_at`` first. Ties on arrival time are
    assumed to resolve in sequence order. ``revived`` is true if arrival order would undo a delete.
    """
    latest_df = changes_df.groupBy(key).agg(
        F.expr("max(struct(change_seq, op)) AS in_sequence"),
        F.expr("max(struct(published_at, change_seq, op)) AS by_arrival"),
        F.expr("max(struct(updated_at, published_at, change_seq)) AS by_update_time"),
    )
    comparison_df = latest_df.selectExpr(
        key,
        "in_sequence.change_seq AS last_seq",
        "by_arrival.change_seq AS arrival_seq",
        "by_update_time.change_seq AS update_time_seq",
        "in_sequence.op = 'delete' AND by_arrival.op != 'delete' AS revived",
    )
    return comparison_df.filter(
        "last_seq != arrival_seq OR last_seq != update_time_seq"
    )
