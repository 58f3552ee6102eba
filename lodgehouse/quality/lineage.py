"""File-level lineage: trace warehouse rows back to their source files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS, Entity
from lodgehouse.operators.frames import union_with_labels
from lodgehouse.plans import models
from lodgehouse.scratch import materialize


def build_file_lineage(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return ingested and downstream row counts per ``entity`` and ``source_file``.

    ``raw_rows`` and ``last_ingested_at`` describe the file's loads. ``current_rows`` counts its
    rows that are the current record for their key, and ``wide_rows`` counts the wide table rows
    those records feed. The wide table is not built: booking counts are rolled up to listings, and
    then to hosts.
    """

    def get_current_records(entity: Entity, *foreign_keys: str) -> DataFrame:
        return models.current(
            raw_dfs[entity], entity, [entity.key, *foreign_keys, "source_file"]
        )

    def roll_up_counts(
        parent_df: DataFrame, child_df: DataFrame, join_key: str
    ) -> DataFrame:
        counts_df = child_df.groupBy(join_key).agg(
            F.sum("wide_rows").alias("wide_rows")
        )
        return parent_df.join(counts_df, join_key, "left").withColumn(
            "current_rows", F.lit(1)
        )

    booking_counts_df = (
        get_current_records(BOOKINGS, "listing_id")
        .groupBy("listing_id", "source_file")
        .count()
    )
    bookings_df = materialize(booking_counts_df, "booking-origins").selectExpr(
        "*", "count AS current_rows", "count AS wide_rows"
    )
    listings_df = roll_up_counts(
        get_current_records(LISTINGS, "host_id"), bookings_df, "listing_id"
    )
    listings_df = materialize(listings_df, "listing-origins")
    hosts_df = roll_up_counts(get_current_records(HOSTS), listings_df, "host_id")

    def build_lineage_rows(entity: Entity, current_df: DataFrame) -> DataFrame:
        ingested_df = raw_dfs[entity].selectExpr(
            "source_file", "1 AS raw_rows", "ingested_at"
        )
        counts_df = current_df.select("source_file", "current_rows", "wide_rows")
        return ingested_df.unionByName(counts_df, allowMissingColumns=True)

    current_dfs = {BOOKINGS: bookings_df, LISTINGS: listings_df, HOSTS: hosts_df}
    lineage_df = union_with_labels(
        {e.name: build_lineage_rows(e, df) for e, df in current_dfs.items()}, "entity"
    )
    return lineage_df.groupBy("entity", "source_file").agg(
        F.expr("sum(raw_rows) AS raw_rows"),
        F.expr("max(ingested_at) AS last_ingested_at"),
        F.expr("coalesce(sum(current_rows), 0) AS current_rows"),
        F.expr("coalesce(sum(wide_rows), 0) AS wide_rows"),
    )
