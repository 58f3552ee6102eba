"""Alerts for large price changes between versions, such as a load with prices in cents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import LISTINGS
from lodgehouse.operators.history import with_previous
from lodgehouse.plans import models
from lodgehouse.scratch import cached
from lodgehouse.sources.tables import DELETED, CommitMetadata, Table
from lodgehouse.sources.warehouse import GOLD, SILVER, Warehouse
from lodgehouse.streaming.flows import run_flow, upsert_latest


def detect_price_jumps(versions: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return the listing versions whose price rose or fell by ``factor`` or more.

    Versions without a positive price are excluded from both sides of the comparison.
    """
    priced = versions.filter("price_per_night > 0")
    lagged = with_previous(priced, "listing_id", ["ingested_at", "price_per_night"])
    price = F.col("price_per_night")
    previous_price = F.col("previous.price_per_night")
    return lagged.filter(
        (price >= previous_price * factor) | (price <= previous_price / factor)
    ).select(
        "listing_id",
        "ingested_at",
        F.col("previous.ingested_at").alias("previous_ingested_at"),
        previous_price.alias("previous_price"),
        price,
        (price / previous_price).alias("ratio"),
    )


def price_alerts(
    warehouse: Warehouse, raw_listings: DataFrame, factor: float = 2.0
) -> Table:
    """Maintain a table of ``detect_price_jumps`` results from the raw listings stream.

    A late-arriving version can add or remove an alert anywhere in a listing's history, so each
    batch replaces all alerts for the affected listings.
    """
    version_key = ["listing_id", "ingested_at"]
    versions = warehouse.table(
        "price_alert_versions", SILVER, version_key, bucketed=True
    )
    alerts = warehouse.table("price_alerts", GOLD, ["listing_id"])

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        upsert_latest(versions, batch, LISTINGS.recency)
        if not alerts.exists():
            alerts.upsert(detect_price_jumps(versions.read(), factor), metadata)
            return
        with cached(batch.select("listing_id").distinct()) as affected_keys:
            tombstones = alerts.read(affected_keys).select(
                "listing_id", F.lit(True).alias(DELETED)
            )
            new_alerts = detect_price_jumps(versions.read(affected_keys), factor)
            alerts.upsert(
                new_alerts.unionByName(tombstones.distinct(), allowMissingColumns=True),
                metadata,
            )

    run_flow(
        models.cast_raw(raw_listings, LISTINGS).filter("listing_id IS NOT NULL"),
        alerts,
        process_batch,
    )
    return alerts
