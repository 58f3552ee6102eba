"""Incremental refresh of the booking fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, LISTINGS
from lodgehouse.operators.joins import lookup
from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.plans.marts import fact_bookings
from lodgehouse.sources.tables import CommitMetadata, Table
from lodgehouse.sources.warehouse import GOLD


def compute_fact_changes(
    facts: DataFrame, new_facts: DataFrame, new_listings: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``facts``, with ``action`` set to inserted or updated.

    ``new_facts`` holds the fact rows for newly loaded bookings. Other bookings are updated only if
    their listing appears in ``new_listings`` with a different city or property type.
    """
    existing_keys = facts.select("booking_id", F.lit("updated").alias("action"))
    booking_upserts = new_facts.join(existing_keys, "booking_id", "left").fillna(
        {"action": "inserted"}
    )

    listing_attrs = F.struct("city", "property_type")
    listing_updates = new_listings.select("listing_id", listing_attrs.alias("place"))
    affected_facts = lookup(facts, listing_updates, ["listing_id"], "inner").filter(
        listing_attrs != F.col("place")
    )
    affected_facts = affected_facts.join(
        new_facts.select("booking_id"), "booking_id", "anti"
    ).withColumns(
        {
            "city": F.col("place.city"),
            "property_type": F.col("place.property_type"),
            "action": F.lit("updated"),
        }
    )
    return booking_upserts.unionByName(affected_facts.drop("place"))


class IncrementalFacts:
    """A fact table of bookings with a non-null ID, refreshed incrementally from silver.

    Only new loads are picked up. Call ``rebuild`` after withdrawing a load or merging a correction.
    """

    def __init__(self, pipeline: BatchPipeline):
        warehouse = pipeline.warehouse
        key = [BOOKINGS.key]
        self.table = warehouse.table(
            "fact_bookings_incremental", GOLD, key, bucketed=True
        )
        self._last_changes = warehouse.table("fact_bookings_changes", GOLD)
        self._bookings = pipeline.silver(BOOKINGS)
        self._listings = pipeline.silver(LISTINGS)

    def rebuild(self) -> None:
        """Rebuild the table from all silver rows."""
        watermarks = self._silver_marks()
        self.table.replace(self._facts_of(self._bookings.read()), watermarks)

    def refresh(self) -> DataFrame:
        """Upsert and return the changes since the last refresh or rebuild."""
        watermarks = self._silver_marks()
        new_facts = self._facts_of(self._new_rows(self._bookings))
        pending_changes = compute_fact_changes(
            self.table.read(), new_facts, self._new_rows(self._listings)
        )
        self._last_changes.replace(pending_changes)
        changes = self._last_changes.read()
        self.table.upsert(changes.drop("action"), watermarks)
        return changes

    def _facts_of(self, bookings: DataFrame) -> DataFrame:
        return fact_bookings(
            bookings.filter("booking_id IS NOT NULL"), self._listings.read()
        )

    def _new_rows(self, silver: Table) -> DataFrame:
        watermark = self.table.notes.get(silver.name)
        return silver.read_after(
            datetime.fromisoformat(watermark) if watermark else None
        )

    def _silver_marks(self) -> CommitMetadata:
        watermarks = {
            table.name: table.high_water_mark
            for table in (self._bookings, self._listings)
        }
        return {
            name: watermark.isoformat() if watermark else None
            for name, watermark in watermarks.items()
        }
