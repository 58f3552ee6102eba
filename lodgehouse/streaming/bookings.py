"""Streaming flows over raw bookings: deduplication, enrichment, daily totals, early arrivals.

Each flow processes new rows incrementally and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, LISTINGS
from lodgehouse.functions.money import (
    TOTAL_COLUMNS,
    booking_totals,
    exceeds_decimal_range,
)
from lodgehouse.operators.frames import union_all
from lodgehouse.operators.incremental import get_latest_per_key, get_new_or_updated_rows
from lodgehouse.operators.joins import lookup, anti_join
from lodgehouse.plans import models
from lodgehouse.scratch import cached, materialize
from lodgehouse.sources.tables import DELETED, CommitMetadata, Table
from lodgehouse.sources.warehouse import GOLD, SILVER, Warehouse
from lodgehouse.streaming.flows import BATCH_ID, append_flow, has_applied, run_flow

# Commit metadata key for the last upstream table version that a derived table has read.
_READ_VERSION = "read_version"


def deduplicate_bookings(warehouse: Warehouse, raw_bookings: DataFrame) -> Table:
    """Append each distinct booking record once, no matter how often or how late duplicates arrive.

    Previously seen records are looked up in an index: a copy of the output, bucketed by record
    hash and updated lazily. ``dropDuplicates`` would keep similar state, but would shuffle all
    duplicates of a record to one task without partial aggregation.
    """
    fields = list(BOOKINGS.fields)
    table = warehouse.table("distinct_booking_records", SILVER)
    index = warehouse.table(
        "passed_booking_records", SILVER, ["_hash", *fields], bucketed=True
    )

    def with_hash(records: DataFrame) -> DataFrame:
        return records.withColumn("_hash", F.xxhash64(*fields))

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        if not table.exists():
            table.append(batch.distinct(), metadata)
            return
        unindexed = table.read_since(index.notes.get(_READ_VERSION))
        index.upsert(with_hash(unindexed), {_READ_VERSION: table.version})
        with cached(batch.distinct()) as records:
            existing = index.read(with_hash(records).select("_hash")).drop("_hash")
            table.append(anti_join(records, existing), metadata)

    run_flow(
        models.cast_raw(raw_bookings, BOOKINGS).select(*fields), table, process_batch
    )
    return table


def enrich_bookings(
    warehouse: Warehouse, raw_bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> Table:
    """Append each incoming booking record, joined to the given current listings and hosts."""
    table = warehouse.table("enriched_bookings", SILVER)
    bookings = models.add_derived_columns(
        models.cast_raw(raw_bookings, BOOKINGS), BOOKINGS
    )
    bookings = bookings.select(
        "booking_id", "listing_id", "ingested_at", "total_amount"
    )
    listing_dim = listings.selectExpr(
        "listing_id", "city", "property_type", "host_id AS owner"
    )
    host_dim = hosts.selectExpr("host_id AS owner", "host_id", "is_superhost")
    details = materialize(
        lookup(listing_dim, host_dim, ["owner"]).drop("owner"), "listing-details"
    )
    append_flow(bookings, table, lambda batch: lookup(batch, details, ["listing_id"]))
    return table


def daily_revenue(warehouse: Warehouse, raw_bookings: DataFrame) -> Table:
    """Incrementally update booking counts and revenue per booking date, including amendments.

    Each current booking is stored with its batch ID and the values it ``replaced``. A batch adds
    the new values to the totals and retracts the old ones, which avoids a full recomputation.
    Read the table through ``money.with_combined_revenue``.
    """
    key = [BOOKINGS.key]
    value_columns = ["booking_date", "booking_status", "total_amount"]
    state = warehouse.table("daily_revenue_bookings", SILVER, key, bucketed=True)
    totals = warehouse.table("daily_revenue", GOLD)

    def update_state(batch: DataFrame, metadata: CommitMetadata) -> None:
        latest = get_latest_per_key(batch, key, BOOKINGS.recency)
        latest = models.add_derived_columns(latest, BOOKINGS).withColumn(
            BATCH_ID, _batch_id(metadata)
        )
        if not state.exists():
            null_struct = F.when(F.lit(False), F.struct(*value_columns))
            state.upsert(latest.withColumn("replaced", null_struct), metadata)
            return
        with cached(latest):
            stored = state.read(latest.select(*key))
            state.upsert(
                get_new_or_updated_rows(
                    latest, stored, key, BOOKINGS.recency, value_columns
                ),
                metadata,
            )

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        if not has_applied(state, metadata):
            update_state(batch, metadata)
        recent = state.read_since(totals.notes.get(_READ_VERSION))
        upserted = recent.filter(F.col(BATCH_ID) == _batch_id(metadata))
        retracted = upserted.filter("replaced IS NOT NULL").select("replaced.*")
        subtotals = [_daily_totals(upserted, sign=1)]
        if totals.exists():
            subtotals += [_daily_totals(retracted, sign=-1), totals.read()]
            if not retracted.filter(exceeds_decimal_range("total_amount")).isEmpty():
                # Amounts beyond the decimal range cannot be subtracted exactly; recompute their sum.
                recomputed = _daily_totals(
                    state.read().filter(exceeds_decimal_range("total_amount")), sign=1
                )
                subtotals = [
                    df.withColumn("outsized_revenue", F.lit(0.0)) for df in subtotals
                ]
                subtotals.append(
                    recomputed.withColumns(dict.fromkeys(TOTAL_COLUMNS[:-1], F.lit(0)))
                )
        sums = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        updated = union_all(subtotals).groupBy("booking_date").agg(*sums)
        totals.replace(
            updated.filter("bookings > 0"), {**metadata, _READ_VERSION: state.version}
        )

    run_flow(models.cast_raw(raw_bookings, BOOKINGS), totals, process_batch)
    return totals


def buffer_early_bookings(
    warehouse: Warehouse, raw_bookings: DataFrame, raw_listings: DataFrame
) -> Table:
    """Buffer bookings ingested before their listing, and release them when the listing arrives.

    The table has one row per early (booking ID, listing ID) pair, with a ``state`` of waiting or
    released. Other pairs need not be stored: a listing's arrival time can only move earlier, so
    only an even earlier booking row could make them early, and that row is enough to detect it.
    """
    key = ["booking_id", "listing_id"]
    arrivals = warehouse.table(
        "listing_arrivals", SILVER, ["listing_id"], bucketed=True
    )
    buffer = warehouse.table("early_bookings", SILVER, key)

    def record_arrivals(listings: DataFrame) -> None:
        seen = listings.select(
            "listing_id", F.col("arrived_at").alias("listing_arrived_at")
        )
        if arrivals.exists():
            seen = seen.unionByName(arrivals.read(listings.select("listing_id")))
        earliest = F.min("listing_arrived_at").alias("listing_arrived_at")
        arrivals.upsert(seen.groupBy("listing_id").agg(earliest))

    def get_buffer_updates(bookings: DataFrame, listings: DataFrame) -> DataFrame:
        candidates = bookings.selectExpr(
            *key, "arrived_at AS booking_arrived_at", "false AS was_held"
        )
        if buffer.exists():
            redelivered = buffer.read(bookings.select(*key))
            buffered = redelivered.union(buffer.read(listings.select("listing_id")))
            candidates = candidates.unionByName(
                buffered.selectExpr(*key, "booking_arrived_at", "true AS was_held")
            )
            candidates = candidates.groupBy(*key).agg(
                F.min("booking_arrived_at").alias("booking_arrived_at"),
                F.bool_or("was_held").alias("was_held"),
            )
        arrival_times = arrivals.read(
            bookings.select("listing_id").union(listings.select("listing_id"))
        )
        updates = lookup(candidates, arrival_times, ["listing_id"]).selectExpr(
            "*",
            "if(listing_arrived_at IS NULL, 'waiting', 'released') AS state",
            f"(listing_arrived_at <= booking_arrived_at) IS TRUE AS {DELETED}",
        )
        return updates.filter(f"was_held OR NOT {DELETED}").drop("was_held")

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        with cached(
            batch.groupBy(*key).agg(F.min("ingested_at").alias("arrived_at"))
        ) as first_arrivals:
            listings = first_arrivals.filter("booking_id IS NULL")
            record_arrivals(listings)
            buffer.upsert(
                get_buffer_updates(
                    first_arrivals.filter("booking_id IS NOT NULL"), listings
                ),
                metadata,
            )

    # Union both streams into one query so they share a checkpoint. Listing rows have a null
    # booking ID.
    booking_stream = models.cast_raw(raw_bookings, BOOKINGS).filter(
        "booking_id IS NOT NULL"
    )
    listing_stream = models.cast_raw(raw_listings, LISTINGS).select(
        "listing_id", "ingested_at"
    )
    combined = booking_stream.select(*key, "ingested_at").unionByName(
        listing_stream, allowMissingColumns=True
    )
    run_flow(combined.filter("listing_id IS NOT NULL"), buffer, process_batch)
    return buffer


def _batch_id(metadata: CommitMetadata) -> Column:
    return F.lit(metadata[BATCH_ID]).cast("bigint")


def _daily_totals(bookings: DataFrame, sign: int) -> DataFrame:
    """Aggregate silver bookings by date, with ``sign`` 1 for additions or -1 for retractions."""
    per_date = bookings.groupBy("booking_date").agg(*booking_totals())
    return per_date.withColumns({name: F.col(name) * sign for name in TOTAL_COLUMNS})
