"""Gold marts with one row per booking, rebuilt from silver by the batch and streaming pipelines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import AUDIT_COLUMNS, BOOKINGS, HOSTS, LISTINGS, Entity
from lodgehouse.operators.joins import (
    fits_broadcast,
    lookup,
    packed_lookup,
    salted_lookup,
    sift,
)
from lodgehouse.quality.expectations import Rules, build_expectation_metrics
from lodgehouse.session import map_concurrently
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import GOLD, Warehouse

log = logging.getLogger(__name__)

BUILT_FROM = "built_from"

# If more than this fraction of listings has changed, a full rebuild is cheaper than mart reuse.
MAX_CHANGED_FRACTION = 0.5

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def fact_bookings(
    bookings: DataFrame, listings: DataFrame, join: Join = salted_lookup
) -> DataFrame:
    """Enrich each silver booking with its listing's city and property type, where available."""
    lookup_df = listings.select("listing_id", "city", "property_type")
    return select_fact_columns(
        join(_prefix_common_columns(bookings, BOOKINGS), lookup_df, ["listing_id"])
    )


def select_fact_columns(wide_df: DataFrame) -> DataFrame:
    """Select the fact table's columns, which are a projection of ``one_big_table``."""
    return wide_df.selectExpr(
        "booking_id",
        "listing_id",
        "city",
        "property_type",
        "booking_date",
        "total_amount",
        "booking_status",
        "booking_created_at",
        "booking_ingested_at AS last_sync_time",
    )


def one_big_table(
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    join: Join = salted_lookup,
) -> DataFrame:
    """Denormalize silver bookings with all columns of their listings and hosts.

    ``created_at`` and the audit columns are prefixed with their entity's name.
    """
    return with_listing_and_host(
        _prefix_common_columns(bookings, BOOKINGS),
        _prefix_common_columns(listings, LISTINGS),
        _prefix_common_columns(hosts, HOSTS),
        join=join,
    )


def with_listing_and_host(
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    join: Join = lookup,
) -> DataFrame:
    """Left join each booking to its listing and to that listing's host.

    ``host_id`` comes from the matched host, so it is null if a listing references a missing host.
    Listings that are too large to broadcast are joined to hosts first, so bookings, by far the
    largest input, are shuffled at most once.
    """
    listings_df = listings.withColumnRenamed("host_id", "_owner")
    hosts_df = hosts.withColumn("_owner", F.col("host_id"))
    if fits_broadcast(listings_df):
        joined_df = join(
            join(bookings, listings_df, ["listing_id"]), hosts_df, ["_owner"]
        )
    else:
        # A sort-merge join clusters bookings by listing, so Parquet compresses the repeated values.
        joined_df = join(
            bookings,
            join(listings_df, hosts_df, ["_owner"]).hint("merge"),
            ["listing_id"],
        )
    return joined_df.drop("_owner")


@dataclass(frozen=True)
class Mart:
    """A gold table with one row per silver booking.

    Attributes:
        build: Takes the silver DataFrames for ``inputs``, in order, and the ``join`` to use.
        batch_only: Columns omitted from the streaming pipeline's table.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    batch_only: tuple[str, ...]


FACT_BOOKINGS = Mart(
    name="fact_bookings",
    build=fact_bookings,
    inputs=(BOOKINGS, LISTINGS),
    batch_only=("booking_created_at",),
)
ONE_BIG_TABLE = Mart(
    name="obt",
    build=one_big_table,
    inputs=(BOOKINGS, LISTINGS, HOSTS),
    batch_only=("listing_source_file", "host_ingested_at", "host_source_file"),
)
MARTS = (FACT_BOOKINGS, ONE_BIG_TABLE)


@dataclass(frozen=True)
class MartTables:
    """A pipeline's mart tables and the silver tables they are built from.

    If ``streamed`` is set, the marts omit their ``batch_only`` columns. ``rules`` maps table names
    to the expectations to evaluate.
    """

    warehouse: Warehouse
    silver: Callable[[Entity], Table]
    streamed: bool = False
    rules: Mapping[str, Rules] = field(default_factory=dict)

    def table(self, mart: Mart) -> Table:
        """Return the mart's gold table."""
        return self.warehouse.table(mart.name, GOLD)

    def rebuild(self, marts: Collection[Mart] = MARTS, always: bool = False) -> None:
        """Rebuild each mart whose silver tables or rules changed. ``always`` forces a full rebuild.

        If the join requires shuffling bookings, both marts share one shuffle. If only listings have
        changed, bookings of unchanged listings are not shuffled unless ``always`` is set.
        """
        refresh = partial(self._replace_if_stale, always=always)
        build_mart = self._joined if always else self._rejoined
        if set(marts) == set(MARTS) and not fits_broadcast(
            self.silver(LISTINGS).read()
        ):
            refresh(ONE_BIG_TABLE, build_mart)
            refresh(FACT_BOOKINGS, self._cut_from_wide)
        else:
            map_concurrently(
                self.warehouse.spark, partial(refresh, build=build_mart), marts
            )

    def _joined(self, mart: Mart) -> DataFrame:
        inputs = (self.silver(entity).read() for entity in mart.inputs)
        return mart.build(*inputs, join=packed_lookup)

    def _rejoined(self, mart: Mart) -> DataFrame:
        """Return the same rows as ``_joined``, reusing stored rows whose inputs are unchanged."""
        changed_keys_df = self._changed_listings(mart)
        if changed_keys_df is None:
            return self._joined(mart)
        # Split all three tables with the same filter so false positives are consistent across them.
        split = partial(sift, key=[F.col(LISTINGS.key)], wanted=changed_keys_df)
        inputs = {entity: self.silver(entity).read() for entity in mart.inputs}
        inputs |= {entity: split(inputs[entity])[0] for entity in (BOOKINGS, LISTINGS)}
        rebuilt_df = self._as_stored(
            mart, mart.build(*inputs.values(), join=packed_lookup)
        )
        _, unchanged_df = split(self.table(mart).read())
        return (
            unchanged_df.union(rebuilt_df)
            if unchanged_df.dtypes == rebuilt_df.dtypes
            else self._joined(mart)
        )

    def _changed_listings(self, mart: Mart) -> DataFrame | None:
        """Return changed listing IDs if only listings changed and an incremental build pays off."""
        listings = self.silver(LISTINGS)
        built_versions = dict(
            zip(mart.inputs, self.table(mart).notes.get(BUILT_FROM, []), strict=False)
        )
        changed_inputs = [
            entity
            for entity in built_versions
            if built_versions[entity] != self.silver(entity).version
        ]
        if changed_inputs != [LISTINGS] or fits_broadcast(listings.read()):
            return None
        changed_keys_df = listings.keys_since(built_versions[LISTINGS])
        max_changed = MAX_CHANGED_FRACTION * listings.commits()[0].rows
        return (
            changed_keys_df
            if changed_keys_df is not None and changed_keys_df.count() <= max_changed
            else None
        )

    def _as_stored(self, mart: Mart, df: DataFrame) -> DataFrame:
        return df.drop(*mart.batch_only) if self.streamed else df

    def _cut_from_wide(self, _mart: Mart) -> DataFrame:
        return select_fact_columns(self.table(ONE_BIG_TABLE).read())

    def _replace_if_stale(
        self, mart: Mart, build: Callable[[Mart], DataFrame], always: bool
    ) -> None:
        table = self.table(mart)
        rules = self.rules.get(mart.name, {})
        fingerprint = [self.silver(entity).version for entity in mart.inputs]
        fingerprint += [f"{name}: {condition}" for name, condition in rules.items()]
        if not always and table.notes.get(BUILT_FROM) == fingerprint:
            return
        mart_df = self._as_stored(mart, build(mart))
        rows_written = table.replace(
            mart_df, {BUILT_FROM: fingerprint, **build_expectation_metrics(rules)}
        )
        log.info("%s: wrote %d rows", table.name, rows_written)


def _prefix_common_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Select the silver columns, adding the entity's prefix to those shared by all entities."""
    prefix = entity.key.removesuffix("_id")
    renames = {name: f"{prefix}_{name}" for name in ("created_at", *AUDIT_COLUMNS)}
    return df.selectExpr(*entity.silver_columns).withColumnsRenamed(renames)
