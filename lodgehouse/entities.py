"""The marketplace's three entities: a host has many listings, and a listing has many bookings."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lodgehouse.functions.columns import (
    price_tag,
    response_rate_tag,
    rounded_product,
    underscore_name,
)

RESCUED_DATA = "_rescued_data"
AUDIT_COLUMNS = ("ingested_at", "source_file")

BOOKING_STATUSES = ("pending", "confirmed", "cancelled")

# Larger values, such as 9999 nights, are placeholders rather than real stays.
MAX_NIGHTS = 365


@dataclass(frozen=True)
class DerivedColumn:
    """A silver column computed from typed source fields."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        """Build the column expression by applying ``function`` to ``inputs``."""
        return self.function(*self.inputs)


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and processing metadata for a warehouse entity.

    Attributes:
        name: Name of the landing folder and raw table, also used in all other table names.
        fields: Source fields and their types, in source order. The first is the primary key.
        layout: Order of source fields and derived columns in typed tables.
        derived: Columns that the silver layer adds or cleans.
        tracked: Columns whose changes create a new snapshot version; empty if no history is kept.
        required: ID columns that the streaming pipeline expects to be non-null.
        promoted: Fields promoted from ``_rescued_data`` to typed columns, with their types.
    """

    name: str
    fields: Mapping[str, str]
    layout: tuple[str, ...]
    derived: Mapping[str, DerivedColumn]
    tracked: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    promoted: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.fields))

    @property
    def typed_fields(self) -> list[str]:
        """The source field names, in the column order of the typed tables."""
        return [name for name in self.layout if name in self.fields]

    @property
    def recency(self) -> list[str]:
        """The ordering columns for deduplication; the highest-sorting row per key is the latest.

        Ingestion time comes first because sources provide no modification time. Creation time
        breaks ties within a load, and the remaining columns make the result deterministic.
        """
        leading_columns = [
            "ingested_at",
            *self.fields.keys() & {"created_at"},
            "source_file",
        ]
        tiebreakers = [
            name for name in self.fields if name not in (self.key, *leading_columns)
        ]
        return [*leading_columns, *tiebreakers, *self.promoted]

    def recency_for(self, columns: Collection[str]) -> list[str]:
        """Return the prefix of ``recency`` needed to deduplicate the given silver columns.

        Rows that tie on the prefix have equal values in those columns, so any of them can be kept.
        Anything other than an exact silver column name may depend on any field, and so requires
        the full ordering.
        """
        if not set(columns) <= set(self.silver_columns):
            return self.recency
        dependencies = {"ingested_at", *columns}
        for name in self.derived.keys() & dependencies:
            dependencies.update(self.derived[name].inputs)
        last_index = max(
            index for index, name in enumerate(self.recency) if name in dependencies
        )
        return self.recency[: last_index + 1]

    @property
    def raw_schema(self) -> StructType:
        """The raw log schema: source fields as strings, then rescued data and audit columns."""
        string_fields = [
            StructField(name, StringType()) for name in (*self.fields, RESCUED_DATA)
        ]
        return (
            StructType(string_fields)
            .add("ingested_at", TimestampType())
            .add("source_file", "string")
        )

    @property
    def silver_columns(self) -> list[str]:
        """The columns of the silver table, in order."""
        return [*self.layout, *AUDIT_COLUMNS]

    def promoting(self, column_types: Mapping[str, str]) -> Entity:
        """Return a copy of this entity with additional rescued fields promoted to typed columns."""
        return replace(self, promoted={**self.promoted, **column_types})


BOOKINGS = Entity(
    name="bookings",
    fields={
        "booking_id": "string",
        "listing_id": "bigint",
        "booking_date": "date",
        "nights_booked": "int",
        "booking_amount": "double",
        "cleaning_fee": "double",
        "service_fee": "double",
        "booking_status": "string",
        "created_at": "timestamp",
    },
    layout=(
        "booking_id",
        "listing_id",
        "booking_date",
        "nights_booked",
        "booking_amount",
        "cleaning_fee",
        "service_fee",
        "total_amount",
        "booking_status",
        "created_at",
    ),
    derived={
        "total_amount": DerivedColumn(
            rounded_product, ("nights_booked", "booking_amount")
        )
    },
    required=("booking_id", "listing_id"),
)

LISTINGS = Entity(
    name="listings",
    fields={
        "listing_id": "bigint",
        "host_id": "bigint",
        "property_type": "string",
        "room_type": "string",
        "city": "string",
        "country": "string",
        "accommodates": "int",
        "bedrooms": "double",
        "bathrooms": "double",
        "price_per_night": "double",
        "created_at": "timestamp",
    },
    layout=(
        "listing_id",
        "host_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bathrooms",
        "bedrooms",
        "price_per_night",
        "price_per_night_tag",
        "created_at",
    ),
    derived={"price_per_night_tag": DerivedColumn(price_tag, ("price_per_night",))},
    tracked=(
        "room_type",
        "city",
        "country",
        "accommodates",
        "bathrooms",
        "bedrooms",
        "price_per_night",
        "price_per_night_tag",
    ),
    required=("listing_id", "host_id"),
)

HOSTS = Entity(
    name="hosts",
    fields={
        "host_id": "bigint",
        "host_name": "string",
        "host_since": "date",
        "is_superhost": "boolean",
        "response_rate": "double",
        "created_at": "timestamp",
    },
    layout=(
        "host_id",
        "host_name",
        "host_since",
        "is_superhost",
        "response_rate",
        "response_rate_tag",
        "created_at",
    ),
    derived={
        "host_name": DerivedColumn(underscore_name, ("host_name",)),
        "response_rate_tag": DerivedColumn(response_rate_tag, ("response_rate",)),
    },
    tracked=("host_name", "is_superhost", "response_rate", "response_rate_tag"),
    required=("host_id",),
)

ENTITIES = {entity.name: entity for entity in (BOOKINGS, LISTINGS, HOSTS)}
