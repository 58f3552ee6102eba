"""The streaming pipeline: raw logs to typed streams, current state, SCD2 dimensions and marts.

It produces the same current state as the batch pipeline, but tolerates out-of-order loads.
Use a separate warehouse, as both pipelines use the same table names.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, ENTITIES, Entity
from lodgehouse.plans import models
from lodgehouse.plans.marts import MARTS, Mart, MartTables
from lodgehouse.quality.expectations import (
    Rules,
    MonitoredTable,
    get_expectation_totals,
    not_null_rules,
    record_update,
)
from lodgehouse.quality.statistics import compute_table_statistics
from lodgehouse.session import map_concurrently, run_concurrently
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from lodgehouse.streaming.flows import append_flow, scd2_flow, scd1_flow


class StreamPipeline:
    """The streaming pipeline's tables in one warehouse, and the flows that maintain them.

    ``expectations`` maps bronze table or mart names to custom row-level rules, which extend the
    built-in not-null checks on IDs. Failing rows are counted but not dropped.
    """

    def __init__(
        self, warehouse: Warehouse, expectations: Mapping[str, Rules] | None = None
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        id_columns = {
            self.bronze(entity).name: entity.required for entity in ENTITIES.values()
        }
        id_columns |= {mart.name: [BOOKINGS.key] for mart in MARTS}
        custom_rules = expectations or {}
        if unknown_tables := custom_rules.keys() - id_columns.keys():
            raise ValueError(
                f"{min(unknown_tables)} takes no expectations; choose from {', '.join(id_columns)}"
            )
        self.rules = {
            name: {**not_null_rules(id_columns[name]), **custom_rules.get(name, {})}
            for name in id_columns
        }
        self.marts = MartTables(warehouse, self.silver, streamed=True, rules=self.rules)
        self.expectation_counts = warehouse.table(
            "expectation_counts", key=["update_no"]
        )

    def bronze(self, entity: Entity) -> Table:
        """Return the bronze table, which holds every raw row cast to the entity's types."""
        return self.warehouse.table(f"bronze_{entity.name}", BRONZE)

    def silver(self, entity: Entity) -> Table:
        """Return the silver table, with the latest row per key. Null counts as a single key."""
        return self.warehouse.table(
            f"silver_{entity.name}", SILVER, [entity.key], bucketed=True
        )

    def dimension(self, entity: Entity) -> Table:
        """Return the SCD Type 2 dimension, with one version per non-null key and load."""
        version_key = [entity.key, "ingested_at"]
        return self.warehouse.table(
            f"dim_{entity.name}", GOLD, version_key, bucketed=True
        )

    def mart(self, mart: Mart) -> Table:
        """Return the mart's gold table, which is rebuilt from the current state."""
        return self.marts.table(mart)

    def tables(self) -> list[Table]:
        """Return all bronze, silver, dimension and mart tables."""
        entities = ENTITIES.values()
        return [
            *map(self.bronze, entities),
            *map(self.silver, entities),
            *(self.dimension(entity) for entity in entities if entity.tracked),
            *map(self.mart, MARTS),
        ]

    def current(self, entity: Entity) -> DataFrame:
        """Return the silver rows without the internal tie-breaker columns."""
        return self.silver(entity).read().selectExpr(*entity.silver_columns)

    def history(self, entity: Entity) -> DataFrame:
        """Return the dimension's versions without the internal tie-breaker columns."""
        columns = [*entity.silver_columns, "valid_from", "valid_to"]
        return self.dimension(entity).read().selectExpr(*columns)

    def expectations(self) -> DataFrame:
        """Return pass and fail counts per expectation for the stored bronze and mart rows."""
        return get_expectation_totals(self.spark, self._watched())

    def sizes(self) -> DataFrame:
        """Return each table's row, distinct key and null key counts, and latest ingestion time."""
        return compute_table_statistics(
            {table.name: table.read() for table in self.tables()}
        ).select(
            "table_name",
            "total_rows",
            "distinct_keys",
            "null_key_rows",
            "last_ingested_at",
        )

    def run(
        self,
        raw_streams: Mapping[Entity, DataFrame],
        marts: Collection[Mart] = MARTS,
        dimensions: bool = True,
        update_no: int | None = None,
    ) -> None:
        """Process rows added to the raw streams since the last run, then refresh the marts.

        The update's metrics are written to the ``expectation_counts`` table; see ``record_update``.
        """

        def update_entity(entity: Entity) -> None:
            self.update_bronze(entity, raw_streams[entity])
            flows = [partial(self.update_silver, entity)]
            if dimensions and entity.tracked:
                flows.append(partial(self.update_dimension, entity))
            run_concurrently(self.spark, *flows)

        map_concurrently(self.spark, update_entity, raw_streams)
        self.marts.rebuild(marts)
        record_update(self.expectation_counts, self._watched(), update_no)

    def update_bronze(self, entity: Entity, raw_df: DataFrame) -> None:
        """Cast and append new raw rows. Rows failing an expectation are counted but not dropped."""
        bronze = self.bronze(entity)
        append_flow(
            models.cast_raw(raw_df, entity),
            bronze,
            expectations=self.rules[bronze.name],
        )

    def update_silver(self, entity: Entity) -> None:
        """Upsert new bronze rows into the silver table (SCD Type 1)."""
        changes_df, order_columns = self._changes(entity)
        scd1_flow(changes_df, self.silver(entity), order_columns)

    def update_dimension(self, entity: Entity) -> None:
        """Update the SCD Type 2 dimension from bronze, since silver does not retain history."""
        changes_df, order_columns = self._changes(entity)
        versions_df = changes_df.filter(F.col(entity.key).isNotNull())
        versions_df = versions_df.withColumn("valid_from", F.col("ingested_at"))
        scd2_flow(
            versions_df,
            self.dimension(entity),
            {"valid_to": "ingested_at"},
            order_columns,
        )

    def _watched(self) -> list[MonitoredTable]:
        bronze_tables = [(self.bronze(entity), False) for entity in ENTITIES.values()]
        tables = [*bronze_tables, *((self.mart(mart), True) for mart in MARTS)]
        return [
            MonitoredTable(t, self.rules[t.name], rebuilt)
            for t, rebuilt in tables
            if t.exists()
        ]

    def _changes(self, entity: Entity) -> tuple[DataFrame, list[str]]:
        """Return the bronze stream with silver columns added, and its ordering columns."""
        # Ties are broken on the original values. Fields that silver cleans are therefore stored
        # twice, in case a conflicting row arrives in a later batch.
        original_columns = {
            name: f"_delivered_{name}"
            for name in entity.derived
            if name in entity.fields
        }
        copy_exprs = [f"{name} AS {alias}" for name, alias in original_columns.items()]
        changes_df = models.add_derived_columns(
            self.bronze(entity).read_stream().selectExpr("*", *copy_exprs), entity
        )
        return changes_df, [original_columns.get(name, name) for name in entity.recency]
