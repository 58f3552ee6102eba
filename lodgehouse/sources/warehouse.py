"""Warehouse directory layout: tables are stored at ``<root>/<layer>/<name>``."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import ENTITIES, Entity
from lodgehouse.scratch import scratch_path
from lodgehouse.session import configure, shuffle_partitions
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.tables import Table

SOURCE = "source"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
SNAPSHOTS = "snapshots"

# Spark's defaults for the number of shuffle partitions and the maximum number of buckets.
_DEFAULT_PARTITIONS = 200
_MAX_BUCKETS = 100_000


class Warehouse:
    """A root directory of tables organized by layer. Each layer is created with its first table.

    Large keyed tables are written in ``buckets`` buckets. The default is one bucket per shuffle
    partition if the session has more than Spark's default of 200. Otherwise bucketing is disabled,
    since tables that fit in 200 partitions are cheap to shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        default_layer: str = "default",
        buckets: int | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.default_layer = default_layer
        if buckets is None:
            num_partitions = shuffle_partitions(spark)
            buckets = (
                min(num_partitions, _MAX_BUCKETS)
                if num_partitions > _DEFAULT_PARTITIONS
                else 0
            )
        self.buckets = buckets
        self._open_table = cache(partial(Table, self.spark))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(
        self,
        name: str,
        layer: str | None = None,
        key: Sequence[str] = (),
        bucketed: bool = False,
    ) -> Table:
        """Return the table ``name`` in ``layer`` or the default layer. It need not exist yet."""
        path = f"{self.root}/{layer or self.default_layer}/{name}"
        return self._open_table(path, tuple(key), self.buckets if bucketed else 0)

    def raw(self, entity: Entity) -> Table:
        """Return an entity's raw log table, which the loaders write to."""
        return self.table(entity.name, SOURCE)

    def raw_logs(self) -> dict[Entity, Table]:
        """Return the raw log table for each entity."""
        return {entity: self.raw(entity) for entity in ENTITIES.values()}

    def tables(self) -> list[Table]:
        """List all existing tables, sorted by layer and name."""
        storage = Storage(self.spark, self.root)
        candidates = (
            self.table(name, layer)
            for layer in sorted(storage.names(self.root))
            for name in sorted(storage.names(f"{self.root}/{layer}"))
        )
        return list(filter(Table.exists, candidates))

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a Spark SQL statement that references tables by name and parameters as ``:name``.

        Only tables named in the statement are read and registered as temporary views.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        for table in self.tables():
            if table.name.lower() in tokens:
                table.read().createOrReplaceTempView(table.name)
        return self.spark.sql(statement, dict(parameters or {}))
