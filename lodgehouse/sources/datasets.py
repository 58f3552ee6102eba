"""Read input tables stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgehouse.entities import ENTITIES, Entity
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.session import configure
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.streams import file_stream
from lodgehouse.sources.warehouse import SOURCE, Warehouse


class Dataset:
    """A directory of input tables, each a Parquet file or a directory of Parquet files.

    If the directory is a warehouse root, raw logs are read from the tables written by its loaders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._storage = Storage(spark, self.folder)
        is_warehouse = self._storage.exists(f"{self.folder}/{SOURCE}")
        self._warehouse = Warehouse(spark, self.folder) if is_warehouse else None

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as a file stream, using its current schema by default."""
        path = self._path(name)
        if self._storage.is_file(path):
            # File streams require a directory or a glob, so use a glob that matches only this file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            file_stream(self.spark)
            .schema(schema or self.table(name).schema)
            .parquet(path)
        )

    def raw(self, entity: Entity, as_found: bool = False) -> DataFrame:
        """Read an entity's raw log with all expected columns, or as stored if ``as_found`` is set."""
        if self._warehouse:
            df = self._warehouse.raw(entity).read()
            return df if as_found else with_missing_columns(df, entity.raw_schema)
        reader = (
            self.spark.read if as_found else self.spark.read.schema(entity.raw_schema)
        )
        return reader.parquet(self._path(f"raw_{entity.name}"))

    def raw_stream(self, entity: Entity) -> DataFrame:
        """Read an entity's raw log as a stream."""
        if self._warehouse:
            return self._warehouse.raw(entity).read_stream()
        return self.stream(f"raw_{entity.name}", entity.raw_schema)

    def raw_logs(self, *entities: Entity) -> dict[Entity, DataFrame]:
        """Read the raw logs of the given entities (all by default)."""
        return {entity: self.raw(entity) for entity in entities or ENTITIES.values()}

    def raw_streams(self, *entities: Entity) -> dict[Entity, DataFrame]:
        """Read the raw logs of the given entities (all by default) as streams."""
        return {
            entity: self.raw_stream(entity) for entity in entities or ENTITIES.values()
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
