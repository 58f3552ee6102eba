"""Warehouse tables stored as plain Parquet directories, with one partition per commit.

Spark can neither merge into Parquet nor overwrite a directory that it is reading. Each write
therefore goes to a hidden directory and is committed by a single rename to the partition
``table_commit=<n>``. An interrupted write leaves the table unchanged, and readers see a consistent
snapshot. A table supports one writer at a time, and its files are never deleted.

Upserts are merge-on-read: only the incoming rows are written, and reads drop superseded rows with
an anti join. The table is compacted only after enough changes accumulate, so the cost of a run
scales with its batch size. Bucketed tables need no shuffle for that join or for key lookups.
For unbucketed tables, large change sets are first reduced to the keys that replace existing rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgehouse.operators.incremental import (
    CURSOR_COLUMN,
    filter_ingested_after,
    find_outdated_keys,
    drop_outdated_rows,
    drop_superseded_rows,
)
from lodgehouse.operators.joins import semi_join
from lodgehouse.operators.repeats import should_split_duplicates
from lodgehouse.sources.buckets import should_bucket, read_bucketed, write_bucketed
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.streams import file_stream

COMMIT = "table_commit"
DELETED = "_deleted"

# Compact after this many upserts, or when their row count exceeds this multiple of the base's.
MAX_UNFOLDED_COMMITS = 32
MAX_UNCOMPACTED_RATIO = 2

# Snappy, Spark's default, cannot compress the random IDs that make up most of a booking table.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

CommitMetadata = Mapping[str, Any]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Commit:
    """Metadata stored with the data files of one write. The defaults describe an unwritten table.

    Attributes:
        number: Sequential commit number, starting at 1.
        version: Unique commit ID. Unlike the number, it is not reused if the table is recreated.
        base: Number of the latest full-table write. Earlier commits are no longer read.
        rows: Number of rows written by this commit.
        buckets: Number of buckets written, or 0 if unbucketed.
        mark_micros: Maximum ``ingested_at`` written since ``base`` in epoch microseconds, if any.
        key: Upsert key used to match existing rows; empty for append-only tables.
        schema: Table schema in Spark's JSON format.
        notes: Custom metadata committed atomically with the rows, such as a streaming batch ID.
    """

    number: int = 0
    version: str | None = None
    base: int = 0
    rows: int = 0
    buckets: int = 0
    mark_micros: int | None = None
    key: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def mark(self) -> datetime | None:
        """The high-water mark, ``mark_micros``, as a UTC datetime."""
        if self.mark_micros is None:
            return None
        return _EPOCH + timedelta(microseconds=self.mark_micros)


class Table:
    """A table that supports overwrites, appends or, given a ``key``, upserts.

    ``key`` is a column name followed by any further names or SQL expressions, matched null-safely.
    It is stored with the table, so only the first write needs it. With ``buckets``, large
    full-table writes are bucketed by the first key column, which must not be heavily skewed.

    Every write accepts ``notes``, commit metadata that persists until a later write changes it.
    Each entry is a JSON value or an aggregate ``Column`` computed over the rows during the write.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = (), buckets: int = 0
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self._key = list(key)
        self._buckets = buckets
        self._storage = Storage(spark, self.path)
        self._commits: dict[int, Commit] = {}
        self._standing: dict[tuple, DataFrame] = {}

    @property
    def version(self) -> str | None:
        """The unique ID of the latest commit, or None if the table has never been written."""
        return self._head().version

    @property
    def high_water_mark(self) -> datetime | None:
        """The maximum ``ingested_at`` written to the table, read from metadata without a scan."""
        return self._head().mark

    @property
    def key(self) -> list[str]:
        """The key that upserts match on."""
        return self._key or self._head().key

    @property
    def notes(self) -> CommitMetadata:
        """The custom metadata as of the latest commit."""
        return self._head().notes

    @property
    def schema(self) -> StructType:
        """The stored schema."""
        return StructType.fromJson(self._written_head().schema)

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._head().number > 0

    def commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        head = self._written_head()
        return [self._commit(number) for number in range(head.base, head.number + 1)]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows matching ``keys_df``.

        ``keys_df`` may hold a subset of the key columns. Later writes do not affect the result.
        """
        head = self._written_head()
        return self._read_commits(self._commit(head.base), head, keys_df)

    def read_after(self, mark: datetime | None) -> DataFrame:
        """Read rows ingested strictly after ``mark``. Older commits are pruned before file listing."""
        if mark is None:
            return self.read()
        new_df = self._read_unseen(
            lambda commit: commit.mark is None or commit.mark <= mark
        )
        return filter_ingested_after(new_df, mark)

    def read_since(self, version: str | None) -> DataFrame:
        """Read rows written since ``version``, or all rows if the table has since been rewritten."""
        return self._read_unseen(lambda commit: commit.version == version)

    def keys_since(self, version: str | None) -> DataFrame | None:
        """Return the first key column of the rows upserted or deleted since ``version``.

        Returns None if ``version`` is not an earlier version or the table has since been rewritten.
        """
        commits = self.commits()
        prior_versions = [commit.version for commit in commits[:-1]]
        if version not in prior_versions:
            return None
        folders = [
            self._folder(commit.number)
            for commit in commits[prior_versions.index(version) + 1 :]
        ]
        return self.spark.read.schema(self.schema).parquet(*folders).select(self.key[0])

    def read_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the existing and future rows of an append-only table."""
        if self.key:
            raise ValueError(
                f"{self.name} is updated in place; stream the table that feeds it"
            )
        reader = file_stream(self.spark, batch_bytes).schema(
            self.schema.add(COMMIT, "integer")
        )
        return (
            reader.parquet(self.path)
            .filter(f"{COMMIT} >= {self._head().base}")
            .drop(COMMIT)
        )

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> int:
        """Overwrite the table's data and schema with ``rows`` and return the row count."""
        return self._publish(rows, notes or {}, whole=True)

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        merge_schema: bool = False,
    ) -> int:
        """Append ``rows``, creating the table if needed, and return the number of rows written.

        With ``merge_schema``, columns missing from either side are filled with nulls.
        """
        if self.key:
            raise ValueError(f"{self.name} has a key; upsert into it")
        return self._publish(
            rows, notes or {}, whole=not self.exists(), merge_schema=merge_schema
        )

    def upsert(self, rows: DataFrame, notes: CommitMetadata | None = None) -> int:
        """Upsert ``rows``, replacing all rows with matching keys, and return the number written.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key's rows.
        """
        if not self.key:
            raise ValueError(f"{self.name} has no key; append to it")
        if self.exists() and self.key != self._head().key:
            raise ValueError(
                f"{self.name} is stored with another key; is it another job's table?"
            )
        row_count = self._publish(rows, notes or {}, whole=not self.exists())
        base_count, *change_counts = (commit.rows for commit in self.commits())
        if (
            len(change_counts) >= MAX_UNFOLDED_COMMITS
            or sum(change_counts) > MAX_UNCOMPACTED_RATIO * base_count
        ):
            self.compact()
        return row_count

    def compact(self) -> None:
        """Rewrite the table as a single commit so that reads need no join."""
        head = self._written_head()
        if head.number > head.base:
            if not head.key:
                raise ValueError(
                    f"{self.name} is append-only; streams would read a rewrite twice"
                )
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories that new readers do not need: obsolete commits and uncommitted writes."""
        obsolete_names = {
            f"{COMMIT}={number}" for number in range(1, self._head().base)
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(self._storage.names(self.path))
            if name in obsolete_names or name.startswith("_pending-")
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT}={number}"

    def _head(self) -> Commit:
        number = max(self._commits, default=0)
        if not number or not self._storage.exists(self._folder(number)):
            name_parts = (
                name.partition("=") for name in self._storage.names(self.path)
            )
            number = max(
                (int(value) for column, _, value in name_parts if column == COMMIT),
                default=0,
            )
        while number and self._storage.exists(self._folder(number + 1)):
            number += 1
        return self._commit(number) if number else Commit()

    def _written_head(self) -> Commit:
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"table {self.path} has not been built")
        return head

    def _commit(self, number: int) -> Commit:
        if number not in self._commits:
            commit_json = self._storage.read_text(
                f"{self._folder(number)}/_commit.json"
            )
            self._commits[number] = Commit(**json.loads(commit_json))
        return self._commits[number]

    def _read_unseen(self, is_processed: Callable[[Commit], bool]) -> DataFrame:
        """Read rows from the commits after the last one that the reader has processed."""
        first = head = self._written_head()
        if is_processed(head):
            return self._read_commits(head, head).filter("false")
        while first.number > head.base and not is_processed(
            self._commit(first.number - 1)
        ):
            first = self._commit(first.number - 1)
        return self._read_commits(first, head)

    def _read_commits(
        self, first: Commit, head: Commit, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read commits ``first`` through ``head``, excluding superseded and deleted rows."""
        file_schema = StructType.fromJson(head.schema).add(DELETED, "boolean")
        reader = self.spark.read.option("basePath", self.path)
        reader = reader.schema(StructType(list(file_schema)).add(COMMIT, "integer"))
        folders = [
            self._folder(number) for number in range(first.number, head.number + 1)
        ]
        changes_df = reader.parquet(*folders[1:]) if head.key and folders[1:] else None

        def filter_by_keys(
            rows: DataFrame, non_null_columns: Sequence[str] = ()
        ) -> DataFrame:
            return (
                rows if keys_df is None else semi_join(rows, keys_df, non_null_columns)
            )

        def get_current_rows(
            rows: DataFrame, non_null_columns: Sequence[str] = ()
        ) -> DataFrame:
            rows = filter_by_keys(rows, non_null_columns)
            if changes_df is not None:
                rows = drop_superseded_rows(
                    rows, filter_by_keys(changes_df), head.key, COMMIT, non_null_columns
                )
            return drop_tombstones_and_metadata(rows)

        def drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
            if head.key:
                rows = rows.filter(f"{DELETED} IS NOT TRUE")
            return rows.drop(COMMIT, DELETED)

        if not first.buckets:
            rows = reader.parquet(*folders)
            if (
                keys_df is None
                and changes_df is not None
                and should_split_duplicates(changes_df)
            ):
                return drop_tombstones_and_metadata(
                    self._standing_rows(rows, first, head)
                )
            return get_current_rows(rows)

        column = head.key[0]
        folder = self._storage.qualified(folders[0])
        base_df = read_bucketed(self.spark, folder, file_schema, column, first.buckets)
        base_df = base_df.withColumn(COMMIT, F.lit(first.number))
        if keys_df is None and changes_df is None:
            return get_current_rows(base_df)
        # Spark uses buckets only for plain equality joins, so null-key rows are joined separately.
        remaining_df = base_df.filter(f"{column} IS NULL")
        if changes_df is not None:
            remaining_df = remaining_df.unionByName(changes_df)
        return get_current_rows(
            base_df.filter(f"{column} IS NOT NULL"), [column]
        ).union(get_current_rows(remaining_df))

    def _standing_rows(self, rows: DataFrame, first: Commit, head: Commit) -> DataFrame:
        """Drop superseded ``rows``, computing the outdated keys only once per commit range."""
        version_range = first.version, head.version
        if version_range not in self._standing:
            row_count = sum(
                self._commit(n).rows for n in range(first.number, head.number + 1)
            )
            outdated_keys = find_outdated_keys(rows, head.key, COMMIT, row_count)
            self._standing[version_range] = drop_outdated_rows(
                rows, outdated_keys, head.key, COMMIT
            )
        return self._standing[version_range]

    def _schema_with(
        self, incoming_schema: StructType, merge_schema: bool
    ) -> StructType:
        """Validate ``incoming_schema`` against the stored one and return the resulting schema."""
        stored_schema = self.schema
        mismatches = {c.simpleString() for c in stored_schema} ^ {
            c.simpleString() for c in incoming_schema
        }
        added_columns = [
            column
            for column in incoming_schema
            if column.name not in stored_schema.names
        ]
        if merge_schema:
            missing_columns = [
                column
                for column in stored_schema
                if column.name not in incoming_schema.names
            ]
            mismatches -= {
                column.simpleString() for column in added_columns + missing_columns
            }
        if mismatches:
            raise ValueError(
                f"rows do not fit {self.name}: {', '.join(sorted(mismatches))}"
            )
        return StructType([*stored_schema, *added_columns])

    def _publish(
        self,
        rows: DataFrame,
        notes: CommitMetadata,
        whole: bool,
        merge_schema: bool = False,
    ) -> int:
        head, version = self._head(), uuid.uuid4().hex
        schema = StructType(
            [column for column in rows.schema if column.name != DELETED]
        )
        if not whole:
            schema = self._schema_with(schema, merge_schema)

        pending_path = f"{self.path}/_pending-{version}"
        buckets = self._buckets_for(rows, head) if whole else 0
        metric_exprs = {
            name: value for name, value in notes.items() if isinstance(value, Column)
        }
        row_count, mark, metrics = self._write_and_measure(
            rows, pending_path, buckets, metric_exprs
        )
        metadata_changed = any(
            head.notes.get(k) != v for k, v in notes.items() if k not in metric_exprs
        )
        if whole or row_count or metadata_changed:
            marks = [mark] if whole else [mark, head.mark_micros]
            commit = Commit(
                number=head.number + 1,
                version=version,
                base=head.number + 1 if whole else head.base,
                rows=row_count,
                buckets=buckets,
                mark_micros=max(
                    (micros for micros in marks if micros is not None), default=None
                ),
                key=self._key or head.key,
                schema=schema.toNullable().jsonValue(),
                notes={**head.notes, **notes, **metrics},
            )
            self._storage.write_text(
                f"{pending_path}/_commit.json", json.dumps(asdict(commit))
            )
            self._storage.rename_folder(pending_path, self._folder(commit.number))
            self._commits[commit.number] = commit
        return row_count

    def _buckets_for(self, rows: DataFrame, head: Commit) -> int:
        num_buckets = self._buckets or (
            self._commit(head.base).buckets if head.base else 0
        )
        return num_buckets if should_bucket(rows, num_buckets) else 0

    def _write_and_measure(
        self,
        rows: DataFrame,
        folder: str,
        buckets: int,
        metric_exprs: Mapping[str, Column],
    ) -> tuple[int, int | None, dict]:
        """Write rows and return the row count, high-water mark and metrics from the same pass."""
        has_cursor = (CURSOR_COLUMN, "timestamp") in rows.dtypes
        mark_expr = (
            f"max(unix_micros({CURSOR_COLUMN}))" if has_cursor else "bigint(NULL)"
        )
        if buckets:
            rows = rows.repartition(buckets, self.key[0])
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.expr("count(*) AS _rows"),
            F.expr(f"{mark_expr} AS _mark"),
            *(expr.alias(name) for name, expr in metric_exprs.items()),
        )
        if buckets:
            qualified_path = self._storage.qualified(folder)
            write_bucketed(
                observed_df, qualified_path, self.key[0], buckets, PARQUET_OPTIONS
            )
        else:
            observed_df.write.options(**PARQUET_OPTIONS).parquet(folder)
        metrics = dict(observation.get)
        return metrics.pop("_rows"), metrics.pop("_mark"), metrics
