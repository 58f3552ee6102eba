"""SCD Type 2 history tables: one row per key version, valid from ``valid_from`` until ``valid_to``.

Window functions here expect at most one row per key and load, so window size is bounded by the
number of loads, however many raw rows a key has. For unbounded sequences, see ``ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CheckColumnsRule:
    """Snapshot rule: open a version at ``taken_at`` if any of ``columns`` changed (null-safe)."""

    columns: Sequence[str]
    taken_at: datetime

    def valid_from(self) -> Column:
        """Return the start timestamp for a new version."""
        return F.lit(self.taken_at)

    def is_change(self, new: Column, old: Column) -> Column:
        """Return whether the row ``new`` supersedes the open version ``old``."""
        before, after = (
            F.struct(*(row[name] for name in self.columns)) for row in (old, new)
        )
        return before != after


@dataclass(frozen=True)
class TimestampRule:
    """Snapshot rule: open a version at the row's ``updated_at`` whenever that value increases."""

    updated_at: str = "ingested_at"

    @property
    def columns(self) -> Sequence[str]:
        """The columns used for change detection."""
        return [self.updated_at]

    def valid_from(self) -> Column:
        """Return the start timestamp for a new version."""
        return F.col(self.updated_at)

    def is_change(self, new: Column, old: Column) -> Column:
        """Return whether the row ``new`` supersedes the open version ``old``."""
        return new[self.updated_at] > old[self.updated_at]


SnapshotRule = CheckColumnsRule | TimestampRule


def compute_snapshot_changes(
    current: DataFrame, history: DataFrame | None, key: str, rule: SnapshotRule
) -> DataFrame:
    """Return the versions opened or closed by a snapshot of ``current``.

    Upserting them by ``key`` and ``valid_from`` brings ``history`` up to date. ``current`` must
    be unique on ``key``. Null keys are ignored, and keys missing from ``current`` stay open.
    """
    candidates = current.filter(F.col(key).isNotNull()).withColumns(
        {"valid_from": rule.valid_from(), "valid_to": F.lit(None).cast("timestamp")}
    )
    if history is None:
        return candidates

    row = F.struct(*candidates.columns)
    open_versions = history.filter("valid_to IS NULL").select(key, row.alias("old"))
    joined = candidates.select(key, row.alias("new")).join(open_versions, key, "left")
    new, old = F.col("new"), F.col("old")
    backdated_error = F.raise_error(
        "a snapshot cannot be dated before a version that it would close"
    )
    # A version with the same valid_from is overwritten, to avoid a zero-length validity interval.
    closed_version = F.when(
        old["valid_from"] > new["valid_from"], backdated_error
    ).when(
        old["valid_from"] < new["valid_from"],
        old.withField("valid_to", new["valid_from"]),
    )
    changed = joined.filter(old.isNull() | rule.is_change(new, old))
    return changed.select(F.inline(F.array(new, closed_version))).filter(
        F.col(key).isNotNull()
    )


def with_validity(
    versions: DataFrame, key: str, since: str = "ingested_at"
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``, spanning from ``since`` to the key's next version."""
    next_start = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return versions.withColumns({"valid_from": F.col(since), "valid_to": next_start})


def with_previous(
    versions: DataFrame, key: str, columns: Sequence[str], since: str = "ingested_at"
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding version, if any."""
    window = Window.partitionBy(key).orderBy(since)
    return versions.withColumn("previous", F.lag(F.struct(*columns)).over(window))


def with_next(
    versions: DataFrame, key: str, columns: Sequence[str], since: str = "ingested_at"
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's following version, if any."""
    window = Window.partitionBy(key).orderBy(since)
    return versions.withColumn("next", F.lead(F.struct(*columns)).over(window))


def drop_unchanged_versions(
    versions: DataFrame, key: str, tracked: Sequence[str], since: str = "ingested_at"
) -> DataFrame:
    """Build a history table, dropping versions whose ``tracked`` values are unchanged."""
    lagged = with_previous(versions, key, tracked, since)
    changed = lagged.filter(~F.col("previous").eqNullSafe(F.struct(*tracked))).drop(
        "previous"
    )
    return with_validity(changed, key, since)


def get_version_history(
    history: DataFrame, key: str, key_values: Sequence
) -> DataFrame:
    """Return the versions of the given keys, with a 1-based ``version_no`` and ``is_current``."""
    window = Window.partitionBy(key).orderBy("valid_from")
    return history.filter(F.col(key).isin(list(key_values))).withColumns(
        {
            "version_no": F.row_number().over(window),
            "is_current": F.col("valid_to").isNull(),
        }
    )


def keys_not_open_once(history: DataFrame, key: str) -> DataFrame:
    """Return keys without exactly one open version, with the count in ``open_versions``."""
    counts = history.groupBy(key).agg(
        F.expr("count_if(valid_to IS NULL) AS open_versions")
    )
    return counts.filter("open_versions != 1")


def misaligned_versions(history: DataFrame, key: str) -> DataFrame:
    """Return versions with an empty validity interval, or a gap or overlap with the next one."""
    history_with_next = with_next(history, key, ["valid_from"], since="valid_from")
    has_gap_or_overlap = "next IS NOT NULL AND NOT (valid_to <=> next.valid_from)"
    return history_with_next.filter(
        f"valid_to <= valid_from OR {has_gap_or_overlap}"
    ).drop("next")


def redundant_versions(
    history: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Return versions whose ``tracked`` values match the previous version."""
    lagged = with_previous(history, key, tracked, since="valid_from")
    return lagged.filter(F.col("previous") == F.struct(*tracked)).drop("previous")
