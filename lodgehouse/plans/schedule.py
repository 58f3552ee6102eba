"""Schedules of past runs, used to reconstruct the results of incremental runs from a raw log."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """One run of a schedule, numbered from 1."""

    number: int
    stamp: datetime
    is_last: bool

    def sees(self, df: DataFrame, arrival_column: str = "ingested_at") -> DataFrame:
        """Return the rows that arrived before this run, or all rows for the last run."""
        return (
            df if self.is_last else df.filter(F.col(arrival_column) < F.lit(self.stamp))
        )


@dataclass(frozen=True)
class Schedule:
    """Run timestamps in strictly ascending order."""

    stamps: tuple[datetime, ...]

    def __post_init__(self) -> None:
        if not self.stamps or any(
            prev_ts >= next_ts for prev_ts, next_ts in pairwise(self.stamps)
        ):
            raise ValueError("a schedule needs one or more stamps in ascending order")

    def __len__(self) -> int:
        return len(self.stamps)

    def __iter__(self) -> Iterator[Run]:
        for number, run_ts in enumerate(self.stamps, start=1):
            yield Run(number, run_ts, is_last=number == len(self))

    def run_number(self, arrival_column: str = "ingested_at") -> Column:
        """Return the number of the first run that includes each row."""
        missed_run_flags = (
            (F.col(arrival_column) >= F.lit(run_ts)).cast("int")
            for run_ts in self.stamps[:-1]
        )
        return sum(missed_run_flags, F.lit(1))

    def run_stamped(self, timestamp_column: str) -> Column:
        """Return the number of the run whose timestamp matches ``timestamp_column``."""
        return F.array_position(F.lit(list(self.stamps)), F.col(timestamp_column)).cast(
            "int"
        )
