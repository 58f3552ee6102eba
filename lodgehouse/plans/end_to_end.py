"""End-to-end job that ingests landing files, builds the marts and runs the data tests."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.sources.warehouse import Warehouse
from lodgehouse.streaming.ingest import ingest_tables


def run_pipeline(
    warehouse: Warehouse, landing_path: str, run_at: datetime | None = None
) -> DataFrame:
    """Ingest new files from ``landing_path``, run the batch pipeline and return the test report.

    To resume after an interruption at any stage, call it again with the same ``run_at``.
    """
    timestamp = run_at or datetime.now(UTC)
    ingest_tables(warehouse, landing_path, ingested_at=timestamp)
    return BatchPipeline(warehouse).run(warehouse.raw_logs(), timestamp)
