"""Load, build, test, repair and query the rental warehouse."""

from __future__ import annotations

import inspect
import json
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from lodgehouse.entities import BOOKINGS, ENTITIES
from lodgehouse.plans import end_to_end, loads, repairs
from lodgehouse.plans.batch import MODEL_DEPENDENCIES, BatchPipeline, with_descendants
from lodgehouse.plans.onboarding import Source, SourcePipeline
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.quality import reconcile, rules
from lodgehouse.quality.checks import DataTestError, raise_on_errors
from lodgehouse.queries import (
    batch_path,
    data_quality,
    exploration,
    reports,
    stream_path,
)
from lodgehouse.session import build_session
from lodgehouse.sources.csv_files import MAX_COLUMNS
from lodgehouse.sources.warehouse import Warehouse
from lodgehouse.streaming.ingest import get_ingest_progress, ingest_tables

log = logging.getLogger("lodgehouse")

QUERIES = {
    name: function
    for module in (batch_path, stream_path, data_quality, reports, exploration)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test ends in an error, not for warnings."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except DataTestError as error:
        log.error("data tests failed: %s", error)
        return 1
    return 0


def load(options: Namespace) -> None:
    """Replace raw tables with full CSV exports, one subfolder or file per table."""
    warehouse = _warehouse(options)
    loaded = loads.load_exports(
        warehouse, options.folder, options.at, options.max_columns
    )
    _show_report(loads.summarize_exports(loaded))


def append(options: Namespace) -> None:
    """Append a folder of CSV increments to one raw table, and list any rejected files."""
    entity = ENTITIES[options.entity]
    _show_report(
        loads.append_increments(_warehouse(options), entity, options.folder, options.at)
    )


def ingest(options: Namespace) -> None:
    """Append the files that are new in the landing folders to the raw tables."""
    warehouse = _warehouse(options)
    ingested = ingest_tables(
        warehouse,
        options.landing,
        options.tables,
        options.at,
        max_columns=options.max_columns,
    )
    _show_report(get_ingest_progress(ingested, options.at))


def build(options: Namespace) -> None:
    """Upsert staging and silver from new raw rows, and rebuild the marts."""
    warehouse = _warehouse(options)
    select = (
        set(options.only).union(*map(with_descendants, options.start))
        or MODEL_DEPENDENCIES
    )
    pipeline = BatchPipeline(warehouse, options.strict)
    pipeline.build(warehouse.raw_logs(), select, options.full_refresh)


def snapshot(options: Namespace) -> None:
    """Record what has changed in listings and hosts since the last snapshot."""
    BatchPipeline(_warehouse(options)).take_snapshots(options.at, options.by_timestamp)


def test(options: Namespace) -> None:
    """Run the data tests on the stored tables."""
    warehouse = _warehouse(options)
    further = list(rules.BUSINESS_RULES) if options.business_rules else []
    if options.snapshots:
        further += rules.SNAPSHOT_TESTS
    _report_test_results(
        BatchPipeline(warehouse).test(warehouse.raw(BOOKINGS), further=further)
    )


def run(options: Namespace) -> None:
    """Ingest, build, snapshot and test in one go."""
    _report_test_results(
        end_to_end.run_pipeline(_warehouse(options), options.landing, options.at)
    )


def onboard(options: Namespace) -> None:
    """Take a source declared in a JSON file from CSV drops to tested current rows and history."""
    pipeline = SourcePipeline(_warehouse(options), Source(**options.declaration))
    _report_test_results(pipeline.run(options.folder, options.at, options.by_timestamp))


def stream(options: Namespace) -> None:
    """Feed new raw rows through the stream path, whose tables lie in a second warehouse."""
    source = _warehouse(options)
    pipeline = StreamPipeline(
        Warehouse(source.spark, options.target), options.expectations
    )
    pipeline.run(
        {entity: raw.read_stream() for entity, raw in source.raw_logs().items()}
    )
    _show_report(pipeline.expectations())


def compare(options: Namespace) -> None:
    """Count the rows in which the batch path and the stream path differ, and keep those rows."""
    batched = BatchPipeline(_warehouse(options))
    streamed = StreamPipeline(Warehouse(batched.spark, options.target))
    _show_report(
        reconcile.check_path_parity(
            batched.warehouse, batched.models(), streamed.tables()
        )
    )


def withdraw(options: Namespace) -> None:
    """Take one day's faulty loads back out of staging and silver."""
    _run_repair(options, repairs.withdraw_load, options.day)


def promote(options: Namespace) -> None:
    """Turn a rescued field into a typed column of the staging table."""
    _run_repair(options, repairs.promote_rescued_column, options.column, options.type)


def backfill(options: Namespace) -> None:
    """Replace a snapshot with the history that the raw log holds, load by load."""
    _run_repair(options, repairs.backfill_snapshot)


def compact(options: Namespace) -> None:
    """Fold the upserts of all keyed tables in, and list the folders that are no longer read."""
    for table in _warehouse(options).tables():
        if table.key:
            table.compact()
        for folder in table.unused_folders():
            print(folder)


def tables(options: Namespace) -> None:
    """List the stored tables with their numbers of rows."""
    warehouse = _warehouse(options)
    stored = {
        t.path.removeprefix(f"{warehouse.root}/"): t.read() for t in warehouse.tables()
    }
    if not stored:
        raise FileNotFoundError(f"there are no tables under {warehouse.root}")
    _show_report(reconcile.count_table_rows(stored).orderBy("table_name"), len(stored))


def show(options: Namespace) -> None:
    """Print some rows of a stored table."""
    layer, _, name = options.table.rpartition(".")
    _show_report(
        _warehouse(options).table(name, layer).read().filter(options.where),
        options.rows,
    )


def sql(options: Namespace) -> None:
    """Run a Spark SQL query that calls the stored tables by their names."""
    _write_or_show(
        _warehouse(options).sql(options.statement, options.parameters), options
    )


def query(options: Namespace) -> None:
    """Run a ready-made query on a warehouse's raw tables, or on a folder of Parquet tables."""
    _write_or_show(
        QUERIES[options.name](build_session(), options.data, **options.parameters),
        options,
    )


def queries(_options: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lodgehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    models = {
        "nargs": "+",
        "choices": list(MODEL_DEPENDENCIES),
        "default": [],
        "metavar": "model",
    }
    flag = {"action": "store_true"}
    known = {
        "warehouse": {"help": "root folder of the warehouse"},
        "target": {"help": "root folder of the stream path's tables"},
        "folder": {"help": "folder of CSV files"},
        "landing": {"help": "folder with one subfolder of CSV files per table"},
        "entity": {"choices": list(ENTITIES)},
        "day": {"type": date.fromisoformat, "help": "day of the loads, in UTC"},
        "column": {"help": "name of the field in _rescued_data"},
        "type": {"help": "its SQL type, such as int"},
        "table": {"help": "layer and name, such as gold.fact_bookings"},
        "statement": {
            "help": "such as: SELECT * FROM obt WHERE nights_booked >= :nights"
        },
        "name": {
            "choices": list(QUERIES),
            "metavar": "name",
            "help": "see the command queries",
        },
        "data": {
            "help": "a warehouse, or a folder with raw_bookings.parquet and its siblings"
        },
        "declaration": {
            "type": _json_file,
            "help": "JSON file of name, key, fields and tracked",
        },
        "--at": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "stamp; default now",
        },
        "--tables": {
            "nargs": "+",
            "default": list(ENTITIES),
            "help": "names of the subfolders",
        },
        "--max-columns": {
            "type": int,
            "default": MAX_COLUMNS,
            "help": "most names in a new table",
        },
        "--by-timestamp": {
            **flag,
            "help": "open a version for each newer load, changed or not",
        },
        "--expectations": {
            "type": _json_file,
            "help": "JSON file of named conditions by table",
        },
        "--only": {**models, "help": "just these models"},
        "--start": {**models, "help": "these models and all that are built on them"},
        "--full-refresh": {
            **flag,
            "help": "build from all rows, not just the new ones",
        },
        "--strict": {**flag, "help": "fail on text that does not convert to its type"},
        "--business-rules": {
            **flag,
            "help": "also test values, ranges and relationships",
        },
        "--snapshots": {**flag, "help": "also test the history tables"},
        "--parameters": {
            "type": _parameters,
            "default": {},
            "help": 'such as {"nights": 3}',
        },
        "--where": {"default": "true", "help": "SQL condition"},
        "--rows": {"type": int, "default": 20, "help": "rows to print"},
        "--output": {"help": "new folder to write the whole result to, as Parquet"},
    }

    def command(action: Callable[[Namespace], None], *arguments: str) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in arguments:
            sub.add_argument(name, **known[name])
        return sub

    command(load, "warehouse", "folder", "--at", "--max-columns")
    command(append, "warehouse", "entity", "folder", "--at")
    command(ingest, "warehouse", "landing", "--tables", "--at", "--max-columns")
    command(build, "warehouse", "--only", "--start", "--full-refresh", "--strict")
    command(snapshot, "warehouse", "--at", "--by-timestamp")
    command(test, "warehouse", "--business-rules", "--snapshots")
    command(run, "warehouse", "landing", "--at")
    command(onboard, "warehouse", "declaration", "folder", "--at", "--by-timestamp")
    command(stream, "warehouse", "target", "--expectations")
    command(compare, "warehouse", "target")
    command(withdraw, "warehouse", "entity", "day")
    command(promote, "warehouse", "entity", "column", "type")
    with_history = [name for name, entity in ENTITIES.items() if entity.tracked]
    command(backfill, "warehouse").add_argument("entity", choices=with_history)
    command(compact, "warehouse")
    command(tables, "warehouse")
    command(show, "warehouse", "table", "--where", "--rows")
    command(sql, "warehouse", "statement", "--parameters", "--rows", "--output")
    command(query, "name", "data", "--parameters", "--rows", "--output")
    command(queries)
    return parser


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parameters(text: str) -> dict:
    """Read a JSON object, taking text of the form 2025-10-14 for a date."""

    def converted(value: object) -> object:
        is_day = isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
        return date.fromisoformat(value) if is_day else value

    return {name: converted(value) for name, value in json.loads(text).items()}


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _run_repair(
    options: Namespace, repair: Callable[..., None], *arguments: object
) -> None:
    warehouse = _warehouse(options)
    entity = ENTITIES[options.entity]
    repair(BatchPipeline(warehouse), entity, warehouse.raw(entity).read(), *arguments)


def _show_report(report: DataFrame, rows: int = 100) -> None:
    report.show(rows, truncate=60)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_report(result, options.rows)


def _report_test_results(test_report: DataFrame) -> None:
    _show_report(test_report.orderBy("table_name", "test_name"))
    raise_on_errors(test_report)
