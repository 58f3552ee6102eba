"""Read directories of CSV files whose headers differ from file to file.

Spark's CSV source maps values by position, so a reordered header silently swaps columns. This
module uses it only to skip each file's header and return the remaining lines unparsed. Headers are
read separately from the start of each file and broadcast, and values are mapped by column name.
The data is scanned once and never sorted, and large files are split across tasks. A shuffle is
needed only when a micro-batch's headers exceed the broadcast size limit.

Files must be UTF-8 with a header row, one record per line, LF or CRLF line endings, and double
quotes around values that contain commas. A byte-order mark is ignored, as are blank lines (those
containing only spaces and control characters).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.entities import RESCUED_DATA
from lodgehouse.functions.columns import quoted
from lodgehouse.functions.text import to_json_object, split_csv_line
from lodgehouse.operators.frames import union_all
from lodgehouse.session import set_default, with_default
from lodgehouse.sources.csv_headers import read_file_contents, read_header_lines
from lodgehouse.sources.storage import Storage, literal_path
from lodgehouse.sources.streams import file_stream

log = logging.getLogger(__name__)

# Target micro-batch size when ingesting a backlog, to limit the work lost on failure.
BATCH_BYTES = 256 * 2**30

# Estimated cost of opening a file. Spark's 4 MB default starts a task per 32 files, however small.
OPEN_COST_BYTES = 128 * 2**10

# Streamed files up to this size are read in full by the task that receives their paths.
SMALL_FILE_BYTES = 2**20

# Default limit on distinct header names. Exceeding it suggests that the files have no header row.
MAX_COLUMNS = 2000

# Target size of each broadcast of paths and headers. Files are split into enough groups to meet it.
HEADER_BROADCAST_BYTES = 32 * 2**20

# Matches relative paths that Spark's file listing skips as hidden.
HIDDEN_PATH = r"(^|/)[_.]"

# Without recursive lookup, a file name with square brackets or braces makes Spark's file stream
# return the other files in the same batch twice.
_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Read each line as a single value by using a quote and a delimiter that cannot occur in a line.
_WHOLE_LINE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\n\uffff",
    "quote": "\n",
}


def read_csv(spark: SparkSession, folder: str, fields: Sequence[str]) -> DataFrame:
    """Read the records of all ``*.csv`` files in a directory; see ``CsvFiles.records``."""
    return CsvFiles.in_folder(spark, folder).records(fields)


def stream_files(
    spark: SparkSession, folder: str, batch_bytes: int | None
) -> DataFrame:
    """Stream the ``file`` URI and ``file_size`` of each new ``*.csv`` file under a directory.

    No files are opened, so data locality is irrelevant. After listing the directory, Spark fetches
    the status of each file in a batch again, in a job that collects the results to the driver. That
    job only helps on remote storage, where a lookup is a network request rather than a system call.
    """
    session = with_default(spark, "spark.sql.files.openCostInBytes", OPEN_COST_BYTES)
    set_default(session, "spark.sql.sources.ignoreDataLocality", "true")
    if Storage(spark, folder).qualified(folder).startswith("file:"):
        set_default(
            session, "spark.sql.sources.parallelPartitionDiscovery.threshold", 2**31 - 1
        )
    reader = (
        file_stream(session, batch_bytes)
        .options(**_LISTING_OPTIONS)
        .schema(_LISTING_SCHEMA)
    )
    return (
        reader.format("binaryFile")
        .load(folder)
        .select(_file_path_column(), "_metadata.file_size")
    )


def report_hidden(spark: SparkSession, folder: str) -> list[str]:
    """Log and return the CSV files and subdirectories skipped due to a leading ``_`` or ``.``."""
    storage = Storage(spark, folder)
    hidden_paths = sorted(
        path
        for path in storage.matching(folder, "[_.]*")
        if path.endswith(".csv") or not storage.is_file(f"{folder}/{path}")
    )
    for path in hidden_paths:
        log.warning("skipped %s/%s, as its name begins with _ or .", folder, path)
    return hidden_paths


@dataclass(frozen=True)
class CsvFiles:
    """The data lines and per-file headers of a set of CSV files, joined in ``groups`` groups.

    Each group uses a broadcast join on its headers. If ``groups`` is 0, a shuffle join is used.
    """

    lines: DataFrame
    headers: DataFrame
    groups: int

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> CsvFiles:
        """Load the ``*.csv`` files under a directory recursively, or the single file at that path."""
        listing_df = (
            spark.read.options(**_LISTING_OPTIONS).format("binaryFile").load(folder)
        )
        header_lines_df, size, _ = read_header_lines(
            listing_df.select(_file_path_column())
        )
        return cls._of(_scan_lines(spark, [folder]), header_lines_df, size, folder)

    @classmethod
    def in_batch(cls, files: DataFrame, folder: str) -> CsvFiles:
        """Load the files in a micro-batch from ``stream_files``.

        If Arrow can open every file, only the paths of large files are collected and listed again
        for Spark's CSV source.
        """
        header_lines_df, size, all_arrow_readable = read_header_lines(files)
        is_small = (F.col("file_size") <= SMALL_FILE_BYTES) & F.lit(all_arrow_readable)
        paths = [
            literal_path(unquote(row.file)) for row in files.filter(~is_small).collect()
        ]
        lines_df = _scan_lines(files.sparkSession, paths)
        if all_arrow_readable:
            lines_df = lines_df.union(
                _split_lines(read_file_contents(files.filter(is_small)))
            )
        csv_files = cls._of(lines_df, header_lines_df, size, folder)
        # Use a shuffle join instead of multiple groups, as each group would reread all small files.
        return replace(csv_files, groups=0) if csv_files.groups > 1 else csv_files

    @classmethod
    def _of(
        cls, lines_df: DataFrame, header_lines_df: DataFrame, size: int, folder: str
    ) -> CsvFiles:
        spark, line = lines_df.sparkSession, F.col("line")
        stripped_line = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        lines_df = lines_df.withColumn("line", stripped_line)
        headers_df = header_lines_df.select(
            "file",
            _relative_path(Storage(spark, folder).qualified(folder)).alias(
                "source_file"
            ),
            split_csv_line("header_line").alias("header"),
        )
        visible_headers_df = headers_df.filter(~F.col("source_file").rlike(HIDDEN_PATH))
        return cls(
            lines_df,
            visible_headers_df,
            max(math.ceil(size / HEADER_BROADCAST_BYTES), 1),
        )

    def header_names(self, max_columns: int = MAX_COLUMNS) -> list[str]:
        """Return the distinct header names, ordered by their most frequent position."""
        positions_df = self.headers.select(
            F.posexplode("header").alias("place", "name")
        )
        modes_df = positions_df.groupBy("name").agg(
            F.mode("place", deterministic=True).alias("place")
        )
        names = [
            row["name"]
            for row in modes_df.orderBy("place", "name").take(max_columns + 1)
        ]
        if len(names) > max_columns:
            raise ValueError(
                f"the files name over {max_columns} columns; do they have headers?"
            )
        return names

    def unknown_columns(self, fields: Sequence[str]) -> DataFrame:
        """Return ``source_file`` and ``unknown_columns`` for files with columns not in ``fields``."""
        files = self.headers.select(
            "source_file", _unknown_columns(fields).alias("unknown_columns")
        )
        return files.filter(F.size("unknown_columns") > 0)

    def conforming(self, fields: Sequence[str]) -> CsvFiles:
        """Return only the files whose header names are all in ``fields``."""
        return replace(
            self, headers=self.headers.filter(F.size(_unknown_columns(fields)) == 0)
        )

    def records(
        self, fields: Sequence[str], renamed: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Parse each record into ``fields`` (as strings), ``_rescued_data`` and ``source_file``.

        Empty and missing values become null. ``_rescued_data`` is a JSON object of the non-empty
        values in unknown columns or past the end of the header, the latter keyed ``_c<position>``.
        ``renamed`` maps header names to output column names. ``source_file`` is relative to the
        input directory, which distinguishes files with the same name in different subdirectories.
        """
        renamed = renamed or {}
        known_fields = F.lit(list(fields)).cast("array<string>")
        layouts_df = self.headers.withColumns(
            {
                "places": F.transform(
                    known_fields, lambda name: F.array_position("header", name) - 1
                ),
                "has_unknown": F.size(_unknown_columns(fields)) > 0,
            }
        )

        def join_group(group: int) -> DataFrame:
            is_member = F.pmod(F.xxhash64("file"), F.lit(self.groups)) == group
            predicate = is_member if self.groups > 1 else F.lit(True)
            return self.lines.filter(predicate).join(
                F.broadcast(layouts_df.filter(predicate)), "file"
            )

        if self.groups:
            df = union_all(map(join_group, range(self.groups)))
        else:
            df = self.lines.join(layouts_df.hint("shuffle_hash"), "file")
        df = df.withColumn("cells", split_csv_line("line"))

        def to_named_cell(value: Column, position: Column) -> Column:
            name = F.coalesce(
                F.get("header", position), F.concat(F.lit("_c"), position)
            )
            return F.struct(name.alias("name"), value.alias("value"))

        rescued_cells = F.filter(
            F.transform("cells", to_named_cell),
            lambda cell: (cell["value"] != "")
            & ~F.array_contains(known_fields, cell["name"]),
        )
        has_extra_columns = F.col("has_unknown") | (F.size("cells") > F.size("header"))
        df = df.withColumn("stray", F.when(has_extra_columns, rescued_cells))
        field_exprs = [
            f"nullif(get(cells, int(places[{index}])), '') AS {quoted(renamed.get(name, name))}"
            for index, name in enumerate(fields)
        ]
        df = df.withColumn(RESCUED_DATA, to_json_object("stray"))
        return df.selectExpr(*field_exprs, RESCUED_DATA, "source_file")


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan ``paths`` and return one (``file``, ``line``) row per data line."""
    lines_df = (
        spark.read.options(**_LISTING_OPTIONS, **_WHOLE_LINE_OPTIONS)
        .schema("line string")
        .csv(paths)
    )
    return lines_df.select(_file_path_column(), "line")


def _split_lines(contents_df: DataFrame) -> DataFrame:
    """Split each file's ``content`` into data lines, matching the output of ``_scan_lines``."""
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", ""
    )
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x00-\x20]")
    )
    lines_df = contents_df.select(
        "file", F.posexplode(non_blank_lines).alias("place", "line")
    )
    return lines_df.filter("place > 0").drop("place")


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _relative_path(root: str) -> Column:
    """Return the path of ``file`` relative to ``root``, or its name if ``root`` is the file itself."""
    parts = F.split("file", "/+")
    depth = F.least(F.lit(len(list(filter(None, root.split("/"))))), F.size(parts) - 1)
    path = F.array_join(F.slice(parts, depth + 1, F.size(parts)), "/")
    # Spark percent-encodes paths but not plus signs, which url_decode would turn into spaces.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _unknown_columns(fields: Sequence[str]) -> Column:
    return F.array_except("header", F.lit(list(fields)).cast("array<string>"))
