"""Read CSV header lines and the full contents of small files with Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgehouse.scratch import materialize
from lodgehouse.session import map_concurrently
from lodgehouse.sources.storage import Storage

CHUNK_BYTES = 8192

# Maximum number of files per Arrow record batch when returning full file contents to Spark.
FILES_PER_BATCH = 16

# Maps Hadoop URI schemes to Arrow schemes for the file systems that executors open with Arrow.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_HEADER_SCHEMA = pa.schema([("file", pa.string()), ("header_line", pa.binary())])


def read_header_lines(files: DataFrame) -> tuple[DataFrame, int, bool]:
    """Read the ``header_line`` of each ``file`` URI that has one.

    Headers are read on the executors. Files that Arrow cannot open, because of their file system
    or its credentials, are read through Spark's connectors in driver threads instead. Returns the
    headers, the size of those rows in bytes, and whether Arrow could open every file.
    """
    spark = files.sparkSession
    read_first_line = _first_line_reader_factory()
    make_opener = _opener_factory()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = make_opener()

        def read_header(file_uri: str) -> bytes | None:
            try:
                with open_file(file_uri) as stream:
                    return read_first_line(iter(partial(stream.read, CHUNK_BYTES), b""))
            except (KeyError, OSError):
                return None

        for batch in batches:
            uris = batch["file"].to_pylist()
            yield pa.record_batch(
                [uris, list(map(read_header, uris))], schema=_HEADER_SCHEMA
            )

    def read_on_driver(file_uri: str) -> bytes:
        return read_first_line(
            Storage(spark, unquote(file_uri)).pieces(unquote(file_uri), CHUNK_BYTES)
        )

    metrics = Observation()
    observed_df = files.mapInArrow(
        read_partition, "file string, header_line binary"
    ).observe(
        metrics,
        F.expr("count_if(header_line IS NULL) AS unopened"),
        F.expr("coalesce(sum(length(file) + length(header_line)), 0) AS size"),
    )
    headers_df, size = materialize(observed_df, "headers"), metrics.get["size"]
    if metrics.get["unopened"]:
        uris = [row.file for row in headers_df.filter("header_line IS NULL").collect()]
        fallback = pa.table(
            [uris, map_concurrently(spark, read_on_driver, uris, 32)],
            schema=_HEADER_SCHEMA,
        )
        headers_df, size = (
            headers_df.union(spark.createDataFrame(fallback)),
            size + fallback.nbytes,
        )
    valid_df = headers_df.filter("length(header_line) > 0")
    all_arrow_readable = not metrics.get["unopened"]
    return (
        valid_df.selectExpr("file", "string(header_line) AS header_line"),
        size,
        all_arrow_readable,
    )


def read_file_contents(files: DataFrame) -> DataFrame:
    """Read the ``content`` of each ``file`` URI. The files must be small and readable by Arrow."""
    make_opener = _opener_factory()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = make_opener()

        def read_content(file_uri: str) -> bytes:
            with open_file(file_uri) as stream:
                return stream.read()

        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                uris = batch["file"].slice(start, FILES_PER_BATCH).to_pylist()
                yield pa.record_batch(
                    {"file": uris, "content": list(map(read_content, uris))}
                )

    return files.mapInArrow(read_partition, "file string, content binary")


def _opener_factory() -> Callable[[], Callable[[str], pa.NativeFile]]:
    # Each task creates its own opener, which caches one connection per file system.
    def make_opener() -> Callable[[str], pa.NativeFile]:
        get_filesystem = cache(FileSystem.from_uri)

        def open_file(file_uri: str) -> pa.NativeFile:
            uri = urlsplit(file_uri)
            filesystem, root = get_filesystem(
                f"{ARROW_SCHEMES[uri.scheme]}://{uri.netloc}/"
            )
            return filesystem.open_input_stream(
                root.rstrip("/") + unquote(uri.path), None
            )

        return open_file

    return make_opener


def _first_line_reader_factory() -> Callable[[Iterable[bytes]], bytes]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_first_line(chunks: Iterable[bytes]) -> bytes:
        buffer = b""
        blank_chars = bytes(range(ord(" ") + 1))
        for index, chunk in enumerate(chunks):
            buffer += chunk if index else chunk.removeprefix("\ufeff".encode())
            *lines, buffer = buffer.split(b"\n")
            if first_line := next(
                (line for line in lines if line.strip(blank_chars)), None
            ):
                return first_line.removesuffix(b"\r")
        return buffer.removesuffix(b"\r") if buffer.strip(blank_chars) else b""

    return read_first_line
