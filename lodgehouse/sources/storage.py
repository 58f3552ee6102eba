"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._files.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        ]

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Recursively list the relative paths of files and directories whose names match a glob."""
        root, matches = self.qualified(folder), []
        parent_glob = literal_path(root)
        while self._files.globStatus(self._path(f"{parent_glob}/*")):
            entries = self._files.globStatus(self._path(f"{parent_glob}/{pattern}"))
            matches += [
                entry.getPath().toString().removeprefix(f"{root}/") for entry in entries
            ]
            parent_glob += "/*"
        return matches

    def pieces(self, path: str, chunk_size: int) -> Iterator[bytes]:
        """Lazily read a file in chunks of ``chunk_size`` bytes."""
        stream = self._files.open(self._path(path))
        try:
            while chunk := bytes(stream.readNBytes(chunk_size)):
                yield chunk
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file; fail if it exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_folder(self, source: str, target: str) -> None:
        """Rename a directory; raise ``FileExistsError`` if the target exists or the rename fails."""
        # If the target is created concurrently, Hadoop moves the source inside it.
        nested_path = f"{target}/{source.rsplit('/', 1)[-1]}"
        if (
            self.exists(target)
            or not self._files.rename(self._path(source), self._path(target))
            or self.exists(nested_path)
        ):
            raise FileExistsError(
                f"could not create {target}; is another job writing there?"
            )
