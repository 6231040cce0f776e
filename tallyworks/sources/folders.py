"""File utilities for any file system Spark is configured to use: local, HDFS or an object store."""

import io
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LISTING_THREADS = 32


def has_invalid_checksum_path(uri: str) -> bool:
    """Check for a colon in a local file's name. Hadoop can't build its checksum path, so Spark fails to read it."""
    return uri.startswith("file:") and ":" in uri.rpartition("/")[2]


class _InputStream(io.RawIOBase):
    def __init__(self, stream: JavaObject):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._stream.seek(
            offset + {io.SEEK_SET: 0, io.SEEK_CUR: self._stream.getPos()}[whence]
        )
        return self._stream.getPos()

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class Folder:
    """A directory on storage shared by all cluster nodes. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]):
        self.path = os.fspath(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The directory's normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def entries(self, subfolder: str = "") -> list[str]:
        statuses = self._file_system.listStatus(self._hadoop_path(self / subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def files(self, ignore: Callable[[str], object]) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's URI and size, skipping files and directories whose name matches ``ignore``."""

        def get_file_size(status: JavaObject) -> int | None:
            return status.getLen() if status.isFile() else None

        def list_children(folder: str) -> list[tuple[str, int | None]]:
            statuses = self._file_system.listStatus(self._hadoop_path(folder))
            children = ((status.getPath().getName(), status) for status in statuses)
            return [
                (f"{folder}/{name}", get_file_size(status))
                for name, status in children
                if not ignore(name)
            ]

        level = [
            (
                self.uri,
                get_file_size(
                    self._file_system.getFileStatus(self._hadoop_path(self.path))
                ),
            )
        ]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while level:
                yield from (entry for entry in level if entry[1] is not None)
                level = list(
                    chain.from_iterable(
                        pool.map(
                            list_children, [uri for uri, size in level if size is None]
                        )
                    )
                )

    def open(self, name: str) -> BinaryIO:
        """Open a file on the driver, for small reads that don't need a Spark task."""
        return io.BufferedReader(_InputStream(self._stream_of(self / name)))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy_in(self, source: str, name: str) -> None:
        """Stream a file from any file system into a new file in this directory, leaving the source unchanged."""
        reader = self._stream_of(source)
        writer = self._file_system.create(self._hadoop_path(self / name), False)
        io_utils = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils")
        io_utils.copyBytes(reader, writer, self._spark._jsc.hadoopConfiguration(), True)

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def create_temporary_subfolder(self, prefix: str) -> str:
        """Create a randomly named subdirectory that is deleted when the Spark application exits."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(self._hadoop_path(path))
        self._file_system.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Like ``create_temporary_subfolder``, but delete the subdirectory when the context exits."""
        temp_dir = self.create_temporary_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(self._hadoop_path(temp_dir), True)

    def _stream_of(self, uri: str) -> JavaObject:
        path = self._hadoop_path(uri)
        file_system = path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        return (
            file_system.getRaw() if has_invalid_checksum_path(uri) else file_system
        ).open(path)


def open_file(spark: SparkSession, uri: str) -> BinaryIO:
    folder, _, name = uri.rpartition("/")
    return Folder(spark, folder).open(name)
