"""Direct file I/O on shared storage from tasks, for formats that Spark does not support."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ordermart.sources.files import resolve_hadoop_path

_MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class SharedFolder:
    """A folder on any file system supported by both Spark and Arrow, such as local, HDFS or S3."""

    uri: str

    @contextmanager
    def new_file(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Create a uniquely named file and yield its name and output stream.

        Task attempts never write to the same file. A failed attempt leaves an orphaned file that
        is never referenced, since only rows from the successful attempt are passed downstream.
        """
        file_system, folder = FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        name = uuid.uuid4().hex + suffix
        with file_system.open_output_stream(
            f"{folder}/{name}", None, 1 << 20
        ) as stream:
            yield name, stream

    def range_reader(self) -> Callable[[str, int, int], bytes]:
        """Return a function that reads a byte range, given a file name, offset and length."""
        file_system, folder = FileSystem.from_uri(self.uri)
        open_cached = lru_cache(_MAX_OPEN_FILES)(file_system.open_input_file)
        return lambda name, offset, length: open_cached(f"{folder}/{name}").read_at(
            length, offset
        )


def resolve_folder(spark: SparkSession, path: str) -> SharedFolder:
    """Resolve ``path`` to a fully qualified folder using Spark's Hadoop configuration."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return SharedFolder(re.sub(r"^s3[an]:", "s3:", uri))
