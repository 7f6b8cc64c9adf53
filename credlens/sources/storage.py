"""Path utilities for any file system accessible to Spark."""

import os
import re
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API with the session's config."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
        self.file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.file_system.makeQualified(raw_path)
        self.uri: str = self.hadoop_path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{child}")

    def __fspath__(self) -> str:
        return self.uri

    @property
    def path(self) -> str:
        """The path component of the URI, without the scheme and host."""
        return self.hadoop_path.toUri().getPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted URIs under this folder that match the glob pattern."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or ()
        return sorted(status.getPath().toString() for status in matches)

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str, draft: "Location") -> None:
        """Create this file atomically by writing the temporary file ``draft`` and renaming it."""
        with closing(self.file_system.create(draft.hadoop_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self.file_system.rename(
            draft.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(self.uri)


def resolve_arrow_filesystem(folder_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to a PyArrow file system and path for use on executors."""
    if folder_uri.startswith("file:"):
        return fs.LocalFileSystem(), folder_uri.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", folder_uri), safe="/:@")
    )
