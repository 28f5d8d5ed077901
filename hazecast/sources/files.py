"""Directory and small-file operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_pending"
_VERSION_PREFIX = "version-"


class Folder:
    """A directory whose subdirectories are staged in a hidden path and published by one rename."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, without recursing."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def pending(self) -> str:
        """Return a new hidden staging path. Files left there by an aborted job are never read."""
        return self.child(f"{_STAGING_DIR}/{uuid.uuid4().hex}")

    @contextmanager
    def drafting(self) -> Iterator[str]:
        """Yield a staging path and delete any unpublished contents on normal exit."""
        staging_path = self.pending()
        yield staging_path
        self._files.delete(self._hadoop_path(staging_path), True)

    def publish(self, staging_path: str, name: str) -> str:
        """Rename a fully written staging directory to ``name`` and return its new path."""
        target = self.child(name)
        source = self._hadoop_path(staging_path)
        destination = self._hadoop_path(target)
        self._files.mkdirs(destination.getParent())
        if self.has(name) or not self._files.rename(source, destination):
            raise OSError(
                f"Could not publish {target}; is another job writing to this folder?"
            )
        return target

    def latest_version(self) -> str | None:
        """Return the path of the highest-numbered version, or None if no version exists."""
        versions = self._matches(f"{_VERSION_PREFIX}*")
        return (
            self.child(versions[len(versions) - 1].getPath().getName())
            if versions
            else None
        )

    def publish_version(self, staging_path: str) -> str:
        """Publish a fully written staging directory as the next version and return its path."""
        latest_path = self.latest_version()
        next_version = (
            int(latest_path.rpartition(_VERSION_PREFIX)[2]) + 1 if latest_path else 1
        )
        return self.publish(staging_path, f"{_VERSION_PREFIX}{next_version:010d}")

    def write_json(self, name: str, document: Any) -> None:
        stream = self._files.create(self._hadoop_path(self.child(name)), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self.child(pattern))) or ()
