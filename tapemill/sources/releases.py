"""Atomic publishing of outputs on any storage.

Each release is written to its own directory under ``<output>/releases`` and published by creating an empty marker file
named after it in ``<output>/published``. Readers use the marker that sorts last. Nothing is renamed, overwritten or
shared between writers, so neither a crash nor a concurrent writer can corrupt a release, even on an object store.
"""

import uuid

from pyspark.sql import SparkSession

from tapemill.sources import folders


def _markers(spark: SparkSession, output: str) -> list[str]:
    return (
        folders.list_child_names(spark, f"{output}/published")
        if folders.exists(spark, f"{output}/published")
        else []
    )


class Release:
    """A pending release whose files are written to ``folder``."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._name = uuid.uuid4().hex
        self.folder = f"{output}/releases/{self._name}"

    def publish(self) -> None:
        """Make this the current release. If two are published concurrently, all readers resolve to the same one."""
        latest_version = max(
            (
                int(marker.partition("-")[0])
                for marker in _markers(self._spark, self._output)
            ),
            default=0,
        )
        folders.create_empty_file(
            self._spark,
            f"{self._output}/published/{latest_version + 1:012d}-{self._name}",
        )


def get_current_release(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest published release."""
    if not (markers := _markers(spark, output)):
        raise LookupError(f"nothing has been published at {output}")
    return f"{output}/releases/{markers[-1].partition('-')[2]}"
