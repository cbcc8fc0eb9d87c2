"""Materialization of intermediate results for reuse, in a way that tolerates executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tapemill.functions.numeric import null_to_zero
from tapemill.sources.folders import WorkFolder, escape_glob, get_shared_folder

MAX_BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint in the shared folder, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of the context, so its actions share one computation.

    Lineage is preserved, so a lost executor's partitions are recomputed. Input that is already cached stays cached.
    """
    was_cached = rows.storageLevel.useDisk or rows.storageLevel.useMemory
    try:
        yield rows if was_cached else rows.persist(StorageLevel.DISK_ONLY)
    finally:
        if not was_cached:
            rows.unpersist()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, rather than when its plan is garbage collected."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)


def _write_and_reread(
    rows: DataFrame, folder: WorkFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    with _eager_shuffle_cleanup(spark):
        rows.write.partitionBy(*partition_by).parquet(
            folder.location, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(escape_glob(folder.location))


def stage(rows: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back, truncating the lineage.

    Prefer this to ``materialize`` for large results: the output is compressed and supports column pruning and
    partition pruning on ``partition_by``. Partition columns come last in the returned schema.
    """
    return _write_and_reread(rows, WorkFolder(rows.sparkSession, label), partition_by)


class IterationCheckpointer:
    """Stages the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self, label: str):
        self._label = label
        self._latest: WorkFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the next state and delete the previous one, which can then no longer be read."""
        folder = WorkFolder(rows.sparkSession, self._label)
        staged_df = _write_and_reread(rows, folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return lit(8).cast("long")
    return null_to_zero(payload_bytes).cast("long") + 16


def fits_broadcast(rows: DataFrame, limit_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``rows`` is within ``limit_bytes``. Map columns are not supported.

    This scans the input, so it should be stored or materialized.
    """
    row_bytes = (
        sum(_estimate_bytes(rows[field.name], field.dataType) for field in rows.schema)
        + 16
    )
    (total_bytes,) = rows.agg(null_to_zero(F.sum(row_bytes))).first()
    return total_bytes <= limit_bytes


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table only if its estimated size is within ``limit_bytes``.

    Deciding before the join avoids shuffling the other side, which adaptive execution would start doing
    before it knows the size. A larger table gets a sort-merge join, where Spark splits skewed partitions.
    """
    return broadcast(rows) if fits_broadcast(rows, limit_bytes) else rows.hint("merge")
