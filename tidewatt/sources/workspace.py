"""Storage for job outputs, intermediate results and checkpoints."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatt.sources.batch_log import BatchLog
from tidewatt.sources.tables import (
    PartitionedTable,
    SavedModel,
    Table,
    VersionedOutput,
    get_file_system,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ACTIVE_SCRATCH: ContextVar["Scratch | None"] = ContextVar(
    "passing_results", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatt-"))
    return sc.getCheckpointDir()


class Workspace:
    """The output folder of a job. ``folder`` defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder or f"{get_shared_folder(spark)}/tidewatt-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def files(self, name: str) -> VersionedOutput:
        """Return a handle to the named output, in a format of the caller's choice."""
        return VersionedOutput(self.spark, self.path(name))

    def table(self, name: str) -> Table:
        """Return a handle to the named table."""
        return Table(self.spark, self.path(name))

    def model(self, name: str) -> SavedModel:
        """Return a handle to the named MLlib model."""
        return SavedModel(self.spark, self.path(name))

    def partitioned(
        self, name: str, partition_column: str, schema: StructType | str
    ) -> PartitionedTable:
        """Return a handle to the named table, which is updated by partition."""
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return PartitionedTable(
            self.spark, self.path(name), partition_column, spark_schema
        )

    def log(
        self,
        name: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> BatchLog:
        """Return a handle to the named log, to which a stream appends micro-batches."""
        return BatchLog(self.spark, self.path(name), schema, resolve)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and read it back."""
        return self.table(name).write(rows)

    def read_or_build(
        self, name: str, fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a table, building it first unless its current version has the same ``fingerprint``."""
        table = self.table(name)
        return (
            table.read()
            if table.rests_on(fingerprint)
            else table.write(build(), fingerprint)
        )


class Scratch:
    """A context manager that stores intermediate tables in a temporary folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{get_shared_folder(spark)}/tidewatt-scratch-{uuid.uuid4().hex}"
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = get_file_system(self.spark, self._folder)
        fs.delete(path, True)

    def path(self) -> str:
        """Return a new, unused path in the scratch folder."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, rows: DataFrame, buckets: int = 0) -> DataFrame:
        """Truncate lineage by writing the rows. The data survives executor loss but is deleted when the context exits.

        Bucketing panel data by series lets downstream per-series operations read it without a shuffle.
        """
        path = self.path()
        if buckets:
            return Table(self.spark, path).write(rows, buckets=buckets)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the rows to the shared folder, where they survive executor loss."""
    scratch = _ACTIVE_SCRATCH.get()
    return Workspace(rows.sparkSession, scratch and scratch.path()).save("rows", rows)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete on exit everything this thread materializes in the block. Results to keep must be saved before then."""
    with Scratch(spark) as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH.reset(token)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Unlike :func:`materialize`, this preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, which Spark needs to detect and delete unreferenced shuffle files."""
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse across actions in the block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
