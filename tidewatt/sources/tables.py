"""Versioned output tables that are replaced without deleting existing data.

Each write goes to a new version folder (``<table>/v00001`` and so on) and is committed only once Spark has written its
``_SUCCESS`` marker. Partial writes are never read, readers of the previous version are unaffected, and reruns replace
rows instead of duplicating them. ``superseded`` lists the versions that can be cleaned up.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatt.conventions import BUCKETS, DAY_KEY, SERIES

log = logging.getLogger(__name__)

_BUCKETS_MARKER = "_buckets-"


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. PySpark has no public API to list or delete folders."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as numbered version folders."""

    spark: SparkSession
    path: str

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this output that match a glob pattern, on any Hadoop-compatible file system."""
        fs, glob = get_file_system(self.spark, f"{self.path}/{pattern}")
        return [status.getPath().toString() for status in fs.globStatus(glob) or []]

    def finished(self) -> list[str]:
        """List the committed version folders, oldest first."""
        return sorted(
            map(dirname, self.matching("v[0-9]*/_SUCCESS")), key=_parse_version_number
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.finished())

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        committed = self.finished()
        if not committed:
            raise FileNotFoundError(
                f"nothing has been written completely to {self.path}"
            )
        return committed[-1]

    def rests_on(self, fingerprint: str) -> bool:
        """Return whether the output exists and its current version was written with this fingerprint."""
        return self.exists() and bool(
            self.matching(
                f"{basename(self.current())}/{_fingerprint_marker(fingerprint)}"
            )
        )

    def superseded(self) -> list[str]:
        """List the versions no new reader will use. Age is not enough: an old version may hold a current partition."""
        if not self.exists():
            return []
        latest = _parse_version_number(self.current())
        in_use = self._in_use()
        return sorted(
            folder
            for folder in set(self.matching("v[0-9]*")) - in_use
            if _parse_version_number(folder) < latest
        )

    def next_folder(self) -> str:
        """Return the folder for the next version."""
        version = (
            max(map(_parse_version_number, self.matching("v[0-9]*")), default=0) + 1
        )
        return f"{self.path}/v{version:05d}"

    def mark(self, folder: str, marker: str = "_SUCCESS") -> None:
        """Create an empty marker file in a version folder. The default marker commits the version."""
        fs, path = get_file_system(self.spark, f"{folder}/{marker}")
        fs.createNewFile(path)

    def publish(self, writer: DataFrameWriter, buckets: int = 0) -> str:
        """Write the next version with a configured writer, optionally bucketed by series, and return its folder."""
        folder = self.next_folder()
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).mode("errorifexists")
        if buckets:
            with _temporary_table_name(self.spark) as name:
                writer.bucketBy(buckets, SERIES).sortBy(*DAY_KEY).saveAsTable(
                    name, path=_qualify_path(self.spark, folder)
                )
            self.mark(folder, f"{_BUCKETS_MARKER}{buckets}")
        else:
            writer.save(folder)
        log.info("wrote %s", folder)
        return folder

    def _in_use(self) -> set[str]:
        return {self.current()}


@dataclass(frozen=True)
class Table(VersionedOutput):
    """A Parquet table that is fully replaced on each write.

    Panel data can be bucketed by series, so that per-series windows, model fits and joins need no shuffle.
    """

    def read(self) -> DataFrame:
        """Read the current version."""
        folder = self.current()
        return self._in_buckets(self.spark.read.parquet(folder), folder)

    def write(
        self, df: DataFrame, fingerprint: str | None = None, buckets: int = 0
    ) -> DataFrame:
        """Replace the table and read it back. ``fingerprint`` identifies the inputs and settings that produced it.

        Each bucket is a single file if ``df`` is partitioned by series into ``buckets`` partitions.
        """
        folder = self.publish(df.write.format("parquet"), buckets)
        if buckets and not self.matching(f"{basename(folder)}/part-*"):
            # An empty bucketed write produces no files, so readers could not infer the schema.
            return self.write(df.limit(0), fingerprint)
        if fingerprint is not None:
            self.mark(folder, _fingerprint_marker(fingerprint))
        return self._in_buckets(
            self.spark.read.schema(df.schema).parquet(folder), folder
        )

    def _in_buckets(self, df: DataFrame, folder: str) -> DataFrame:
        """Apply a version's bucketing, if any, and record the bucket count in the series column's metadata."""
        markers = self.matching(f"{basename(folder)}/{_BUCKETS_MARKER}*")
        if not markers:
            return df
        buckets = int(basename(markers[0]).removeprefix(_BUCKETS_MARKER))
        location = (
            _qualify_path(self.spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({SERIES}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name).withMetadata(SERIES, {BUCKETS: buckets})


@dataclass(frozen=True)
class SavedModel(VersionedOutput):
    """An MLlib model or pipeline that is fully replaced on each write."""

    def read(self, model_class: type[MLReadable] = PipelineModel) -> MLReadable:
        """Load the current model."""
        return model_class.load(self.current())

    def write(self, model: MLWritable, fingerprint: str | None = None) -> None:
        """Replace the model. ``fingerprint`` identifies the inputs and settings that produced it."""
        folder = self.next_folder()
        model.save(folder)
        if fingerprint is not None:
            self.mark(folder, _fingerprint_marker(fingerprint))
        self.mark(folder)


@dataclass(frozen=True)
class PartitionedTable(VersionedOutput):
    """A Parquet table where each write atomically replaces only the partitions present in the new data.

    The ``partition`` column must be a non-null, low-cardinality number or date, such as a year or a month.
    """

    partition: str
    schema: StructType

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), each from the latest committed version that contains it."""
        latest = self._partition_folders()
        selected = (
            latest.keys()
            if partitions is None
            else latest.keys() & set(map(str, partitions))
        )
        if not selected:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(latest[name] for name in sorted(selected))
        )

    def write(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``."""
        output_df = df.select(*self.schema.names, col(self.partition).alias("part"))
        self.publish(output_df.write.format("parquet").partitionBy("part"))

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> list:
        """Upsert ``changes`` and return the affected partitions. No other partition is read or written.

        ``resolve`` receives the changes plus the existing rows with matching keys, and must return one row per key.
        Unmatched existing rows are copied as is, without a shuffle as long as Spark can broadcast the keys.
        """
        affected_partitions = [
            row[0] for row in changes.select(self.partition).distinct().collect()
        ]
        if affected_partitions:
            existing = self.read(affected_partitions)
            keys = changes.select(*key).distinct()
            candidates = existing.join(keys, list(key), "left_semi").unionByName(
                changes, allowMissingColumns=True
            )
            self.write(
                existing.join(keys, list(key), "left_anti").unionByName(
                    resolve(candidates)
                )
            )
        return affected_partitions

    def _partition_folders(self) -> dict[str, str]:
        committed = set(self.finished())
        folders = [
            folder
            for folder in self.matching("v[0-9]*/part=*")
            if dirname(folder) in committed
        ]
        folders.sort(key=lambda folder: _parse_version_number(dirname(folder)))
        return {basename(folder).removeprefix("part="): folder for folder in folders}

    def _in_use(self) -> set[str]:
        return set(map(dirname, self._partition_folders().values()))


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model parameters. Values may be NumPy arrays."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in the catalog. The table is external, so dropping it deletes no files.
    """
    name = f"tidewatt_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse directory."""
    fs, path = get_file_system(spark, folder)
    return fs.makeQualified(path).toString()


def _fingerprint_marker(fingerprint: str) -> str:
    return f"_basis-{hashlib.sha256(fingerprint.encode()).hexdigest()[:32]}"


def _parse_version_number(folder: str) -> int:
    return int(basename(folder)[1:])
