"""Read and validate the input folder, which holds one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    explode,
    isnull,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from tidewatt.conventions import DATE, DAY_KEY, SERIES
from tidewatt.functions.calendar import history_end, train_end
from tidewatt.operators.columns import drop_incomplete, union_all
from tidewatt.operators.panel import ordered_series_window
from tidewatt.sources.schemas import TABLE_SCHEMAS, to_ddl

# Number of daily rows, with all columns, that a task can sort in memory. No series reaches this without duplicates.
PARTITION_DAYS = 200_000


class InputError(ValueError):
    """Raised when an input table does not match its declared schema."""


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in one input folder.

    Rows are deduplicated by aggregating on the table's key, which Spark partially does before the shuffle. Each series
    therefore has at most one row per calendar day, regardless of the number of duplicates. This bound makes downstream
    per-series windows and model fits safe. :meth:`days_by_series` gives the same guarantee.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, including duplicates."""
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name].columns)).parquet(
            self.path(name)
        )

    def table(
        self, name: str, *columns: str, required: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table's key, ``columns`` and ``required`` columns, deduplicated by key.

        Rows with a null in a ``required`` column are dropped. All columns are returned if none are specified.
        """
        schema = TABLE_SCHEMAS[name]
        return _deduplicate(
            self.raw(name),
            schema.key,
            [*columns, *required] or list(schema.columns),
            required,
        )

    def history(self, *columns: str, required: Sequence[str] = ()) -> DataFrame:
        """Read the labelled days, deduplicated."""
        return self.table("demand_history", *columns, required=required)

    def future(self, *columns: str, required: Sequence[str] = ()) -> DataFrame:
        """Read the days to forecast, deduplicated."""
        return self.table("demand_future", *columns, required=required)

    def raw_days(self) -> DataFrame:
        """Union both demand tables by column name with an ``is_future`` flag, keeping duplicates."""
        return union_all(
            self.raw("demand_history").withColumn("is_future", lit(False)),
            self.raw("demand_future").withColumn("is_future", lit(True)),
        )

    def days(self, *columns: str, required: Sequence[str] = ()) -> DataFrame:
        """Return the deduplicated union of both demand tables. Measures are null on future days."""
        return _deduplicate(
            self.raw_days(), DAY_KEY, ["is_future", *columns, *required], required
        )

    def days_by_series(self, *columns: str) -> DataFrame:
        """Return :meth:`days` repartitioned by series. The partition count scales with the row count."""
        return _deduplicate_by_series(self.raw_days(), ["is_future", *columns])

    def history_by_series(self, *columns: str) -> DataFrame:
        """Return :meth:`history` repartitioned by series, as in :meth:`days_by_series`."""
        return _deduplicate_by_series(self.raw("demand_history"), columns)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name].columns))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file source accepts a single file only through a glob pattern; this one matches a file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times, and the session's cutoff dates."""
        file_hash = xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        file_hashes = union_all(
            *(self.raw(name).select(file_hash.alias("file")) for name in names)
        ).distinct()
        return f"{file_hashes.agg(bit_xor('file')).first()[0]} {train_end()} {history_end()}"

    def check(self, *names: str) -> None:
        """Raise :class:`InputError` for missing columns, type mismatches or nulls in non-nullable columns."""
        errors = [error for name in names for error in self._type_problems(name)]
        if not errors:
            null_errors = union_all(*map(self._null_problems, names)).distinct()
            errors = sorted(row.problem for row in null_errors.collect())
        if errors:
            raise InputError("; ".join(errors))

    def _type_problems(self, name: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        return [
            f"{name}.{column} should be {sql_type} but is {actual_types.get(column, 'absent')}"
            for column, sql_type in TABLE_SCHEMAS[name].columns.items()
            if actual_types.get(column) != sql_type
        ]

    def _null_problems(self, name: str) -> DataFrame:
        """Return one message per not-null violation. Parquet statistics let the scan skip row groups without nulls."""
        schema = TABLE_SCHEMAS[name]
        is_null = {column: isnull(column) for column in (*schema.key, *schema.filled)}
        messages = array(
            *(
                when(condition, f"{name}.{column} has nulls")
                for column, condition in is_null.items()
            )
        )
        invalid_df = self.raw(name).filter(
            reduce(lambda left, right: left | right, is_null.values())
        )
        return invalid_df.select(explode(array_compact(messages)).alias("problem"))


def series_partition_count(spark: SparkSession, n_days: int) -> int:
    """Return the partition count for ``n_days`` raw rows: a multiple of the core count that bounds task size."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (n_days // (cores * PARTITION_DAYS) + 1)


def _deduplicate(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    selected_columns = {*key, *columns}
    valid_df = drop_incomplete(df, required).select(
        *sorted(selected_columns, key=df.columns.index)
    )
    return valid_df.dropDuplicates(list(key))


def _deduplicate_by_series(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate and repartition by series, in a single shuffle unless an initial count finds skew from duplicates."""
    n_rows, max_series_rows = (
        days.groupBy(SERIES)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    n_partitions = series_partition_count(days.sparkSession, n_rows)
    if max_series_rows > PARTITION_DAYS:
        return _deduplicate(days, DAY_KEY, columns, ()).repartition(
            n_partitions, SERIES
        )
    partitioned = days.select(
        *sorted({*DAY_KEY, *columns}, key=days.columns.index)
    ).repartition(n_partitions, SERIES)
    is_duplicate = (
        lag(struct(DATE)).over(ordered_series_window()).eqNullSafe(struct(DATE))
    )
    return (
        partitioned.withColumn("_is_copy", is_duplicate)
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )
