"""Test helpers for building small inputs and comparing results."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidewatt import sqlfiles
from tidewatt.sources.schemas import TABLE_SCHEMAS
from tidewatt.sources.tables import records_to_dataframe

KEY = ["series_id", "obs_date"]
FIRST_DAY = date(2020, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=int(offset))


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema string."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return records_to_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_panel(
    spark: SparkSession,
    series: Mapping[int, Sequence[float | None] | Mapping[int, float]],
) -> DataFrame:
    """Create a panel with value column ``x``. Each series lists consecutive daily values or maps day offsets to values."""
    rows = [
        (series_id, day(offset), None if value is None else float(value))
        for series_id, values in series.items()
        for offset, value in (
            values.items() if isinstance(values, Mapping) else enumerate(values)
        )
    ]
    return create_df(spark, rows[::-1], "series_id bigint, obs_date date, x double")


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect one column of a panel, sorted by series and date."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: (row.series_id, row.obs_date))
    ]


def to_sorted_pandas(
    df: DataFrame, key_columns: Sequence[str] = tuple(KEY)
) -> pd.DataFrame:
    """Convert to pandas, sort by ``key_columns`` and assert that the key is unique."""
    result = df.toArrow().to_pandas().sort_values(list(key_columns), ignore_index=True)
    assert not result.duplicated(list(key_columns)).any()
    return result


def write_table(
    path: Path, table_name: str, rows: pd.DataFrame | Sequence[Mapping]
) -> None:
    """Write rows to a single Parquet file using the schema of the named input table."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_SCHEMAS[table_name].columns.items()
        }
    )
    if isinstance(rows, pd.DataFrame):
        table = pa.Table.from_pandas(rows, schema, preserve_index=False)
    else:
        table = pa.Table.from_pylist(list(rows), schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def run_sql(input_dir: str | Path, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def run_named_statement(input_dir: str | Path, name: str) -> pa.Table:
    """Run one of the library's SQL statements by name in DuckDB."""
    return run_sql(input_dir, sqlfiles.statement(name))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles must be within ``tolerance`` and not NaN."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null(nan_is_null=True))
            ), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches(
    actual: pa.Table, expected: pd.DataFrame, tolerance: float = 1e-7
) -> None:
    """Like :func:`assert_same_table`, but compare against a non-empty pandas DataFrame."""
    assert actual.column_names == list(expected.columns) and len(expected)
    nullable_schema = pa.schema([(field.name, field.type) for field in actual.schema])
    assert_same_table(
        actual,
        pa.Table.from_pandas(expected, nullable_schema, preserve_index=False),
        tolerance,
    )
