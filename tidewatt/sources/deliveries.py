"""Parse delivered CSV text into typed rows.

Deliveries arrive as one row per file. Each file has its own header, and its lines are numbered by position. Spark's
CSV reader supports neither, so the text is split with column expressions. Every data line is returned, with a
rejection ``reason`` that is null for valid lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    create_map,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    zip_with,
)

from tidewatt.conventions import DATE, QUANTILES, SERIES
from tidewatt.functions.calendar import future_date_at_position, parse_date
from tidewatt.operators.groups import join_groups
from tidewatt.sources.csv_files import MISSING
from tidewatt.sources.schemas import DAILY_VALUES
from tidewatt.sources.workspace import Scratch

# Header names in daily extracts that differ from our column names by more than case and dots.
HEADER_ALIASES = {
    "date": DATE,
    "load": "load_mw",
    "temp": "temp_k",
    "year": "cal_year",
    "month": "cal_month",
}
# Aliases for the additional columns in test and policy files.
OTHER_ALIASES = {
    "id": "line_no",
    "usage": "usage_set",
    "governmentresponseindex_average": "government_response_index",
    "containmenthealthindex_average": "containment_health_index",
}

# Positional fields for each kind of forecast file. Without a date field, the date is derived from the line number.
IGNORED = "-"
FORECAST_FIELDS = {
    "forest": ["forest"],
    "additive": [IGNORED, "additive"],
    "boosted": ["boosted", DATE],
    "quantile": [IGNORED, *QUANTILES],
}

FILE_COLUMNS = ["file_id", SERIES, "file_kind", "received_at"]
_LINE_COLUMNS = [*FILE_COLUMNS, "line_no", "line_text"]
_HEADER_COLLISION_REASON = "header names collide"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def parse_daily(files: DataFrame) -> DataFrame:
    """Parse daily extracts into one row per line, with ``obs_date``, all daily values and ``reason``.

    Columns are matched by header name. Unknown columns are ignored and missing columns are null.
    """
    files_with_headers = (
        _split_lines(files.filter(col("file_kind") == "daily"))
        .withColumn("header", _parse_header(get("lines", 0), HEADER_ALIASES))
        .withColumns(
            {
                "width": size("header"),
                "collides": size(array_distinct("header")) < size("header"),
                "date_place": _column_index("header", lit(DATE)),
                "places": transform(
                    lit(list(DAILY_VALUES)), lambda name: _column_index("header", name)
                ),
            }
        )
    )
    is_integer = lit([sql_type == "int" for sql_type in DAILY_VALUES.values()])
    lines = (
        _explode_data_lines(
            files_with_headers, "width", "collides", "date_place", "places"
        )
        .withColumn(DATE, parse_date(get("fields", "date_place")))
        .withColumn(
            "texts",
            transform("places", lambda index: _null_if_missing(get("fields", index))),
        )
        .withColumn(
            "numbers",
            transform(
                "texts",
                lambda text, i: when(is_integer[i], _parse_integer(text)).otherwise(
                    _parse_decimal(text)
                ),
            ),
        )
    )
    values = [
        col("numbers")[position].cast(sql_type).alias(name)
        for position, (name, sql_type) in enumerate(DAILY_VALUES.items())
    ]
    reason = when(col("collides"), _HEADER_COLLISION_REASON).otherwise(
        _rejection_reason()
    )
    return lines.select(*_LINE_COLUMNS, DATE, *values, reason.alias("reason"))


def parse_forecasts(files: DataFrame) -> DataFrame:
    """Parse forecast files into one row per line, with ``obs_date``, a ``forecasts`` array and ``reason``."""
    layouts = create_map(
        *(lit(item) for pair in FORECAST_FIELDS.items() for item in pair)
    )
    files_with_layouts = (
        _split_lines(files.filter(col("file_kind").isin(*FORECAST_FIELDS)))
        .withColumn("layout", layouts[col("file_kind")])
        .withColumn("model_name", array_except("layout", lit([IGNORED, DATE])))
        .withColumns(
            {
                "width": size("layout"),
                "date_place": _column_index("layout", lit(DATE)),
                "places": transform(
                    "model_name", lambda name: _column_index("layout", name)
                ),
            }
        )
    )
    parsed_date = parse_date(get("fields", "date_place"))
    lines = (
        _explode_data_lines(
            files_with_layouts, "model_name", "width", "date_place", "places"
        )
        .withColumn(
            DATE,
            when(col("date_place") >= 0, parsed_date).otherwise(
                future_date_at_position("line_no")
            ),
        )
        .withColumn(
            "texts",
            transform("places", lambda index: _null_if_missing(get("fields", index))),
        )
        .withColumn("numbers", transform("texts", _parse_decimal))
    )
    forecasts = arrays_zip("model_name", col("numbers").alias("forecast"))
    return lines.select(
        *_LINE_COLUMNS,
        DATE,
        forecasts.alias("forecasts"),
        _rejection_reason().alias("reason")
    )


def parse_csv_files(
    path: str,
    columns: Mapping[str, str],
    default_ids: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Parse CSV files of any size into typed ``columns``, using the header and value rules of :func:`parse_daily`.

    Returns ``file``, the parsed columns, ``reason`` and, for invalid lines, ``line_text``. ``default_ids`` supplies ID
    column values for files that lack those columns. Lines that repeat their file's header are skipped.
    """
    defaults = lit([default_ids.get(name) for name in columns]).cast("array<string>")
    raw_values = zip_with(
        "places",
        defaults,
        lambda i, default: _null_if_missing(coalesce(get("fields", i), default)),
    )
    values = {
        name: _parse_as_type(col("texts")[i], sql_type)
        for i, (name, sql_type) in enumerate(columns.items())
    }
    missing_ids = [
        when(isnull(name), "missing id") for name in default_ids if name in columns
    ]
    return (
        _read_lines_with_header_info(path, list(columns), scratch)
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumn("texts", raw_values)
        .withColumns(values)
        .withColumn(
            "numbers", array(*(when(isnotnull(name), True) for name in columns))
        )
        .withColumn(
            "reason",
            coalesce(
                when(col("collides"), _HEADER_COLLISION_REASON),
                _rejection_reason(),
                *missing_ids
            ),
        )
        .select(
            "file",
            *columns,
            "reason",
            when(isnotnull("reason"), col("line_text")).alias("line_text")
        )
    )


def reject_unknown(files: DataFrame) -> DataFrame:
    """Return the lines of files with an unknown ``file_kind``, all marked as invalid."""
    unknown = files.filter(~col("file_kind").isin("daily", *FORECAST_FIELDS))
    return _explode_data_lines(_split_lines(unknown)).select(
        *_LINE_COLUMNS, lit("unknown kind of file").alias("reason")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines.filter(isnull("reason")).drop("line_text", "reason")


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines to quarantine, with the columns needed to locate and fix them."""
    return lines.filter(isnotnull("reason")).select(
        "file_id", SERIES, "line_no", "line_text", "reason"
    )


def _read_lines_with_header_info(
    path: str, columns: list[str], scratch: Scratch
) -> DataFrame:
    """Read each file's data lines, with its header's field count (``width``) and column indices (``places``)."""
    value = col("value")
    without_bom = when(value.startswith("\ufeff"), substr(value, lit(2))).otherwise(
        value
    )
    stripped = when(
        value.endswith("\r"), left(without_bom, length(without_bom) - 1)
    ).otherwise(without_bom)
    text = stripped.alias("line_text")
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    raw = scratch.spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"), text, position
    )
    lines = raw.filter(col("line_text") != "")
    first_lines = lines.groupBy("file").agg(
        min_by("line_text", "place").alias("header_text")
    )
    headers = first_lines.withColumn(
        "header", _parse_header(col("header_text"), HEADER_ALIASES | OTHER_ALIASES)
    )
    layouts = headers.select(
        "file",
        "header_text",
        size("header").alias("width"),
        (size(array_distinct("header")) < size("header")).alias("collides"),
        transform(lit(columns), lambda name: _column_index("header", name)).alias(
            "places"
        ),
    )
    return join_groups(lines.drop("place"), scratch.store(layouts), ["file"]).filter(
        "line_text <> header_text"
    )


def _split_lines(files: DataFrame) -> DataFrame:
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    return files.select(
        *FILE_COLUMNS, array_remove(split(text, r"\r?\n"), "").alias("lines")
    )


def _explode_data_lines(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode files into one row per data line, split into ``fields``. The header is line 0 and is dropped."""
    lines = files.select(
        *FILE_COLUMNS, *extra_columns, posexplode("lines").alias("line_no", "line_text")
    )
    return lines.filter(col("line_no") > 0).withColumn(
        "fields", _split_fields(col("line_text"))
    )


def _split_fields(line: Column) -> Column:
    fields = split(line, ",")
    unquoted = transform(
        fields, lambda field: regexp_replace(trim(field), r'(?s)\A"(.*)"\z', "$1")
    )
    return when(line.contains('"') | line.contains(" "), unquoted).otherwise(fields)


def _parse_header(line: Column, aliases: Mapping[str, str]) -> Column:
    alias_map = create_map(*(lit(name) for pair in aliases.items() for name in pair))
    normalized = transform(
        _split_fields(line), lambda name: translate(lower(name), ".", "_")
    )
    return transform(
        normalized, lambda name: coalesce(try_element_at(alias_map, name), name)
    )


def _column_index(header_column: str, name: Column) -> Column:
    """Return the zero-based index of ``name`` in the header, or -1 if it is not found."""
    return (array_position(header_column, name) - 1).cast("int")


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin("", MISSING), text)


def _parse_decimal(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int").cast("double"))


def _parse_as_type(text: Column, sql_type: str) -> Column:
    if sql_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))
    return {"date": parse_date, "double": _parse_decimal, "string": lambda x: x}[
        sql_type
    ](text)


def _rejection_reason() -> Column:
    has_parse_error = size(array_compact("numbers")) < size(array_compact("texts"))
    return (
        when(size("fields") != col("width"), "wrong number of fields")
        .when(isnull(DATE), "invalid date")
        .when(has_parse_error, "invalid number")
    )
