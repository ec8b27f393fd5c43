"""Schema definitions for all input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from tidewatt.conventions import AREA, DATE, QUANTILES, SERIES, TARGET

COMPONENTS = ["load_mw", "solar_power", "wind_power"]
MEASURES = [TARGET, *COMPONENTS]

# Each measure has 1-day and 7-day lag columns, named <prefix>_1 and <prefix>_7.
LAG_PREFIXES = {
    TARGET: "net_demand",
    "load_mw": "load",
    "solar_power": "solar_power",
    "wind_power": "wind_power",
}
LAG_DAYS = (1, 7)
LAGS = [f"{prefix}_{days}" for prefix in LAG_PREFIXES.values() for days in LAG_DAYS]

TEMPERATURES = [
    "temp_k",
    "temp_s95",
    "temp_s99",
    "temp_s95_min",
    "temp_s95_max",
    "temp_s99_min",
    "temp_s99_max",
]
WEATHER = [*TEMPERATURES, "wind", "wind_weighted", "nebulosity", "nebulosity_weighted"]

BANK_HOLIDAY_FLAGS = ["bh_before", "bh", "bh_after"]
SEASON_FLAGS = ["dls", "summer_break", "christmas_break"]
SCHOOL_HOLIDAY_FLAGS = ["holiday", "holiday_zone_a", "holiday_zone_b", "holiday_zone_c"]
DAY_FLAGS = [*BANK_HOLIDAY_FLAGS, *SEASON_FLAGS, *SCHOOL_HOLIDAY_FLAGS]

POLICY_INDICES = ["government_response_index", "containment_health_index"]


def columns_of_type(names: Iterable[str], sql_type: str) -> dict[str, str]:
    """Map each column name to the given SQL type."""
    return dict.fromkeys(names, sql_type)


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


DAILY_VALUES = {
    **columns_of_type([*MEASURES, *LAGS, *WEATHER, "toy"], "double"),
    **columns_of_type(
        ["cal_year", "cal_month", "weekdays", *DAY_FLAGS, "bh_holiday"], "int"
    ),
}
# Columns that are available before a day's measures are observed.
COVARIATES = {
    name: sql_type for name, sql_type in DAILY_VALUES.items() if name not in MEASURES
}


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, deduplication key and additional non-nullable columns (``filled``)."""

    columns: dict[str, str]
    key: tuple[str, ...]
    filled: tuple[str, ...] = ()


_DAY_COLUMNS = {SERIES: "bigint", DATE: "date"}
_DEMAND_DAY_COLUMNS = {SERIES: "bigint", AREA: "bigint", DATE: "date"}
_DEMAND_REQUIRED_COLUMNS = (AREA, "toy", "cal_year", "cal_month", "weekdays")

TABLE_SCHEMAS = {
    "demand_history": TableSchema(
        _DEMAND_DAY_COLUMNS | DAILY_VALUES, (SERIES, DATE), _DEMAND_REQUIRED_COLUMNS
    ),
    "demand_future": TableSchema(
        _DEMAND_DAY_COLUMNS | COVARIATES | {"line_no": "int", "usage_set": "string"},
        (SERIES, DATE),
        (*_DEMAND_REQUIRED_COLUMNS, "line_no", "usage_set"),
    ),
    "policy_indices": TableSchema(
        {DATE: "date"} | columns_of_type(POLICY_INDICES, "double"), (DATE,)
    ),
    "grid_areas": TableSchema(
        {AREA: "bigint", "area_name": "string"}, (AREA,), ("area_name",)
    ),
    "submission_template": TableSchema(
        {SERIES: "bigint", "line_no": "int", TARGET: "double"}, (SERIES, "line_no")
    ),
    "preds_forest": TableSchema(
        {
            SERIES: "bigint",
            "split_name": "string",
            "line_no": "int",
            "forest": "double",
        },
        (SERIES, "split_name", "line_no"),
    ),
    "preds_additive": TableSchema(
        _DAY_COLUMNS | {"additive": "double"}, (SERIES, DATE)
    ),
    "preds_boosted": TableSchema(_DAY_COLUMNS | {"boosted": "double"}, (SERIES, DATE)),
    "preds_quantile": TableSchema(
        _DAY_COLUMNS | columns_of_type(QUANTILES, "double"), (SERIES, DATE)
    ),
    "demand_feed": TableSchema(
        {"message_id": "bigint"}
        | _DAY_COLUMNS
        | {"received_at": "timestamp_ntz"}
        | columns_of_type(MEASURES, "double"),
        ("message_id",),
        ("received_at",),
    ),
    "inbox_files": TableSchema(
        {
            "file_id": "bigint",
            SERIES: "bigint",
            "file_kind": "string",
            "received_at": "timestamp_ntz",
            "csv_text": "string",
        },
        ("file_id",),
        (SERIES, "file_kind", "received_at"),
    ),
}
