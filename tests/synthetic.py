"""Generate a small synthetic test panel with known effects and many edge cases.

Demand rises in cold weather, falls with wind and sunshine and at weekends, and drops by 5% after ``HISTORY_END``.
The solar coefficient increases over time in the first series only.
"""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd

from tests.support import KEY, write_table
from tidewatt.conventions import HISTORY_END, QUANTILES
from tidewatt.sources.schemas import (
    COVARIATES,
    DAILY_VALUES,
    DAY_FLAGS,
    LAG_PREFIXES,
    LAGS,
    MEASURES,
    WEATHER,
)

GROWING_SOLAR, STEADY, NO_SOLAR, OLD, CONSTANT, TWO_DAYS, UNLABELLED, NEW = range(
    5_000_000_001, 5_000_000_009
)
LAST_DAY = date(2022, 11, 15)

# Each entry is (series ID, area ID, size in MW, start date, end date).
_SERIES = [
    (GROWING_SOLAR, 1, 3000, date(2019, 5, 1), LAST_DAY),
    (STEADY, 1, 800, date(2019, 6, 1), LAST_DAY),
    (NO_SOLAR, 2, 1500, date(2020, 8, 1), date(2022, 10, 31)),
    (OLD, 2, 500, date(2016, 11, 1), date(2018, 2, 1)),
    (CONSTANT, 3, 100, date(2021, 7, 1), date(2022, 9, 10)),
    (TWO_DAYS, 99, 200, date(2022, 8, 31), date(2022, 9, 3)),
    (UNLABELLED, 4, 200, date(2022, 8, 22), HISTORY_END),
    (NEW, 1, 900, date(2022, 9, 2), date(2022, 9, 30)),
]


def write_inputs(input_dir: Path, tables_by_name: Mapping[str, pd.DataFrame]) -> str:
    """Write each table to ``input_dir`` as Parquet and return the directory path."""
    for name, df in tables_by_name.items():
        write_table(input_dir / f"{name}.parquet", name, df)
    return str(input_dir)


def tables() -> dict[str, pd.DataFrame]:
    """Generate all input tables. The history and feed are skewed: one day accounts for a third of the rows in each."""
    rng = np.random.default_rng(7)
    ground_truth = pd.concat(
        [_generate_series(rng, *spec) for spec in _SERIES], ignore_index=True
    )
    observed = _inject_data_errors(
        rng, ground_truth, [*MEASURES, *LAGS, *WEATHER, *DAY_FLAGS, "bh_holiday"]
    )
    history = observed[observed.obs_date <= HISTORY_END]
    future = observed[observed.obs_date > HISTORY_END]
    forecasts = _forecasts(rng, ground_truth)
    policy_dates = pd.date_range("2020-01-01", "2022-10-01").date[::2]
    return {
        "demand_history": pd.concat(
            [history, history.iloc[[100] * (len(history) // 2)]]
        ),
        "demand_future": future[[*KEY, "area_id", *COVARIATES, "line_no", "usage_set"]],
        "policy_indices": pd.DataFrame(
            {
                "obs_date": policy_dates,
                "government_response_index": rng.uniform(
                    0, 80, len(policy_dates)
                ).round(2),
                "containment_health_index": np.where(
                    rng.random(len(policy_dates)) < 0.1, np.nan, 50.0
                ),
            }
        ),
        "grid_areas": pd.DataFrame(
            {
                "area_id": range(1, 6),
                "area_name": ["Côte Est", "Nord", "Sud", "Île", "Vide"],
            }
        ),
        "submission_template": ground_truth.loc[
            ground_truth.line_no > 0, ["series_id", "line_no"]
        ].assign(net_demand=-1.0),
        "preds_forest": _inject_data_errors(rng, forecasts, ["forest"]),
        "preds_additive": _inject_data_errors(rng, forecasts, ["additive"]),
        "preds_boosted": _inject_data_errors(
            rng, forecasts[forecasts.series_id != OLD], ["boosted"]
        ),
        "preds_quantile": _inject_data_errors(
            rng, forecasts[forecasts.position > 366], QUANTILES
        ),
        "demand_feed": _generate_feed(rng, ground_truth[ground_truth.line_no > 0]),
        "inbox_files": _generate_inbox(ground_truth),
    }


def _generate_series(
    rng: np.random.Generator,
    series_id: int,
    area_id: int,
    size_mw: int,
    start: date,
    end: date,
):
    dates = pd.date_range(start - timedelta(days=7), end)
    n = len(dates)
    seasonality = np.cos(2 * np.pi * (dates.dayofyear.to_numpy() - 15) / 365)
    df = pd.DataFrame(
        {"series_id": series_id, "area_id": area_id, "obs_date": dates.date}
    )
    df["temp_k"] = (
        285 - 8 * seasonality + 5 * pd.Series(rng.normal(size=n)).ewm(alpha=0.4).mean()
    ).round(2)
    for name, alpha in (("temp_s95", 0.5), ("temp_s99", 0.2)):
        df[name] = df.temp_k.ewm(alpha=alpha).mean().round(1)
        df[f"{name}_min"], df[f"{name}_max"] = df[name] - rng.random(n), df[
            name
        ] + rng.random(n)
    df["wind"] = np.maximum(rng.normal(4, 1.8, n), 0).round(2)
    df["wind_weighted"] = (df.wind * rng.uniform(1, 1.2, n) + 0.1).round(2)
    df["nebulosity"] = rng.uniform(55, 98, n).round(1)
    df["nebulosity_weighted"] = (df.nebulosity + rng.normal(size=n)).round(1)

    df["toy"] = (dates.dayofyear - 0.5) / (365 + dates.is_leap_year)
    df["cal_year"], df["cal_month"], df["weekdays"] = (
        dates.year,
        dates.month,
        dates.weekday,
    )
    for flag in DAY_FLAGS:
        df[flag] = (rng.random(n) < 0.08).astype(int)
    df["holiday_zone_c"] = 0
    df["bh_holiday"] = 10 * df.bh + df.holiday

    heating_effect = 0.03 * np.maximum(288.15 - df.temp_k, 0)
    calendar_factor = (
        np.where(df.obs_date > HISTORY_END, 0.95, 1.0)
        - 0.15 * (df.weekdays >= 5)
        - 0.1 * df.bh
    )
    solar_coef = {GROWING_SOLAR: np.linspace(0, 0.01, n), NO_SOLAR: 0}.get(
        series_id, 0.002
    )
    df["load_mw"] = (
        size_mw * (calendar_factor + heating_effect + rng.normal(0, 0.015, n))
    ).round()
    df["solar_power"] = (size_mw * solar_coef * (100 - df.nebulosity)).round()
    df["wind_power"] = (size_mw * (0.2 if series_id == OLD else 0.03) * df.wind).round()
    df["net_demand"] = (
        100.1 if series_id == CONSTANT else df.load_mw - df.solar_power - df.wind_power
    )
    for column, prefix in LAG_PREFIXES.items():
        df[f"{prefix}_1"], df[f"{prefix}_7"] = df[column].shift(1), df[column].shift(7)
    if series_id == UNLABELLED:
        df["net_demand"] = np.nan
    df.loc[df.cal_year == 2016, "nebulosity"] = 40.0
    df["line_no"] = (dates - pd.Timestamp(HISTORY_END)).days
    df["usage_set"] = np.where(df.line_no % 3 == 0, "Public", "Private")
    return df[7:].assign(position=np.arange(1, n - 6), size=size_mw)


def _inject_data_errors(
    rng: np.random.Generator, df: pd.DataFrame, nullable_cols: list[str]
) -> pd.DataFrame:
    """Randomly drop rows, null out values and add duplicates, then randomize the row order."""
    sampled = df[(rng.random(len(df)) > 0.005) | (df.series_id == TWO_DAYS)].copy()
    sampled[nullable_cols] = sampled[nullable_cols].mask(
        rng.random((len(sampled), len(nullable_cols))) < 0.002
    )
    return pd.concat([sampled, sampled.sample(frac=0.02, random_state=rng)]).sample(
        frac=1, random_state=rng
    )


def _forecasts(rng: np.random.Generator, ground_truth: pd.DataFrame) -> pd.DataFrame:
    """Generate noisy forecasts. The additive forecast has a wind-dependent bias but is exact for the constant series."""
    df, n = ground_truth.copy(), len(ground_truth)
    actual = df.net_demand.fillna(0)
    scale = df["size"] * 0.02
    additive_error = (scale * (rng.normal(size=n) + 0.3 * (df.wind - 4))).round(2)
    df["additive"] = actual + additive_error.where(df.series_id != CONSTANT, 0)
    df["boosted"] = (actual + scale * rng.normal(0.5, 1.2, n)).round(2)
    df["forest"] = (actual + scale * rng.normal(0, 1.5, n)).round(2)
    median = actual + scale * rng.normal(size=n)
    for name, z in zip(
        QUANTILES, (-2.05, -1.28, -0.67, 0, 0.67, 1.28, 2.05), strict=True
    ):
        df[name] = (median + scale * (z + rng.normal(0, 0.25, n))).round()
    df["split_name"] = np.select(
        [df.series_id == OLD, df.line_no > 0], ["holdout", "test"], "train"
    )
    df["line_no"] = df.line_no.where(df.line_no > 0, df.position)
    return df


def _generate_feed(rng: np.random.Generator, future: pd.DataFrame) -> pd.DataFrame:
    """Generate readings arriving early, on time, exactly at the deadline or weeks late; some are revised, duplicated or invalid."""
    messages = pd.concat(
        [
            future.sample(frac=0.95, random_state=rng),
            future.sample(frac=0.5, random_state=rng),
        ]
    )
    messages = pd.concat(
        [messages, future.iloc[[20] * (len(messages) // 2)]], ignore_index=True
    )
    delay_hours = rng.choice([-5, 22, 26.5, 30, 31, 50, 71.99, 72, 400], len(messages))
    messages["received_at"] = pd.to_datetime(messages.obs_date) + pd.to_timedelta(
        (delay_hours * 3600).round(), unit="s"
    )
    messages["message_id"] = 8_000_000_000_000 + rng.permutation(len(messages))
    messages["net_demand"] += rng.integers(-5, 6, len(messages))
    messages["series_id"] = messages.series_id.astype("Int64")
    for column in [*KEY, *MEASURES]:
        messages.loc[rng.random(len(messages)) < 0.01, column] = None
    return pd.concat([messages, messages.sample(frac=0.05, random_state=rng)]).sample(
        frac=1, random_state=rng
    )


def _generate_inbox(ground_truth: pd.DataFrame) -> pd.DataFrame:
    """Generate the table of incoming CSV files, including deliberately malformed ones."""
    restated = ground_truth[ground_truth.series_id == STEADY].iloc[200:230][
        ["obs_date", *DAILY_VALUES]
    ]
    extract = restated.rename(
        columns={"obs_date": "Date", "load_mw": "Load", "load_1": "Load.1"}
    ).to_csv(index=False)
    files = [
        (STEADY, "daily", 1, extract),
        (
            STEADY,
            "daily",
            2,
            '\ufeff"Date",NET_DEMAND,Note,BH\r\n\r\n2019-12-20, "7e2" ,révisé,1\r\n2019-12-20,NA,x,',
        ),
        (
            STEADY,
            "daily",
            2,
            "Date,Net_demand\n2019-12-21,5\n2012-01-01,.5\n2019-02-30,1\n2019-12-22\n2019-12-23,x\n",
        ),
        (
            NEW,
            "daily",
            0,
            "Year,Date\n2020.0,2020-01-01\n9999999999,2020-01-02\n2020,2020-1-3\n2020,\n2020,2020-01-05",
        ),
        (STEADY, "daily", 3, "Date,Load.1,load_1\n2019-12-20,1,2\n"),
        (STEADY, "daily", 3, "Net_demand\n1\n"),
        (STEADY, "daily", 3, None),
        (STEADY, "forest", 1, "predictions_test\n1.5\n\n2,3\n   \nInfinity\n1e999\n-4"),
        (STEADY, "forest", 1, "predictions_test\n7\n"),
        (NO_SOLAR, "additive", 1, "Id,Net_demand\r\n9,10\r\nx,NA\r\n3\r\n4,12d\r\n"),
        (
            NO_SOLAR,
            "boosted",
            2,
            "xgb,Date\n1,2022-09-05\n2,2022-09-05\n3,05/09/2022\n,2024-01-01\n4,2024-01-02",
        ),
        (NO_SOLAR, "boosted", 1, "xgb,Date\n5,2022-09-05\n"),
        (
            NEW,
            "quantile",
            1,
            ",q0,q1,q2,q3,q4,q5,q6\nsoon,1,2,3,,5,6,7\n2022-09-03,1,2,3\n,1,2,3,4,5,6,NaN\n",
        ),
        (NEW, "quantile", 1, ""),
        (NEW, "additive", 1, "Id,Net_demand\n"),
        (NEW, "Daily", 1, "Date\n2020-01-01\n"),
    ]
    return pd.DataFrame(
        [
            (file_id, series_id, file_kind, datetime(2022, 12, 1, hour), csv_text)
            for file_id, (series_id, file_kind, hour, csv_text) in enumerate(files, 1)
        ],
        columns=["file_id", "series_id", "file_kind", "received_at", "csv_text"],
    )
