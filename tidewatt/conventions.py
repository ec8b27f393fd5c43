"""Column names, cutoff dates and quantile levels shared by all jobs."""

from datetime import date

SERIES = "series_id"
AREA = "area_id"
DATE = "obs_date"
TARGET = "net_demand"
DAY_KEY = [SERIES, DATE]

# Models are validated on the year after TRAIN_END and forecast the days after HISTORY_END.
# Override these per session with spark.tidewatt.trainEnd and spark.tidewatt.historyEnd.
TRAIN_END = date(2021, 9, 1)
HISTORY_END = date(2022, 9, 1)

# The sequence model has a one-year lookback, so no ensemble covers a series' first year.
WARMUP_DAYS = 366

# Published forecasts are scored at this quantile: under-forecasting costs four times as much as over-forecasting.
SCORED_LEVEL = 0.8

# Quantile forecast columns and their levels.
QUANTILE_LEVELS = {
    "q0": 0.02,
    "q1": 0.1,
    "q2": 0.25,
    "q3": 0.5,
    "q4": 0.75,
    "q5": 0.9,
    "q6": 0.98,
}
QUANTILES = list(QUANTILE_LEVELS)

# Losses within this tolerance are treated as tied, so floating-point summation order never affects the ranking.
TIE_TOLERANCE = 1e-9

# Metadata key on the series column that holds the bucket count of the underlying stored panel.
BUCKETS = "buckets"
