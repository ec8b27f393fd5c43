"""Acceptance checks for fitted or approximate results that have no exact expected value.

Each function named after a job takes that job's result as a pandas DataFrame, and the input folder.
"""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    TERMS,
    query_panel,
    iter_kalman_designs,
    pinball,
    root_mean_square,
    reference_kalman_filter,
    reference_rts_smoother,
)
from tests.support import KEY
from tidewatt.conventions import HISTORY_END, QUANTILE_LEVELS, QUANTILES, TRAIN_END

BASE_INPUTS = [
    "bh_holiday",
    "bh",
    "temp_k",
    "temp_s99",
    "load_1",
    "load_7",
    "wind",
    "nebulosity",
    "net_demand_1",
]
ADAPTIVE_INPUTS = [*BASE_INPUTS, "temp_s99_max", "wind_weighted_ratio"]
STACK_INPUTS = ["dayofyear_scaled", "year_scaled", "q0", "additive"]


def load_actuals(folder: str) -> pd.DataFrame:
    """Load the feature rows with ``actual`` and ``position``. Future actuals come from the next day's lag."""
    days = query_panel(folder, "prepare_features")
    by_series = days.assign(stamp=pd.to_datetime(days.obs_date)).groupby("series_id")
    next_day_lag = by_series.net_demand_1.shift(-1).where(
        by_series.stamp.diff(-1).dt.days == -1
    )
    is_future = days.obs_date > HISTORY_END
    return days.assign(
        is_future=is_future,
        actual=days.net_demand.mask(is_future, next_day_lag),
        position=by_series.cumcount(),
        varies=by_series.net_demand.transform("nunique") > 1,
    )


def load_additive_days(
    folder: str, input_cols: list[str], train_end=HISTORY_END
) -> pd.DataFrame:
    """Load rows with no null inputs, for series with at least 730 such labelled rows through ``train_end``."""
    days = load_actuals(folder).dropna(subset=input_cols)
    is_training = days.net_demand.notna() & (days.obs_date <= train_end)
    return days[is_training.groupby(days.series_id).transform("sum") >= 730]


def validate_and_join(
    result: pd.DataFrame, expected_days: pd.DataFrame
) -> pd.DataFrame:
    """Join ``result`` to ``expected_days``, asserting that its floats are finite and the keys match one-to-one."""
    assert np.isfinite(result.select_dtypes(float)).all(axis=None)
    joined = result.merge(
        expected_days,
        on=[name for name in (*KEY, "is_future") if name in result],
        validate="1:1",
    )
    assert len(joined) == len(result) == len(expected_days)
    return joined


def error_ratio(days: pd.DataFrame, forecast: str = "forecast", loss=np.abs) -> float:
    """Return the forecast's loss relative to the naive previous-day baseline."""
    scored = days.dropna(subset=["actual", "net_demand_1"])
    return (
        loss(scored.actual - scored[forecast]).sum()
        / loss(scored.actual - scored.net_demand_1).sum()
    )


def forest_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(result, load_actuals(folder).query("varies"))
    assert error_ratio(days[~days.is_future]) < 0.5
    assert error_ratio(days[days.is_future]) < 1


def boosted_forecast(result: pd.DataFrame, folder: str) -> None:
    forest_forecast(result, folder)


def boosted_quantile_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(result, load_actuals(folder).query("varies"))
    history = days.dropna(subset="net_demand")
    assert (history.actual <= history.quantile_80).mean() == pytest.approx(
        0.8, abs=0.05
    )
    assert error_ratio(history, "quantile_80", pinball) < 0.5
    assert error_ratio(days[days.is_future], "quantile_80", pinball) < 1


def sequence_quantile_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(
        result, load_actuals(folder).query("varies and position >= 366")
    )
    assert (np.diff(days[QUANTILES]) >= 0).all()
    history = days.dropna(subset="net_demand")
    for name, level in QUANTILE_LEVELS.items():
        assert (history.actual <= history[name]).mean() == pytest.approx(level, abs=0.1)
    assert error_ratio(history, "q3") < 0.8
    assert error_ratio(days[days.is_future], "q3") < 1


def sequence_holdout(result: pd.DataFrame, folder: str) -> None:
    history = load_actuals(folder).query("not is_future")
    train_targets = (
        history[history.groupby("series_id").cumcount(ascending=False) >= 2]
        .groupby("series_id")
        .net_demand
    )
    eligible = (train_targets.size() >= 183) & (train_targets.nunique() > 1)
    expected = query_panel(folder, "naive_holdout").rename(
        columns={"forecast": "naive"}
    )
    columns = [*KEY, "step_no", "actual", "naive"]
    expected = expected.loc[expected.series_id.map(eligible), columns].reset_index(
        drop=True
    )
    pd.testing.assert_frame_equal(
        result[columns].sort_values(KEY, ignore_index=True), expected
    )
    assert (np.diff(result[QUANTILES]) >= 0).all()
    np.testing.assert_allclose(result.abs_error, (result.actual - result.q3).abs())
    assert result.abs_error.mean() < (result.actual - result.naive).abs().mean()
    if result.series_id.nunique() >= 50:
        scored = result.dropna(subset="actual")
        assert scored.actual.between(scored.q0, scored.q6).mean() >= 0.7
        assert scored.actual.between(scored.q2, scored.q4).mean() <= 0.8


def additive_validation(result: pd.DataFrame, folder: str) -> None:
    days = load_additive_days(folder, BASE_INPUTS, TRAIN_END).dropna(
        subset="net_demand"
    )
    validation = days[days.obs_date > TRAIN_END]
    scores = result.set_index("series_id").sort_index()
    naive_errors = (validation.actual - validation.net_demand_1).groupby(
        validation.series_id
    )
    assert scores.n_validation.to_dict() == naive_errors.size().to_dict()
    assert (
        scores.n_train + scores.n_validation
        == days.groupby("series_id").size()[scores.index]
    ).all()
    np.testing.assert_allclose(scores.naive_rmse, naive_errors.agg(root_mean_square))
    assert (
        (scores.cv_rmse < scores.naive_rmse)
        & (scores.validation_rmse < scores.naive_rmse)
    ).mean() >= 0.8
    assert (scores["shift"] / scores.cv_rmse).between(1, 2).all()
    assert (scores.validation_pinball > 0).all()


def additive_corrected_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(
        result, load_additive_days(folder, BASE_INPUTS).query("is_future")
    )
    np.testing.assert_allclose(days.forecast, days.base_forecast + days.correction)
    assert error_ratio(days) < 1


def additive_terms(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(result, load_additive_days(folder, BASE_INPUTS))
    term_cols = [name for name in result if name.startswith("term_")]
    np.testing.assert_allclose(
        days.forecast, days.intercept + days[term_cols].sum(axis=1)
    )
    for _, series in days.groupby("series_id"):
        training = series.dropna(subset="net_demand")
        np.testing.assert_allclose(series.intercept, training.actual.mean())
        np.testing.assert_allclose(training[term_cols].mean(), 0, atol=1e-6)
        assert error_ratio(training, loss=np.square) < 0.7**2
        assert (
            training[term_cols].std().max() < training.actual.std()
        ), "terms cancel each other out"
        for name in ("bh", "weekdays", "toy", "temp_k", "wind", "net_demand_1"):
            assert series.groupby(name)[f"term_{name}"].std(ddof=0).max() < 1e-7


def additive_summary(result: pd.DataFrame, folder: str) -> None:
    days = load_additive_days(folder, BASE_INPUTS).dropna(subset="net_demand")
    fits = result.set_index("series_id").sort_index()
    targets = days.groupby("series_id").actual
    naive_errors = (days.actual - days.net_demand_1).groupby(days.series_id)
    assert fits.n_rows.to_dict() == targets.size().to_dict()
    np.testing.assert_allclose(fits.total_ss, targets.var(ddof=0) * targets.size())
    np.testing.assert_allclose(fits.naive_rmse, naive_errors.agg(root_mean_square))
    np.testing.assert_allclose(fits.deviance_explained, 1 - fits.rss / fits.total_ss)
    np.testing.assert_allclose(
        fits.root_gcv, np.sqrt(fits.n_rows * fits.rss) / (fits.n_rows - fits.edf)
    )
    assert fits.edf.between(7, 230).all()
    assert (fits.root_gcv < 0.7 * fits.naive_rmse).all()


def additive_kalman_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(
        result, load_additive_days(folder, ADAPTIVE_INPUTS)
    ).sort_values(KEY)
    position = days.groupby("series_id").cumcount()
    assert (days.forecast[position == 0] == 0).all()
    assert error_ratio(days[(position >= 366) & ~days.is_future]) < 0.6
    assert error_ratio(days[days.is_future]) < 1


def additive_dynamic_forecast(result: pd.DataFrame, folder: str) -> None:
    days = validate_and_join(
        result, load_additive_days(folder, ADAPTIVE_INPUTS)
    ).sort_values(KEY)
    assert (days.forecast_sd > 0).all()
    post_burn_in = days[days.groupby("series_id").cumcount() >= 366].dropna(
        subset="net_demand"
    )
    assert error_ratio(post_burn_in) < 0.6
    assert (
        0.7
        <= (
            post_burn_in.actual
            <= post_burn_in.forecast + 0.841621 * post_burn_in.forecast_sd
        ).mean()
        <= 0.9
    )
    assert error_ratio(days[days.is_future]) < 1


def additive_grid_forecast(result: pd.DataFrame, folder: str) -> None:
    additive_dynamic_forecast(result, folder)


def forecast_end_to_end(result: pd.DataFrame, folder: str) -> None:
    assert (
        _submission_error(
            result,
            load_additive_days(folder, ADAPTIVE_INPUTS).query("is_future"),
            folder,
        )
        < 1
    )


def out_of_fold_stack(result: pd.DataFrame, folder: str) -> None:
    expected = load_additive_days(folder, ADAPTIVE_INPUTS).query(
        "varies and position >= 366"
    )
    days = validate_and_join(result.drop(columns=["actual", "fold_no"]), expected)
    joined = result.merge(expected[[*KEY, "net_demand"]]).merge(
        query_panel(folder, "time_folds"), on=KEY
    )
    np.testing.assert_array_equal(
        joined[["actual", "fold_no_x"]], joined[["net_demand", "fold_no_y"]]
    )
    history = days[~days.is_future]
    if len(history) >= 5000:
        assert (
            error_ratio(history) < error_ratio(history, "additive")
            and error_ratio(days[days.is_future]) < 1
        )


def daily_forecast_run(result: pd.DataFrame, folder: str) -> None:
    days = load_actuals(folder)
    years = pd.to_datetime(days.obs_date).dt.year
    history = years.where(~days.is_future).groupby(days.series_id)
    days["year"] = (years - history.transform("min")) / (
        history.transform("max") - history.transform("min")
    ).replace(0, np.nan)
    trend = days.groupby("series_id").net_demand_1.transform(
        lambda lags: lags.rolling(7).mean()
    )
    first_window_mean = (
        trend.where((days.position == 6) & ~days.is_future)
        .groupby(days.series_id)
        .transform("max")
    )
    history = (
        trend.mask(days.position < 6, first_window_mean)
        .where(~days.is_future)
        .groupby(days.series_id)
    )
    days["trend"] = (trend - history.transform("mean")) / history.transform(
        "std"
    ).where(history.transform("nunique") > 1)

    joined = result.merge(days[[*KEY, "year", "trend"]])
    np.testing.assert_allclose(
        joined[["year_scaled", "net_demand_1_trend"]],
        joined[["year", "trend"]],
        atol=1e-7,
    )
    for name in ("forest", "boosted", "additive"):
        expected = (
            load_additive_days(folder, ADAPTIVE_INPUTS)
            if name == "additive"
            else days.query("varies")
        )
        model_forecasts = result.loc[result.model_name == name, [*KEY, "forecast"]]
        assert (
            error_ratio(validate_and_join(model_forecasts, expected.query("is_future")))
            < 1
        )


def daily_stacked_submission(result: pd.DataFrame, folder: str) -> None:
    history = (
        load_actuals(folder)
        .query("not is_future")
        .assign(stamp=lambda days: pd.to_datetime(days.obs_date))
    )
    after_first_year = history[
        (history.stamp - history.groupby("series_id").stamp.transform("min")).dt.days
        >= 366
    ]
    non_constant_ids = (
        after_first_year.groupby("series_id")
        .net_demand.nunique()
        .loc[lambda counts: counts > 1]
        .index
    )
    days = load_additive_days(folder, ADAPTIVE_INPUTS).query(
        "varies and position >= 366"
    )
    days = days[days.series_id.isin(non_constant_ids)]
    ratio = _submission_error(result, days[days.is_future], folder)
    assert ratio < 1 or days.net_demand.count() < 5000
    assert (result.q0 < result.additive).mean() > 0.8


def sequence_softplus_backtest(result: pd.DataFrame, folder: str) -> None:
    history = load_actuals(folder).query("not is_future")
    labels = history.net_demand.where(
        (history.net_demand > 0) & (history.obs_date <= TRAIN_END)
    )
    eligible = history[labels.groupby(history.series_id).transform("nunique") > 1]
    days = validate_and_join(
        result.drop(columns="actual"),
        eligible[(eligible.obs_date > TRAIN_END) & (eligible.position >= 366)],
    )
    np.testing.assert_array_equal(days.actual, result.actual)
    assert (np.diff(days[QUANTILES], prepend=0) >= 0).all()
    losses = (
        pinball(days[QUANTILES].rsub(days.actual, axis=0))
        .groupby(days.series_id)
        .mean()
        .dropna()
    )
    assert (
        days.best_quantile.fillna("").tolist()
        == days.series_id.map(losses.idxmin(axis=1)).fillna("").tolist()
    )
    positive = days[days.actual > 0]
    assert error_ratio(positive, "q3") < 1
    assert positive.actual.between(positive.q0, positive.q6).mean() >= 0.7
    assert positive.actual.between(positive.q2, positive.q4).mean() <= 0.8


def additive_kalman_quantile(result: pd.DataFrame, folder: str) -> None:
    readings = query_panel(folder, "current_readings")[[*KEY, "net_demand"]].rename(
        columns={"net_demand": "actual"}
    )
    future = (
        load_additive_days(folder, ADAPTIVE_INPUTS)
        .query("is_future")
        .drop(columns="actual")
    )
    days = validate_and_join(
        result.drop(columns=["actual", "loss"]), future.merge(readings, how="left")
    )
    assert (days.forecast_sd >= 1).all()
    np.testing.assert_allclose(
        days.quantile_80,
        days.forecast + 0.8416212335729 * days.forecast_sd * days.residual_sd,
    )
    np.testing.assert_allclose(
        [result.actual, result.loss],
        [days.actual, pinball(days.actual - days.quantile_80)],
    )
    scored = days.dropna(subset="actual")
    assert (scored.actual <= scored.quantile_80).mean() >= 0.7 and error_ratio(
        scored, "quantile_80", pinball
    ) < 1


def additive_residual_diagnostics(result: pd.DataFrame, folder: str) -> None:
    days = load_additive_days(folder, BASE_INPUTS, TRAIN_END).dropna(
        subset="net_demand"
    )
    days = days.loc[days.obs_date <= TRAIN_END, KEY].merge(query_panel(folder))
    metrics = result.set_index(
        ["series_id", "report_name", "figure_name", "item_no"], verify_integrity=True
    )
    assert (
        set(result.series_id) == set(days.series_id)
        and result.report_name.nunique() == 8
    )
    beats_naive = []
    for series_id, series in days.groupby("series_id"):
        report = metrics.figure_value[series_id].sort_index()
        assert report["residual", "residual"].index.tolist() == [
            int(f"{day:%Y%m%d}") for day in series.obs_date
        ]
        errors = pd.Series(report["residual", "residual"].to_numpy(), series.index)
        np.testing.assert_allclose(
            report["box_weekdays", "median"], errors.groupby(series.weekdays).median()
        )
        np.testing.assert_allclose(
            report["histogram", "n_values"], np.histogram(errors, 50)[0]
        )
        np.testing.assert_allclose(
            report["profile_temp_s95", "max_abs"],
            errors.abs().groupby(series.temp_s95 // 1).max(),
        )
        deviations = (
            (errors - errors.mean())
            .set_axis(pd.to_datetime(series.obs_date))
            .asfreq("D")
        )
        acf_lag_7 = (deviations * deviations.shift(7)).sum() / (deviations**2).sum()
        assert report["acf", "autocorrelation"][7] == pytest.approx(acf_lag_7)
        beats_naive.append(
            root_mean_square(errors)
            < root_mean_square(series.net_demand - series.net_demand_1)
        )
    assert np.mean(beats_naive) >= 0.8


def boosted_random_search(result: pd.DataFrame, folder: str) -> None:
    rows = query_panel(folder, "scaled_target").dropna(subset="net_demand")
    ranked = result.sort_values(["mean_loss", "candidate_no"])
    assert not result.duplicated(
        ["n_trees", "max_depth", "learning_rate", "quantile_level"]
    ).any()
    assert (
        ranked.loss_rank.tolist()
        == sorted(result.candidate_no)
        == list(range(1, len(result) + 1))
    )
    assert (result.n_rows == len(rows)).all()
    np.testing.assert_allclose(
        result.mean_loss,
        result[["loss_0", "loss_1", "loss_2"]].mean(axis=1, skipna=False),
    )
    assert ranked.quantile_level.iloc[0] >= 0.5
    assert (
        0
        < ranked.mean_loss.iloc[0]
        < pinball(rows.net_demand - rows.net_demand_1).mean()
    )


def boosted_length_search(result: pd.DataFrame, folder: str) -> None:
    boosted_random_search(result, folder)
    assert result.sort_values("n_trees").loss_rank.iloc[0] == len(result)


def forest_oob_curve(result: pd.DataFrame, folder: str) -> None:
    n_rows, naive_mse = _scaled_naive_error(folder)
    curve = result.sort_values("n_trees")
    assert curve.n_trees.tolist() == list(range(1, len(curve) + 1))
    assert (curve.n_rows == n_rows).all() and curve.n_scored.is_monotonic_increasing
    assert (
        0.3 <= curve.n_scored.iloc[0] / n_rows <= 0.44
        and curve.n_scored.iloc[-1] == n_rows
    )
    assert 0 < curve.oob_mse.iloc[-1] < min(curve.oob_mse.iloc[0], naive_mse / 2)


def forest_importance(result: pd.DataFrame, folder: str) -> None:
    ranked = result.sort_values(
        ["permutation_increase", "feature_name"], ascending=[False, True]
    )
    assert ranked.importance_rank.tolist() == list(range(1, 41))
    assert (result.n_rows == _scaled_naive_error(folder)[0]).all()
    assert (
        result.impurity_share >= 0
    ).all() and result.impurity_share.sum() == pytest.approx(1)
    importances = result.set_index("feature_name")[
        ["impurity_share", "permutation_increase"]
    ]
    assert (importances.loc["net_demand_1"] > importances.loc["holiday_zone_a"]).all()
    assert ranked.feature_name[:10].str.startswith("temp_").any()


def forest_mtry_sweep(result: pd.DataFrame, folder: str) -> None:
    n_rows, naive_mse = _scaled_naive_error(folder)
    assert (result.n_rows == n_rows).all() and result.oob_mse.between(
        0, 1, inclusive="neither"
    ).all()
    single_feature_mse = result.oob_mse[result.features_per_split == 1].item()
    assert (
        result.oob_mse[result.is_best].item()
        == result.oob_mse.min()
        < min(single_feature_mse, naive_mse / 2)
    )


def model_family_backtest(result: pd.DataFrame, folder: str) -> None:
    days = load_additive_days(folder, BASE_INPUTS, TRAIN_END).dropna(
        subset="net_demand"
    )
    validation = days[days.obs_date > TRAIN_END]
    for _, scores in result.groupby("model_name"):
        assert (
            scores.set_index("area_id").n_days.to_dict()
            == validation.groupby("area_id").size().to_dict()
        )
    np.testing.assert_allclose(result.pinball, 0.5 * result.mae + 0.3 * result.bias)
    errors = (result.mae * result.n_days).groupby(result.model_name).sum()
    assert errors["naive"] == pytest.approx(
        (validation.actual - validation.net_demand_1).abs().sum()
    )
    assert (errors[["forest", "boosted", "additive"]] < errors["naive"]).all()


def kalman_em(result: pd.DataFrame, folder: str) -> None:
    for fit, x, y in _iter_variance_fits(result, folder):
        process_var = fit[[f"q_{name}" for name in TERMS]].to_numpy(float)
        assert (
            fit.noise_variance > 0
            and (process_var > 0).all()
            and 0 < fit.n_rounds <= 2000
        )
        assert fit.start_log_likelihood == pytest.approx(
            _log_likelihood(x, y, 1.0, 1.0), rel=1e-8
        )
        assert fit.log_likelihood == pytest.approx(
            _log_likelihood(x, y, fit.noise_variance, process_var), rel=1e-8
        )
        gain = (
            _log_likelihood(
                x, y, *reference_rts_smoother(x, y, process_var, fit.noise_variance)[1:]
            )
            - fit.log_likelihood
        )
        assert (
            fit.log_likelihood > fit.start_log_likelihood
            and -1e-6 < gain < 1e-4 * fit.n_targets
        )


def kalman_grid(result: pd.DataFrame, folder: str) -> None:
    for fit, x, y in _iter_variance_fits(result, folder):
        exponents = fit[[f"exp_{name}" for name in TERMS]].to_numpy(float)
        candidates = [
            np.where(np.arange(5) == i, exponent, exponents)
            for i in range(5)
            for exponent in range(-30, 1)
        ]
        scores, noise_vars = _grid_scores(
            x, y, np.array([exponents, np.full(5, -30), *candidates])
        )
        assert (fit.score, fit.start_score, fit.noise_variance) == pytest.approx(
            (*scores[:2], noise_vars[0]), abs=1e-8
        )
        assert scores.max() <= fit.score + 1e-6


def approx_box_stats(result: pd.DataFrame, folder: str) -> None:
    groups = (
        query_panel(folder)
        .dropna(subset="net_demand")
        .groupby(["area_id", "weekdays"])
        .net_demand
    )
    assert len(result) == groups.ngroups
    for box in result.itertuples():
        values = groups.get_group((box.area_id, box.weekdays))
        assert (box.n_values, box.min_value, box.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, level in (
            (box.lower_quartile, 0.25),
            (box.median, 0.5),
            (box.upper_quartile, 0.75),
        ):
            _assert_near_quantile(values, estimate, level)
        iqr_margin = 1.5 * (box.upper_quartile - box.lower_quartile)
        assert (
            box.n_outliers
            == (
                ~values.between(
                    box.lower_quartile - iqr_margin, box.upper_quartile + iqr_margin
                )
            ).sum()
        )


def approx_quantile_shift(result: pd.DataFrame, folder: str) -> None:
    days = query_panel(folder, "additive_residuals")
    days["deviation"] = (
        days.r.where(days.obs_date <= TRAIN_END)
        .groupby(days.series_id)
        .transform("std")
    )
    areas = days[days.deviation > 0].groupby("area_id")
    assert len(result) == areas.ngroups
    for row in result.itertuples():
        area = areas.get_group(row.area_id)
        training = area[area.obs_date <= TRAIN_END]
        validation = area[area.obs_date > TRAIN_END]
        assert (row.n_train, row.n_validation) == (len(training), len(validation))
        _assert_near_quantile(training.r / training.deviation, row.shift_factor, 0.8)
        error = validation.r - row.shift_factor * validation.deviation
        assert row.pinball == pytest.approx(pinball(error).mean(), nan_ok=True)
        assert row.coverage == pytest.approx((error <= 1e-9).mean(), nan_ok=True)


def _assert_near_quantile(values: pd.Series, estimate: float, level: float) -> None:
    assert (values < estimate - 1e-9).mean() <= level + 0.005 and (
        values <= estimate + 1e-9
    ).mean() >= level - 0.005


def _submission_error(
    result: pd.DataFrame, expected_days: pd.DataFrame, folder: str
) -> float:
    assert len(result.merge(query_panel(folder), on=[*KEY, "line_no"])) == len(result)
    return error_ratio(
        validate_and_join(
            result.rename(columns={"net_demand": "forecast"}), expected_days
        )
    )


def _scaled_naive_error(folder: str) -> tuple[int, float]:
    rows = query_panel(folder, "scaled_target").dropna(subset="net_demand")
    return len(rows), ((rows.net_demand - rows.net_demand_1) ** 2).mean()


def _iter_variance_fits(result: pd.DataFrame, folder: str):
    fits = result.set_index("series_id")
    designs = [
        (days[~days.is_future], x[~days.is_future])
        for days, x in iter_kalman_designs(folder)
    ]
    eligible = {
        days.series_id.iloc[0]: (days.net_demand, x)
        for days, x in designs
        if days.net_demand.count() >= 366
    }
    assert fits.n_targets.to_dict() == {
        series_id: y.count() for series_id, (y, _) in eligible.items()
    }
    for series_id, (y, x) in eligible.items():
        yield fits.loc[series_id], x, ((y - y.mean()) / y.std()).to_numpy()


def _log_likelihood(
    x: np.ndarray, y: np.ndarray, noise_var: float, process_var
) -> float:
    filtered = reference_kalman_filter(x, y, process_var, noise_var)
    return (
        -np.nansum(
            np.log(2 * np.pi * filtered["variance"])
            + (y - filtered["mean"]) ** 2 / filtered["variance"]
        )
        / 2
    )


def _grid_scores(
    x: np.ndarray, y: np.ndarray, exponents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    process_cov = 2.0 ** exponents[:, :, None] * np.eye(5)
    theta = np.zeros(exponents.shape)
    covariance = np.eye(5) + 0 * process_cov
    log_variance = 0
    weighted_sse = 0
    for row, target in zip(x, y, strict=True):
        if not np.isnan(target):
            variance = 1 + covariance @ row @ row
            error = target - theta @ row
            gain = covariance @ row / variance[:, None]
            theta = theta + gain * error[:, None]
            covariance = covariance - gain[:, :, None] * (row @ covariance)[:, None]
            log_variance = log_variance + np.log(variance)
            weighted_sse = weighted_sse + error**2 / variance
        covariance = covariance + process_cov
    n = np.isfinite(y).sum()
    return -(log_variance / n + np.log(weighted_sse / n)) / 2, weighted_sse / n
