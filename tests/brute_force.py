"""Slow reference implementations of the numerical jobs, sharing no code with the library.

Each function named after a job takes an input folder and returns that job's result as a pandas DataFrame.
"""

import math

import numpy as np
import pandas as pd

from tests.support import KEY, run_sql, run_named_statement
from tidewatt.conventions import HISTORY_END, TRAIN_END

INPUTS = ["net_demand_1", "net_demand_7", "temp_k", "wind"]
TERMS = [*INPUTS, "intercept"]
PROCESS_VARIANCE = 2.0**-10
AREA_KNOTS = dict.fromkeys(
    ["temp_k", "temp_s99", "load_1", "load_7", "wind", "lag_z"], 10
)
AREA_KNOTS |= {"nebulosity": 7, "toy": 30}


def query_panel(folder: str, statement_name: str = "distinct_days") -> pd.DataFrame:
    """Run a named SQL statement and return its result sorted by series and date."""
    return (
        run_named_statement(folder, statement_name)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def pinball(error, level: float = 0.8):
    return np.maximum(level * error, (level - 1) * error)


def root_mean_square(error: pd.Series) -> float:
    return math.sqrt((error**2).mean())


def quantile_knots(values, count: int) -> np.ndarray:
    return np.quantile(np.unique(values), np.linspace(0, 1, count))


def natural_basis(x, knots: np.ndarray) -> np.ndarray:
    """Evaluate the cardinal natural spline basis at ``x`` using the truncated power basis."""
    scaled_knots = (knots - knots[0]) / np.ptp(knots)

    def evaluate_power_basis(points: np.ndarray) -> np.ndarray:
        cubes = np.maximum(points[:, None] - scaled_knots, 0) ** 3
        slopes = (cubes[:, :-1] - cubes[:, -1:]) / (1 - scaled_knots[:-1])
        return np.column_stack(
            [np.ones(len(points)), points, slopes[:, :-1] - slopes[:, -1:]]
        )

    return evaluate_power_basis(
        (np.asarray(x, float) - knots[0]) / np.ptp(knots)
    ) @ np.linalg.inv(evaluate_power_basis(scaled_knots))


def periodic_basis(x, knots: np.ndarray) -> np.ndarray:
    """Evaluate the cardinal periodic spline basis, solving one linear system for all segments' cubic coefficients."""
    widths = np.diff(knots)
    n = len(widths)
    system = np.zeros((n, 4, n, 4))
    rhs = np.zeros((n, 4, n))
    for segment, h in enumerate(widths):
        system[segment, :, segment] = [
            [1, 0, 0, 0],
            [1, h, h**2, h**3],
            [0, 1, 2 * h, 3 * h**2],
            [0, 0, 1, 3 * h],
        ]
        system[segment, 1:, (segment + 1) % n, :3] -= np.eye(3)
        rhs[segment, 0, segment] = 1
    coefficients = np.linalg.solve(
        system.reshape(4 * n, -1), rhs.reshape(4 * n, -1)
    ).reshape(n, 4, n)
    wrapped_x = knots[0] + np.mod(np.asarray(x) - knots[0], np.ptp(knots))
    segment = np.minimum(np.digitize(wrapped_x, knots) - 1, n - 1)
    return np.einsum(
        "ip,ipj->ij",
        np.vander(wrapped_x - knots[segment], 4, increasing=True),
        coefficients[segment],
    )


def least_squares(x: np.ndarray, y) -> tuple[np.ndarray, float]:
    coefficients = np.linalg.lstsq(x, np.asarray(y))[0]
    return coefficients, float(((y - x @ coefficients) ** 2).sum())


def has_full_column_rank(x: np.ndarray) -> bool:
    return np.linalg.matrix_rank(x) == x.shape[1]


def spline_basis(folder: str) -> pd.DataFrame:
    return _basis_table(folder, "temp_k", natural_basis, 10, 10)


def cyclic_spline_basis(folder: str) -> pd.DataFrame:
    return _basis_table(folder, "toy", periodic_basis, 30, 365)


def tensor_basis(folder: str) -> pd.DataFrame:
    parts = []
    for _, days in query_panel(folder).dropna(subset="nebulosity").groupby("series_id"):
        is_history = ~days.is_future.to_numpy()
        if days.nebulosity[is_history].nunique() < 10:
            continue
        a = natural_basis(
            _date_ordinals(days), quantile_knots(_date_ordinals(days)[is_history], 4)
        )
        b = natural_basis(
            days.nebulosity, quantile_knots(days.nebulosity[is_history], 10)
        )
        for kind, left, right in (
            ("full", a, b),
            ("interaction", a - a[is_history].mean(0), b - b[is_history].mean(0)),
        ):
            products = {
                f"t_{i + 1}_{j + 1}": left[:, i] * right[:, j]
                for i in range(4)
                for j in range(10)
            }
            parts.append(days[KEY].assign(product_kind=kind, **products))
    return pd.concat(parts)


def area_weekday_smooth(folder: str) -> pd.DataFrame:
    parts = []
    for _, days in query_panel(folder).groupby(["area_id", "weekdays"]):
        training = days.dropna(subset=["net_demand", "net_demand_1"])
        future = days[days.is_future]
        forecast = np.nan
        if training.net_demand_1.nunique() >= 30:
            knots = quantile_knots(training.net_demand_1, 10)
            coefficients, _ = least_squares(
                natural_basis(training.net_demand_1, knots), training.net_demand
            )
            forecast = natural_basis(future.net_demand_1, knots) @ coefficients
        parts.append(
            future[[*KEY, "area_id"]].assign(n_train=len(training), forecast=forecast)
        )
    return pd.concat(parts)


def area_additive_forecast(folder: str) -> pd.DataFrame:
    parts = []
    for _, days in _load_area_days(folder).groupby("area_id"):
        is_training = days.z.notna().to_numpy()
        if best_fit := _fit_area_model(days, is_training):
            x, _, log_lambda, coefficients, edf = best_fit
            metadata = {
                "is_future": days.obs_date > HISTORY_END,
                "n_train": is_training.sum(),
                "log_lambda": log_lambda,
            }
            forecast = x @ coefficients * days.spread + days.center
            parts.append(
                days[[*KEY, "area_id"]].assign(**metadata, edf=edf, forecast=forecast)
            )
    return pd.concat(parts)


def area_blocked_cv(folder: str) -> pd.DataFrame:
    rows = []
    for area_id, days in (
        _load_area_days(folder)
        .dropna(subset="z")
        .query("obs_date <= @TRAIN_END")
        .groupby("area_id")
    ):
        dates = np.unique(days.obs_date)
        best_fit = _fit_area_model(days, np.ones(len(days), bool))
        if not best_fit or len(dates) <= 10:
            continue
        x, root, log_lambda, *_ = best_fit
        blocks = (
            np.searchsorted(
                dates[np.arange(10) * (len(dates) - 1) // 10],
                days.obs_date,
                side="right",
            )
            - 1
        )
        fits = [
            _fit_penalised(
                x[blocks != block], days.z[blocks != block], root, log_lambda
            )
            for block in range(10)
        ]
        if not all(fits):
            continue
        forecast = (
            np.choose(blocks, [x @ fit[0] for fit in fits]) * days.spread + days.center
        )
        for block, holdout in days.assign(r=days.net_demand - forecast).groupby(blocks):
            span = {
                "first_date": holdout.obs_date.min(),
                "last_date": holdout.obs_date.max(),
                "n_rows": len(holdout),
            }
            metrics = {
                "log_lambda": log_lambda,
                "rmse": root_mean_square(holdout.r),
                "bias": holdout.r.mean(),
            }
            metrics["naive_rmse"] = root_mean_square(
                holdout.net_demand - holdout.net_demand_1
            )
            metrics["cv_rmse"] = root_mean_square(days.net_demand - forecast)
            rows.append({"area_id": area_id, "block_no": block} | span | metrics)
    return pd.DataFrame(rows)


def _load_area_days(folder: str) -> pd.DataFrame:
    days = query_panel(folder, "prepare_features")
    targets = days.groupby("series_id").net_demand
    mean = targets.transform("mean")
    std = targets.transform("std").where(targets.transform("nunique") > 1)
    z_scores = {
        "z": (days.net_demand - mean) / std,
        "lag_z": (days.net_demand_1 - mean) / std,
    }
    return days.assign(center=mean, spread=std, **z_scores).dropna(
        subset=["bh", *AREA_KNOTS]
    )


def _fit_area_model(days: pd.DataFrame, is_training: np.ndarray) -> tuple | None:
    """Return the full design matrix, the penalty square root (by quadrature) and the best fit by GCV.

    Return None if the training data is insufficient or the model is not identifiable.
    """
    if (
        is_training.sum() < 730
        or days.loc[is_training, ["bh", "weekdays", *AREA_KNOTS]].nunique().min() < 2
    ):
        return None
    columns = [np.eye(7)[days.weekdays], days[["bh"]].to_numpy(float)]
    penalty_roots = []
    for name, count in AREA_KNOTS.items():
        knots = np.linspace(0, 1, count)
        width = 1 / (count - 1)
        basis_fn, values = periodic_basis, days[name]
        if name != "toy":
            basis_fn = natural_basis
            values = (values - values[is_training].min()) / np.ptp(values[is_training])
        nodes = (knots[:-1, None] + width * (0.5 + np.array([-1, 1]) / 12**0.5)).ravel()
        step = width / 5
        second_deriv = (
            basis_fn(nodes - step, knots)
            - 2 * basis_fn(nodes, knots)
            + basis_fn(nodes + step, knots)
        ) / step**2
        penalty_roots.append(
            (sum(part.shape[1] for part in columns), second_deriv * (width / 2) ** 0.5)
        )
        columns.append(basis_fn(values, knots))
    x = np.hstack(columns)
    root = np.vstack(
        [
            np.pad(block, [(0, 0), (start, x.shape[1] - start - block.shape[1])])
            for start, block in penalty_roots
        ]
    )
    fits = {
        log_lambda: _fit_penalised(
            x[is_training], days.z[is_training], root, log_lambda
        )
        for log_lambda in range(1, -7, -1)
    }
    if not all(fits.values()):
        return None
    best_log_lambda = min(fits, key=lambda log_lambda: fits[log_lambda][2])
    return x, root, best_log_lambda, *fits[best_log_lambda][:2]


def _fit_penalised(
    x: np.ndarray, y: pd.Series, root: np.ndarray, log_lambda: int
) -> tuple | None:
    """Fit penalised least squares and return the coefficients, effective degrees of freedom and GCV score.

    Each spline's constant term is collinear with the weekday dummies. Return None on any further rank deficiency.
    """
    u, singular_values, vt = np.linalg.svd(
        np.vstack([x, 10 ** (log_lambda / 2) * root]), full_matrices=False
    )
    rank = x.shape[1] - len(AREA_KNOTS)
    if singular_values[rank - 1] < 1e-7:
        return None
    u, y = u[: len(x), :rank], y.to_numpy()
    edf = (u**2).sum()
    rss = ((y - u @ (y @ u)) ** 2).sum()
    return (
        (y @ u / singular_values[:rank]) @ vt[:rank],
        edf,
        len(x) * rss / (len(x) - edf) ** 2,
    )


def gcv_smoothing_search(folder: str) -> pd.DataFrame:
    rows = []
    for series_id, days in (
        query_panel(folder).dropna(subset=["net_demand", "temp_k"]).groupby("series_id")
    ):
        n = len(days)
        y = days.net_demand - days.net_demand.median()
        if n < 366 or days.temp_k.nunique() < 30:
            continue
        knots = quantile_knots(days.temp_k, 10)
        x = natural_basis(days.temp_k, knots)
        penalty = _roughness_penalty(knots)
        fits = []
        for log_lambda in range(6, -2, -1):
            solver = np.linalg.solve(x.T @ x + 10.0**log_lambda * penalty, x.T)
            rss = ((y - x @ (solver @ y)) ** 2).sum()
            edf = (x * solver.T).sum()
            fits.append((series_id, log_lambda, n, rss, edf, n * rss / (n - edf) ** 2))
        rows += [
            (*fit, fit is min(fits, key=lambda candidate: candidate[-1]))
            for fit in fits
        ]
    return pd.DataFrame(
        rows,
        columns=["series_id", "log_lambda", "n_rows", "rss", "edf", "gcv", "is_best"],
    )


def residual_smooth_test(folder: str) -> pd.DataFrame:
    rows = []
    for series_id, days in query_panel(folder, "additive_residuals").groupby(
        "series_id"
    ):
        for name in ("temp_k", "temp_s95", "wind", "nebulosity", "net_demand_7"):
            x = days[name].dropna()
            residuals = days.r[days[name].notna()]
            if x.nunique() < 30:
                continue
            if residuals.nunique() == 1:
                rows.append((series_id, name, len(residuals), None, None, None, None))
                continue
            _, rss = least_squares(natural_basis(x, quantile_knots(x, 5)), residuals)
            total_ss = residuals.var() * (len(residuals) - 1)
            residual_dof = len(residuals) - 5
            p_value = max(
                (rss / total_ss) ** (residual_dof / 2)
                * (1 + residual_dof / 2 * (1 - rss / total_ss)),
                1e-8,
            )
            f_statistic = (total_ss - rss) / 4 / (rss / residual_dof)
            rows.append(
                (
                    series_id,
                    name,
                    len(residuals),
                    1 - rss / total_ss,
                    f_statistic,
                    p_value,
                    p_value < 0.05,
                )
            )
    columns = [
        "series_id",
        "covariate_name",
        "n_rows",
        "explained",
        "f_statistic",
        "p_value",
        "is_significant",
    ]
    return pd.DataFrame(rows, columns=columns)


def nested_model_test(folder: str) -> pd.DataFrame:
    rows = []
    covariates = ["temp_k", "wind", "net_demand_1", "nebulosity"]
    for series_id, days in (
        query_panel(folder)
        .dropna(subset=["net_demand", *covariates])
        .groupby("series_id")
    ):
        if len(days) < 730:
            continue
        trend = natural_basis(
            _date_ordinals(days), quantile_knots(_date_ordinals(days), 4)
        )
        splines = [
            natural_basis(days[name], quantile_knots(days[name], 5))
            for name in covariates
        ]
        x_reduced = np.hstack(
            [
                np.eye(7)[days.weekdays],
                *(spline[:, :-1] for spline in (trend, *splines)),
            ]
        )
        x_full = np.hstack(
            [
                x_reduced,
                *(splines[-1][:, :-1] * column[:, None] for column in trend.T[:-1]),
            ]
        )
        if has_full_column_rank(x_full):
            rss_reduced, rss_full = (
                least_squares(x, days.net_demand)[1] for x in (x_reduced, x_full)
            )
            half_chi2 = (rss_reduced - rss_full) / (rss_full / (len(days) - 38)) / 2
            p_value = max(
                math.exp(-half_chi2)
                * sum(half_chi2**j / math.factorial(j) for j in range(6)),
                1e-8,
            )
            rows.append(
                (
                    series_id,
                    len(days),
                    rss_reduced,
                    rss_full,
                    2 * half_chi2,
                    p_value,
                    p_value < 0.05,
                )
            )
    columns = [
        "series_id",
        "n_rows",
        "rss_small",
        "rss_large",
        "chi_square",
        "p_value",
        "is_significant",
    ]
    return pd.DataFrame(rows, columns=columns)


def blocked_cv_residuals(folder: str) -> pd.DataFrame:
    complete = query_panel(folder).dropna(subset=["net_demand", *INPUTS])
    parts = []
    for _, days in complete[complete.obs_date <= TRAIN_END].groupby("series_id"):
        n, x, y = len(days), _linear_design(days), days.net_demand.to_numpy()
        block = (
            np.digitize(np.arange(1, n + 1), [1 + k * (n - 1) // 10 for k in range(10)])
            - 1
        )
        if n >= 366 and all(has_full_column_rank(x[block != k]) for k in range(10)):
            block_forecasts = [
                x[block == k] @ least_squares(x[block != k], y[block != k])[0]
                for k in range(10)
            ]
            scored = days[KEY].assign(
                block_no=block, forecast=np.concatenate(block_forecasts)
            )
            parts.append(
                scored.assign(
                    residual=y - scored.forecast,
                    cv_rmse=root_mean_square(y - scored.forecast),
                )
            )
    return pd.concat(parts)


def holdout_refit(folder: str) -> pd.DataFrame:
    parts = []
    for _, days in query_panel(folder).dropna(subset=INPUTS).groupby("series_id"):
        history, future = days.dropna(subset="net_demand"), days[days.is_future]
        training, validation = (
            history[history.obs_date <= TRAIN_END],
            history[history.obs_date > TRAIN_END],
        )
        if len(training) < 366 or not has_full_column_rank(_linear_design(training)):
            continue
        predictions = pd.concat(
            rows.assign(split_name=name, forecast=_linear_forecast(fit_rows, rows))
            for name, fit_rows, rows in (
                ("validation", training, validation),
                ("test", history, future),
            )
        )
        error = predictions.net_demand - predictions.forecast
        scores = {
            "validation_pinball": pinball(error).mean(),
            "validation_rmse": root_mean_square(error),
        }
        parts.append(predictions[[*KEY, "split_name", "forecast"]].assign(**scores))
    return pd.concat(parts)


def reference_kalman_filter(
    x: np.ndarray, y, process_var=0.0, noise_var: float = 1.0
) -> dict[str, np.ndarray]:
    """Return the predictive ``mean`` and ``variance`` and the filtered ``theta`` and ``covariance`` for each row."""
    n_terms = x.shape[1]
    theta = np.zeros(n_terms)
    covariance = np.eye(n_terms)
    steps = []
    for row, target in zip(x, y, strict=True):
        mean = row @ theta
        variance = noise_var + row @ covariance @ row
        if not np.isnan(target):
            gain = covariance @ row / variance
            theta = theta + gain * (target - mean)
            covariance = (np.eye(n_terms) - np.outer(gain, row)) @ covariance
        steps.append((mean, variance, theta, covariance))
        covariance = covariance + np.eye(n_terms) * process_var
    return dict(
        zip(
            ("mean", "variance", "theta", "covariance"),
            map(np.array, zip(*steps, strict=True)),
            strict=True,
        )
    )


def smoothed_start(
    x: np.ndarray, y: np.ndarray, process_var: np.ndarray, noise_var: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial state's posterior mean and covariance by conditioning the joint Gaussian on all targets."""
    obs_idx = np.flatnonzero(np.isfinite(y))
    x_obs = x[obs_idx]
    joint_cov = (
        x_obs @ x_obs.T
        + x_obs * process_var @ x_obs.T * np.minimum.outer(obs_idx, obs_idx)
        + noise_var * np.eye(len(obs_idx))
    )
    gain = np.linalg.solve(joint_cov, x_obs).T
    return gain @ y[obs_idx], np.eye(x.shape[1]) - gain @ x_obs


def reference_rts_smoother(
    x: np.ndarray, y, process_var, noise_var: float = 1.0
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the Rauch-Tung-Striebel smoothed means, and the noise and process variances after one EM step."""
    filtered = reference_kalman_filter(x, y, process_var, noise_var)
    theta = filtered["theta"]
    covariance = filtered["covariance"]
    squared_steps = 0
    for t in range(len(x) - 2, -1, -1):
        predicted_cov = covariance[t] + np.eye(x.shape[1]) * process_var
        smoother_gain = covariance[t] @ np.linalg.inv(predicted_cov)
        theta[t] += smoother_gain @ (theta[t + 1] - theta[t])
        covariance[t] += (
            smoother_gain @ (covariance[t + 1] - predicted_cov) @ smoother_gain.T
        )
        step_covariance = (
            covariance[t + 1] + covariance[t] - 2 * smoother_gain @ covariance[t + 1]
        )
        squared_steps += (theta[t + 1] - theta[t]) ** 2 + step_covariance.diagonal()
    squared_errors = (np.asarray(y) - (x * theta).sum(axis=1)) ** 2 + np.einsum(
        "ti,tij,tj->t", x, covariance, x
    )
    return theta, np.nanmean(squared_errors), squared_steps / (len(x) - 1)


def iter_kalman_designs(folder: str, scaling_end=None):
    """Yield each series' rows and standardised design matrix, including an intercept.

    Rows with null inputs are dropped, and ``actual`` is joined from the feed.
    """
    actuals = query_panel(folder, "current_readings")[[*KEY, "net_demand"]].rename(
        columns={"net_demand": "actual"}
    )
    for _, days in (
        query_panel(folder)
        .dropna(subset=INPUTS)
        .merge(actuals, how="left")
        .groupby("series_id")
    ):
        train_inputs = days.loc[
            days.obs_date <= scaling_end if scaling_end else ~days.is_future, INPUTS
        ]
        if (train_inputs.nunique() > 1).all():
            yield days, (
                (days[INPUTS] - train_inputs.mean()) / train_inputs.std()
            ).assign(intercept=1.0).to_numpy()


def kalman_static(folder: str) -> pd.DataFrame:
    """Forecast each day with a ridge regression refitted on all earlier targets."""
    parts = []
    for days, x in iter_kalman_designs(folder):
        x_obs = x * days.net_demand.notna().to_numpy()[:, None]
        xtx_terms = x_obs[:, :, None] * x_obs[:, None, :]
        xty_terms = x_obs * days.net_demand.fillna(0).to_numpy()[:, None]
        cov_dot_x = np.linalg.solve(
            np.eye(5) + xtx_terms.cumsum(0) - xtx_terms, x[:, :, None]
        )[:, :, 0]
        forecast = (cov_dot_x * (xty_terms.cumsum(0) - xty_terms)).sum(1)
        variance = 1 + (cov_dot_x * x).sum(1)
        parts.append(
            days[[*KEY, "is_future"]].assign(
                forecast=forecast, forecast_sd=np.sqrt(variance)
            )
        )
    return pd.concat(parts)


def kalman_quantile(folder: str) -> pd.DataFrame:
    days = kalman_static(folder).merge(
        pd.concat(days for days, _ in iter_kalman_designs(folder))
    )
    days["residual_sd"] = (
        (days.net_demand - days.forecast).groupby(days.series_id).transform("std")
    )
    days["quantile_80"] = (
        days.forecast + 0.8416212335729144 * days.forecast_sd * days.residual_sd
    )
    days["loss"] = pinball(days.actual - days.quantile_80)
    return days.loc[
        days.is_future,
        [*KEY, "forecast", "residual_sd", "quantile_80", "actual", "loss"],
    ]


def kalman_smoother(folder: str) -> pd.DataFrame:
    parts = []
    for days, x in iter_kalman_designs(folder):
        filtered = reference_kalman_filter(x, days.net_demand, PROCESS_VARIANCE)
        smoothed = (
            reference_rts_smoother(x, days.net_demand, PROCESS_VARIANCE)[0]
            if days.net_demand.count()
            else np.zeros_like(x)
        )
        thetas = {
            f"theta_{name}": values
            for name, values in zip(TERMS, smoothed.T, strict=True)
        }
        parts.append(
            days[KEY].assign(
                forecast=filtered["mean"],
                forecast_sd=np.sqrt(filtered["variance"]),
                **thetas,
            )
        )
    return pd.concat(parts)


def kalman_resume(folder: str) -> pd.DataFrame:
    rows = []
    for days, x in iter_kalman_designs(folder, TRAIN_END):
        for name, is_processed in (
            ("saved", days.obs_date <= TRAIN_END),
            ("resumed", ~days.is_future),
        ):
            filtered = reference_kalman_filter(
                x[is_processed], days.net_demand[is_processed]
            )
            metadata = (
                days.net_demand[is_processed].count(),
                days.obs_date[is_processed].max(),
            )
            terms = zip(
                TERMS,
                filtered["theta"][-1],
                filtered["covariance"][-1].diagonal(),
                strict=True,
            )
            rows += [(days.series_id.iloc[0], name, *term, *metadata) for term in terms]
    columns = [
        "series_id",
        "state_name",
        "term_name",
        "theta",
        "theta_variance",
        "n_updates",
        "last_date",
    ]
    return pd.DataFrame(rows, columns=columns)


def kalman_adaptation_backtest(folder: str) -> pd.DataFrame:
    rows = []
    for days, x in iter_kalman_designs(folder):
        observed = days.net_demand.mask(days.is_future, days.actual)
        for name, y, process_var in (
            ("frozen", days.net_demand, 0),
            ("static", observed, 0),
            ("dynamic", observed, PROCESS_VARIANCE),
        ):
            error = (days.actual - reference_kalman_filter(x, y, process_var)["mean"])[
                days.is_future
            ].dropna()
            if len(error):
                scores = root_mean_square(error), error.mean(), pinball(error).mean()
                rows.append((days.series_id.iloc[0], name, len(error), *scores))
    return pd.DataFrame(
        rows, columns=["series_id", "method_name", "n_days", "rmse", "bias", "pinball"]
    )


def stream_kalman(folder: str) -> pd.DataFrame:
    on_time_readings = run_sql(
        folder,
        """SELECT series_id, obs_date, last(net_demand ORDER BY received_at, message_id) AS timely FROM demand_feed
        WHERE series_id IS NOT NULL AND net_demand IS NOT NULL AND received_at < obs_date + INTERVAL 72 HOURS
        GROUP BY ALL""",
    ).to_pandas()
    parts = []
    for all_days, x in iter_kalman_designs(folder):
        days = all_days.merge(on_time_readings, how="left")
        filtered = reference_kalman_filter(
            x, days.net_demand.mask(days.is_future, days.timely)
        )
        has_update = days.is_future & days.timely.notna()
        forecast_sd = np.sqrt(filtered["variance"])
        columns = {
            "update_no": has_update.cumsum(),
            "actual": days.timely,
            "forecast": filtered["mean"],
        }
        parts.append(days[KEY].assign(**columns, forecast_sd=forecast_sd)[has_update])
    return pd.concat(parts)


def _basis_table(
    folder: str, column: str, basis_fn, n_knots: int, min_distinct: int
) -> pd.DataFrame:
    parts = []
    for _, days in query_panel(folder).groupby("series_id"):
        history = days.loc[~days.is_future, column].dropna()
        if history.nunique() >= min_distinct:
            basis = basis_fn(days[column], quantile_knots(history, n_knots))
            parts.append(
                days[KEY].assign(
                    **{f"b{j}": values for j, values in enumerate(basis.T, 1)}
                )
            )
    return pd.concat(parts)


def _roughness_penalty(knots: np.ndarray) -> np.ndarray:
    """Compute the penalty matrix by two-point Gauss quadrature of second differences on each segment.

    Both the quadrature and the finite differences are exact for cubics.
    """
    midpoints = (knots[1:] + knots[:-1]) / 2
    widths = np.diff(knots)
    penalty = 0
    for sign in (-1, 1):
        nodes = midpoints + sign * widths / math.sqrt(12)
        h = widths / 5
        neighbour_sum = natural_basis(nodes - h, knots) + natural_basis(
            nodes + h, knots
        )
        second_deriv = (neighbour_sum - 2 * natural_basis(nodes, knots)) / h[
            :, None
        ] ** 2
        penalty = penalty + second_deriv.T @ (second_deriv * widths[:, None] / 2)
    return penalty


def _date_ordinals(days: pd.DataFrame) -> np.ndarray:
    return np.array([day.toordinal() for day in days.obs_date], float)


def _linear_forecast(training: pd.DataFrame, days: pd.DataFrame) -> np.ndarray:
    return (
        _linear_design(days)
        @ least_squares(_linear_design(training), training.net_demand)[0]
    )


def _linear_design(days: pd.DataFrame) -> np.ndarray:
    return np.hstack([days[INPUTS].to_numpy(), np.eye(7)[days.weekdays]])
