"""Penalised additive models, fitted per series and stored as one table row each."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tidewatt.conventions import DATE, DAY_KEY, TARGET
from tidewatt.models.smoothing import PenalizedFit, choose_smoothing
from tidewatt.models.tails import f_tail
from tidewatt.models.terms import (
    Term,
    cyclic,
    factor,
    input_columns,
    interaction,
    linear,
    smooth,
    smooth_by,
    tensor,
)
from tidewatt.operators.folds import FitPredict
from tidewatt.operators.per_series import (
    apply_per_fitted_series_in_arrow,
    apply_per_series,
    repartition_by_series,
)

# Separating annual seasonality from trend requires at least two years of data.
MIN_TRAINING_ROWS = 730
# Prevents nearly collinear smooths, such as the two annual cycles, from getting large coefficients that cancel out.
_OVERLAP_RIDGE = 1e-3


def _demand_terms(lag_size: int, wind_size: int) -> tuple[Term, ...]:
    return (
        linear("bh_holiday"),
        linear("bh"),
        factor("weekdays"),
        smooth(DATE, 3, name="date"),
        cyclic("toy", 30),
        smooth("temp_k"),
        smooth("temp_s99"),
        smooth("load_1"),
        smooth("load_7"),
        smooth("wind", wind_size),
        smooth("nebulosity", 7),
        smooth("net_demand_1", lag_size),
        smooth_by("net_demand_1_by_weekday", "net_demand_1", "weekdays", lag_size),
        interaction("date_nebulosity", {DATE: 4, "nebulosity": 10}),
        tensor("dayofyear", {"y_dayofyear": 5, "x_dayofyear": 5}),
    )


# The base demand model, the model of its residuals, and the variant whose terms are reweighted by a Kalman filter.
BASE_MODEL = _demand_terms(lag_size=10, wind_size=10)
RESIDUAL_MODEL = (
    linear("holiday"),
    smooth("solar_power_1"),
    smooth("solar_power_7"),
    smooth("wind_power_1"),
    smooth("wind_power_7"),
    smooth("net_demand_7"),
    smooth("net_demand_1_trend"),
    smooth("nebulosity_weighted_ratio", 7),
)
ADAPTIVE_MODEL = (
    *_demand_terms(lag_size=12, wind_size=7),
    smooth("temp_s99_max"),
    smooth("wind_weighted_ratio", 3),
)

_MODEL_FIELDS = """
    n_rows bigint, total_ss double, rss double, edf double, converged boolean, intercept double,
    terms array<struct<
        name string, knots array<array<double>>, coefficients array<double>, smoothing array<double>,
        edf double, effect_sd double, f_statistic double, p_value double
    >>
"""


def term_columns(terms: Sequence[Term]) -> list[str]:
    """Return the names of the term contribution columns produced by :func:`explain`."""
    return [f"term_{term.name}" for term in terms]


def fit_additive(
    panel: DataFrame,
    terms: Sequence[Term],
    target: str = TARGET,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Fit an additive model to each series with at least ``min_rows`` labelled rows.

    Returns one row per series with the fit statistics, the intercept, and each term's knots, coefficients,
    smoothing parameters and significance test. A null input contributes zero to its term.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame | None:
        return (
            pd.DataFrame([fit_series(pdf, terms, target)])
            if len(pdf) >= min_rows
            else None
        )

    labelled_df = panel.where(isnotnull(target)).select(
        *DAY_KEY, target, *input_columns(terms)
    )
    return apply_per_series(repartition_by_series(labelled_df), fit, _MODEL_FIELDS)


def explain(
    panel: DataFrame, models: DataFrame, terms: Sequence[Term], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's key, ``keep`` columns, ``intercept`` and term contributions, with the total as ``forecast``."""
    term_cols = term_columns(terms)

    def evaluate(table: pa.Table, model: dict) -> dict[str, np.ndarray]:
        effects = compute_contributions(table, terms, model)
        intercept = np.full(len(table), model["intercept"], float)
        columns = {name: table[name].to_numpy() for name in (DATE, *keep)} | dict(
            zip(term_cols, effects, strict=True)
        )
        return columns | {
            "intercept": intercept,
            "forecast": intercept + effects.sum(axis=0),
        }

    output_fields = [f"{name} double" for name in ("intercept", *term_cols, "forecast")]
    schema = ", ".join([panel.select(DATE, *keep).schema.toDDL(), *output_fields])
    input_df = panel.select(*dict.fromkeys([*DAY_KEY, *keep, *input_columns(terms)]))
    return apply_per_fitted_series_in_arrow(input_df, models, evaluate, schema)


def additive_fit_predict(terms: Sequence[Term]) -> FitPredict:
    """Build a cross-validation callback. Knots and smoothing are selected per fold to avoid data leakage."""

    def fit_predict(train_pdf: pd.DataFrame, holdout_pdf: pd.DataFrame) -> np.ndarray:
        model = fit_series(train_pdf, terms, TARGET, test_terms=False)
        return model["intercept"] + compute_contributions(
            holdout_pdf, terms, model
        ).sum(axis=0)

    return fit_predict


def fit_series(
    pdf: pd.DataFrame, terms: Sequence[Term], target: str, test_terms: bool = True
) -> dict:
    """Fit one series' labelled rows on an executor. ``test_terms=False`` skips tests that forecasting does not need."""
    intercept = pdf[target].mean()
    y = pdf[target].to_numpy() - intercept
    knots = [term.learn_knots(pdf) for term in terms]
    designs, transforms, penalties = zip(
        *(term.design(pdf, k) for term, k in zip(terms, knots, strict=True))
    )
    col_slices = _slices_from_sizes([block.shape[1] for block in designs])
    row_slices = _slices_from_sizes([len(block) for block in penalties])
    all_penalties = np.zeros((row_slices[-1].stop, col_slices[-1].stop))
    for rows, cols, block in zip(row_slices, col_slices, penalties, strict=True):
        all_penalties[rows, cols] = block

    x = np.hstack(designs)
    gram = x.T @ x
    fit = choose_smoothing(gram, x.T @ y, y @ y, len(y), all_penalties, _OVERLAP_RIDGE)
    fitted_terms = [
        {
            "name": term.name,
            "knots": term_knots,
            "coefficients": mapping @ fit.coefficients[cols],
            "smoothing": fit.smoothing[rows],
            **(_test_term(fit, gram, cols) if test_terms else {}),
        }
        for term, term_knots, mapping, cols, rows in zip(
            terms, knots, transforms, col_slices, row_slices, strict=True
        )
    ]
    rss = np.square(y - x @ fit.coefficients).sum()
    statistics = {
        "n_rows": len(y),
        "total_ss": y @ y,
        "rss": rss,
        "edf": fit.edf,
        "converged": fit.converged,
    }
    return statistics | {"intercept": intercept, "terms": fitted_terms}


def compute_contributions(
    data: pd.DataFrame | pa.Table, terms: Sequence[Term], model: Mapping
) -> np.ndarray:
    """Compute term contributions on an executor, as an array of shape (n_terms, n_rows)."""
    fitted_terms = {entry["name"]: entry for entry in model["terms"]}
    params = (
        (
            term,
            fitted_terms[term.name]["knots"],
            fitted_terms[term.name]["coefficients"],
        )
        for term in terms
    )
    return np.array(
        [
            term.evaluate(data, knots) @ np.asarray(coefs, float)
            for term, knots, coefs in params
        ]
    )


def _test_term(fit: PenalizedFit, gram: np.ndarray, cols: slice) -> dict:
    """Run a Wald test on the term's fitted values, using one leading eigenvector per effective degree of freedom.

    See Wood (2013), On p-values for smooth components of an extended generalized additive model.
    """
    edf = max(float(fit.column_edf[cols].sum()), 0.0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram[cols, cols])
    gram_root = np.sqrt(np.maximum(gram_eigvals, 0))[:, None] * gram_eigvecs.T
    effect = gram_root @ fit.coefficients[cols]
    summary = {"edf": edf, "effect_sd": float(np.sqrt(effect @ effect / fit.n_rows))}

    residual_dof = fit.n_rows - fit.edf
    noise_var = fit.rss / residual_dof if residual_dof >= 1 else 0.0
    variances, cov_eigvecs = np.linalg.eigh(
        gram_root @ fit.inverse[cols, cols] @ gram_root.T * noise_var
    )
    rank = min(max(round(edf), 1), np.count_nonzero(variances > 0))
    if not rank:
        return summary | {"f_statistic": None, "p_value": None}
    statistic = float(
        np.mean(np.square(effect @ cov_eigvecs[:, -rank:]) / variances[-rank:])
    )
    return summary | {
        "f_statistic": statistic,
        "p_value": f_tail(statistic, rank, residual_dof),
    }


def _slices_from_sizes(sizes: Sequence[int]) -> list[slice]:
    return [
        slice(end - size, end)
        for size, end in zip(sizes, np.cumsum(sizes), strict=True)
    ]
