"""Test jobs that cannot be expressed in SQL against reference implementations."""

import numpy as np
import pytest

from tests import acceptance, brute_force, synthetic
from tests.support import assert_matches, to_sorted_pandas
from tidewatt.jobs import all_jobs
from tidewatt.plans.regression.fits import (
    blocked_cv_residuals,
    nested_model_test,
    residual_smooth_test,
)

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "spline_basis",
        "cyclic_spline_basis",
        "tensor_basis",
        "area_weekday_smooth",
        "gcv_smoothing_search",
        "residual_smooth_test",
        "nested_model_test",
        "blocked_cv_residuals",
        "holdout_refit",
        "kalman_static",
        "kalman_quantile",
        "kalman_smoother",
        "kalman_resume",
        "kalman_adaptation_backtest",
    ],
)
def test_job_matches_reference_implementation(spark, generated, name):
    assert_matches(
        JOBS[name](spark, generated).toArrow(), getattr(brute_force, name)(generated)
    )


@pytest.mark.parametrize(
    "name", ["kalman_em", "kalman_grid", "approx_box_stats", "approx_quantile_shift"]
)
def test_search_and_approximate_jobs_meet_acceptance_criteria(spark, generated, name):
    getattr(acceptance, name)(JOBS[name](spark, generated).toPandas(), generated)


def test_nested_model_test_detects_only_injected_interaction(spark, generated):
    p_values = (
        to_sorted_pandas(nested_model_test(spark, generated), ["series_id"])
        .set_index("series_id")
        .p_value
    )
    assert p_values[synthetic.GROWING_SOLAR] == 1e-8
    assert p_values[synthetic.STEADY] > 0.01


def test_residual_smooth_test_detects_omitted_covariate(spark, generated):
    result = residual_smooth_test(spark, generated).toPandas().dropna()
    assert set(
        result.loc[result.groupby("series_id").explained.idxmax()].covariate_name
    ) == {"wind"}


def test_cross_validation_accepts_custom_model_without_target_leakage(spark, generated):
    def count_training_rows(training, held_out):
        assert "net_demand" not in held_out
        return np.full(len(held_out), len(training))

    result = to_sorted_pandas(
        blocked_cv_residuals(spark, generated, fit_predict=count_training_rows)
    )
    sizes = result.groupby("series_id").forecast.transform("size")
    assert len(result)
    assert (
        result.forecast
        == sizes - result.groupby(["series_id", "block_no"]).forecast.transform("size")
    ).all()
