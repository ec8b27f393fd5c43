"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tidewatt.jobs import all_jobs
from tidewatt.sources.inputs import Inputs

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, generated, capsys):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def explain(name: str) -> str:
        JOBS[name](spark, generated).explain()
        return capsys.readouterr().out

    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("boosting_design_matrix", 2),
        ("baseline_quantile_backtest", 2),
        ("lag_features", 2),
        ("time_folds", 2),
        ("sequence_windows", 2),
        ("null_counts", 2),
        ("correlation_matrix", 3),
        ("mean_blend", 4),
        ("model_disagreement", 4),
        ("blend_sweep", 5),
    ],
)
def test_job_stays_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    """Each input needs one shuffle to deduplicate. Joins reuse it, and all per-series operations share one more."""
    plan = plan_of(name)
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_kalman_filter_reuses_scaling_shuffle(plan_of):
    assert plan_of("kalman_static").count("Exchange hashpartitioning") == 2


def test_deduplicates_map_side_before_first_shuffle(plan_of):
    plan_above_scan = plan_of("softplus_normalize").split("Exchange")[-1]
    assert "partial_first" in plan_above_scan


def test_scans_prune_columns_and_push_down_date_filter(plan_of):
    scans = [
        line
        for line in plan_of("model_disagreement").splitlines()
        if "FileScan" in line
    ]
    assert all("GreaterThan(obs_date,2022-09-01)" in scan for scan in scans)
    assert sorted(scan.rpartition(",")[2] for scan in scans) == [
        "additive:double>",
        "boosted:double>",
        "q0:double>",
    ]
