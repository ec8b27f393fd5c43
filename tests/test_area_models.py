"""Area models fitted from summed cross-products match a dense fit in a different basis, including in blocked CV."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import least, lit

from tests import brute_force, synthetic
from tests.support import assert_matches
from tidewatt.models import pooled_additive
from tidewatt.models.pooled_additive import PooledModel, fit_pooled
from tidewatt.plans.forecasts import areas
from tidewatt.sources.workspace import Scratch, Workspace

ONE_HOLIDAY, NO_HOLIDAY, NO_SUNDAY, TWIN_INPUTS = range(11, 15)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    """Return input and output folders. The inputs add a short series to area 1, plus areas with degenerate data."""
    tables = synthetic.tables()
    history = tables["demand_history"]
    steady = history.query(f"series_id == {synthetic.STEADY}")
    holiday = (steady.obs_date == steady.dropna().obs_date.min()).astype(int)
    variants = {
        1: steady[steady.obs_date > date(2022, 8, 1)],
        ONE_HOLIDAY: steady.assign(bh=holiday),
        NO_HOLIDAY: steady.assign(bh=0),
        NO_SUNDAY: steady.query("weekdays < 6"),
        TWIN_INPUTS: steady.assign(temp_s99=2 * steady.temp_k),
    }
    extra_series = [
        pdf.assign(series_id=area, area_id=area) for area, pdf in variants.items()
    ]
    contents = tables | {"demand_history": pd.concat([history, *extra_series])}
    return synthetic.write_inputs(tmp_path_factory.mktemp("areas"), contents), str(
        tmp_path_factory.mktemp("outputs")
    )


def test_forecasts_match_dense_fit(spark, folders):
    result = areas.area_additive_forecast(spark, *folders).toArrow()
    assert_matches(result, brute_force.area_additive_forecast(folders[0]))
    assert 1 in result["series_id"].to_pylist()
    models_df = Workspace(spark, folders[1]).table("area_models").read()
    assert {row.area_id for row in models_df.collect()} == {1, 2, ONE_HOLIDAY}


def test_single_scan_blocked_cv_matches_ten_refits(spark, folders, monkeypatch):
    scans, sum_by = [], pooled_additive.sum_by
    monkeypatch.setattr(
        pooled_additive, "sum_by", lambda *args: scans.append(1) or sum_by(*args)
    )
    result = areas.area_blocked_cv(spark, *folders).toArrow()
    assert_matches(result, brute_force.area_blocked_cv(folders[0]))
    assert len(scans) == 1 and ONE_HOLIDAY not in result["area_id"].to_pylist()
    residuals = Workspace(spark, folders[1]).table("area_block_residuals").read()
    assert residuals.count() == sum(result["n_rows"].to_pylist())


def test_rows_are_aggregated_before_first_shuffle(spark, rows, capsys):
    model = PooledModel(
        "kind", range(5), [], {"a": 5, "b": 9}, {}, log_lambdas=[-4, 2], min_rows=10
    )
    with Scratch(spark) as scratch:
        fits = fit_pooled(
            rows.withColumn("area_id", least("series_id", lit(1))),
            "area_id",
            model,
            scratch,
        )
        fits.explain()
        assert sorted((fit.n_train, fit.log_lambda) for fit in fits.collect()) == [
            (429, -4),
            (2571, -4),
        ]
        assert fit_pooled(rows.limit(0), "series_id", model, scratch).isEmpty()
    plan_above_scan = (
        capsys.readouterr().out.split("MapInArrow")[-1].split("FileScan")[0]
    )
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
