"""Jobs pass their models a shared wide panel that can be processed per series without a shuffle."""

import pytest

from tidewatt.operators.panel import time_index
from tidewatt.plans.ensemble import end_to_end
from tidewatt.plans.features.treated import get_or_build_treated_table


class PanelChecked(Exception):
    """Raised to stop a job once the panel passed to a model has been checked."""


@pytest.fixture
def check(capsys):
    def stub_model(panel, *_, **__):
        indexed = panel.withColumn("position", time_index())
        indexed.explain()
        plan = capsys.readouterr().out
        assert "Window" in plan and "Exchange" not in plan
        assert (
            indexed.filter("position = 0").count()
            == panel.select("series_id").distinct().count()
            > 1
        )
        raise PanelChecked

    return stub_model


def test_base_models_share_treated_table(spark, generated, monkeypatch, check):
    models = {
        "additive": lambda inputs, workspace: check(
            get_or_build_treated_table(inputs, workspace)
        )
    }
    monkeypatch.setattr(end_to_end, "BASE_MODELS", models)
    with pytest.raises(PanelChecked):
        end_to_end.forecast_end_to_end(spark, generated)
