"""Term contributions of stored additive models are computed directly on Arrow data."""

import numpy as np
import pandas as pd

from tests.support import to_sorted_pandas
from tidewatt.models import additive, terms


def test_explain_matches_pandas_without_using_pandas_cogroup(rows, capsys):
    panel = rows.selectExpr(
        "series_id",
        "obs_date",
        "net_demand",
        "if(b < 0.9, a, NULL) AS a",
        "nullif(int(kind), 4) AS kind",
    )
    model = [
        terms.smooth("a"),
        terms.factor("kind"),
        terms.smooth("obs_date", 3, name="date"),
    ]
    explained = additive.explain(
        panel, additive.fit_additive(panel, model, min_rows=429), model, ["a", "kind"]
    )
    explained.explain()
    assert "CoGroupsInPandas" not in capsys.readouterr().out

    result = to_sorted_pandas(explained)
    input_pdf = to_sorted_pandas(panel.where("series_id < 4"))
    passthrough_cols = ["series_id", "obs_date", "a", "kind"]
    pd.testing.assert_frame_equal(
        result[passthrough_cols], input_pdf[passthrough_cols], check_exact=True
    )
    for _, series_pdf in input_pdf.groupby("series_id"):
        fitted = additive.fit_series(series_pdf, model, "net_demand")
        actual = result.loc[series_pdf.index]
        contributions = additive.compute_contributions(series_pdf, model, fitted)
        np.testing.assert_allclose(
            actual[additive.term_columns(model)], contributions.T, atol=1e-7
        )
        np.testing.assert_allclose(
            actual.forecast, fitted["intercept"] + contributions.sum(axis=0), atol=1e-7
        )
