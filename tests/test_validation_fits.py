"""Tests that validation fits skip work not needed to forecast the held-out block."""

import numpy as np
import pandas as pd

from tests.support import day
from tidewatt.models import additive, terms


def test_fit_predict_matches_full_fit_without_term_significance_tests(monkeypatch):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"obs_date": map(day, range(200)), "a": rng.random(200)})
    pdf["net_demand"] = np.sin(6 * pdf.a) + pdf.index / 100 + rng.normal(0, 0.1, 200)
    np.testing.assert_equal(
        terms.numbers(pdf, "obs_date"),
        pdf.obs_date.to_numpy("datetime64[D]").astype(float),
    )

    model = [terms.smooth("a"), terms.smooth("obs_date", 3)]
    full_fit = additive.fit_series(pdf[:150], model, "net_demand")
    expected = full_fit["intercept"] + additive.compute_contributions(
        pdf[150:], model, full_fit
    ).sum(axis=0)
    monkeypatch.delattr(additive, "_test_term")
    np.testing.assert_equal(
        additive.additive_fit_predict(model)(pdf[:150], pdf[150:]), expected
    )
