"""The tail probability for a long series sums thousands of terms without a Python loop."""

import sys

import pytest

from tidewatt.models.tails import f_tail


@pytest.mark.parametrize("statistic", [0.5, 2.5, 30.0])
def test_f_tail_with_many_degrees_of_freedom_is_exact_and_vectorized(statistic):
    events, original_tracer = [], sys.gettrace()

    def record_event(_frame, event, _arg):
        events.append(event)
        return record_event

    sys.settrace(record_event)
    try:
        p_value = f_tail(statistic, 2, 1000)
    finally:
        sys.settrace(original_tracer)
    assert p_value == pytest.approx((1 + statistic / 500) ** -500, rel=1e-10, abs=0)
    assert events.count("line") < 500
