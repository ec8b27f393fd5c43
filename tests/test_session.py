"""Background steps finish before their context manager exits, and their exceptions propagate."""

from threading import Event

import pytest

from tidewatt.session import meanwhile, scheduler_pool


def test_background_steps_run_sequentially_in_callers_scheduler_pool(spark):
    release_event, results = Event(), []
    with scheduler_pool(spark, "mine"), meanwhile(spark) as submit:
        submit(lambda: results.append(release_event.wait(30)))
        submit(
            lambda name: results.append(spark.sparkContext.getLocalProperty(name)),
            "spark.scheduler.pool",
        )
        assert results == []
        release_event.set()
    assert results == [True, "mine"]


def test_background_failure_propagates_without_masking_caller_exception(spark):
    results = []
    with pytest.raises(ZeroDivisionError), meanwhile(spark) as submit:
        submit(divmod, 1, 0)
    with pytest.raises(InterruptedError), meanwhile(spark) as submit:
        submit(divmod, 1, 0)
        submit(results.append, "ended")
        raise InterruptedError
    assert results == ["ended"]
