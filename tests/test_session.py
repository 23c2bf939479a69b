import time

import pytest

from firstlight.session import run_concurrently


def test_run_concurrently_returns_results_in_submission_order(spark):
    assert run_concurrently(spark, lambda: time.sleep(0.1), lambda: 2) == [None, 2]
    assert run_concurrently(spark) == []


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
