"""Tests for computation shared across trees, features and candidate models during training."""

from threading import Barrier, Event

import numpy as np
import pytest
from hazecast.models.linear import LeastSquares, fit_lasso, fit_ridge
from hazecast.operators import distributions
from hazecast.schemas import TARGET
from hazecast.session import run_concurrently, shared_while_running

ROWS = 40_000


def test_concurrent_ridge_and_lasso_fits_share_one_scan(spark, monkeypatch):
    df = spark.range(50).selectExpr("double(id) AS x", f"2D * id AS {TARGET}")
    calls = []
    original_of = LeastSquares.of
    start_barrier = Barrier(2)
    called_again = Event()

    def record_call(*args, **kwargs):
        calls.append(args)
        if len(calls) > 1:
            called_again.set()
        called_again.wait(2)
        return original_of(*args, **kwargs)

    def fit_weight(fit) -> float:
        start_barrier.wait()
        return fit(df, ["x"]).weights[0]

    monkeypatch.setattr(LeastSquares, "of", record_call)
    weights = run_concurrently(
        spark, [lambda: fit_weight(fit_ridge), lambda: fit_weight(fit_lasso)]
    )
    assert weights == pytest.approx([2, 2], abs=0.01) and len(calls) == 1
    fit_ridge(df, ["x"])
    assert len(calls) == 2


def test_failed_shared_call_can_be_retried():
    divisors = [2, 0]
    divide = shared_while_running(lambda x: x / divisors.pop())
    with pytest.raises(ZeroDivisionError):
        divide(6)
    assert divide(6) == 3


@pytest.mark.parametrize("sampled", ["x < 2000", "x >= 4000", "x % 3 = 0", "false"])
def test_medians_are_exact_regardless_of_sample_bias(spark, monkeypatch, sampled):
    df = spark.range(6_000).selectExpr("double(id) AS x", "int(id >= 3000) AS camp")
    monkeypatch.setattr(type(df), "sample", lambda self, *_, **__: self.filter(sampled))
    assert distributions.medians(df, ["x", "camp"], narrow_from=0) == {
        "x": 2999.5,
        "camp": 0.5,
    }
