"""The JVM tail probabilities agree with the plain-Python ones and with closed forms."""

from __future__ import annotations

import math

import pytest
from hirelens.functions import distributions as dist


def test_t_tail_matches_python_and_closed_forms(spark):
    rows = [(t, d) for d in [1.0, 2.0, 3.0, 7.0, 30.0, 842.0, 1e4, 1e5] for t in [0.0, 0.3, 1.0, 2.8, 9.0, -4.0]]
    got = (
        dist.with_t_two_sided(spark.createDataFrame(rows, "t double, dof double"), "t", "dof", "p")
        .collect()
    )
    for r in got:
        assert r.p == pytest.approx(dist.t_two_sided(r.t, r.dof), rel=1e-9, abs=1e-15)
        if r.dof == 1.0:
            assert r.p == pytest.approx(1 - 2 * math.atan(abs(r.t)) / math.pi, rel=1e-12, abs=1e-15)
        if r.dof == 2.0:
            assert r.p == pytest.approx(1 - abs(r.t) / math.sqrt(2 + r.t**2), rel=1e-12, abs=1e-15)


def test_chi2_tail_matches_python_and_closed_forms(spark):
    rows = [(x, d) for d in [1.0, 2.0, 3.0, 12.0, 826.0, 1e4] for x in [0.0, 0.5, 5.4, 20.0, d, 1.3 * d + 7]]
    got = (
        dist.with_chi2_upper(spark.createDataFrame(rows, "x double, dof double"), "x", "dof", "p")
        .collect()
    )
    for r in got:
        assert r.p == pytest.approx(dist.chi2_upper(r.x, r.dof), rel=1e-9, abs=1e-15)
        if r.dof == 1.0:
            assert r.p == pytest.approx(math.erfc(math.sqrt(r.x / 2)), rel=1e-10, abs=1e-15)
        if r.dof == 2.0:
            assert r.p == pytest.approx(math.exp(-r.x / 2), rel=1e-10, abs=1e-15)


def test_t_tail_large_dof_approaches_normal(spark):
    rows = [(t, 1e9) for t in [0.3, 1.0, 2.0, 5.0]]
    got = (
        dist.with_t_two_sided(spark.createDataFrame(rows, "t double, dof double"), "t", "dof", "p")
        .collect()
    )
    for r in got:
        assert r.p == pytest.approx(math.erfc(abs(r.t) / math.sqrt(2)), rel=1e-6)


def test_undefined_inputs_give_null(spark):
    df = spark.createDataFrame([(None, 3.0), (1.0, 0.0), (1.0, None)], "v double, dof double")
    got = dist.with_chi2_upper(dist.with_t_two_sided(df, "v", "dof", "t"), "v", "dof", "c").collect()
    assert all(r.t is None and r.c is None for r in got)
