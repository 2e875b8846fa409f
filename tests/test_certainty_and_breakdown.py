"""Intervals, acceptance effects and reach against brute force on small made-up funnels."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest

from hirelens.operators import breakdown, certainty

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("days", [[7], [3, 9], [1, 2, 2, 30], [5, 1, 8, 8, 40]])
def test_interval_bounds_hold_over_all_resamples(spark, days):
    rows = [(None, d) for d in days] + [("Sales", 4), ("Sales", None), ("Legal", None)]
    found = certainty.median_intervals(spark.createDataFrame(rows, "department string, days_to_hire int")).collect()
    by_name = {row.department: row for row in found}
    assert set(by_name) == {None, "Sales"}
    assert tuple(by_name["Sales"]) == ("Sales", 1, 4.0, 4.0, 4.0)
    got = by_name[None]
    assert (got.hires, got.median_days) == (len(days), np.median(days))
    every = np.median(np.array(list(product(days, repeat=len(days)))), axis=1)
    assert (every < got.low_days).mean() <= 0.035 and (every <= got.low_days).mean() >= 0.015
    assert (every > got.high_days).mean() <= 0.035 and (every >= got.high_days).mean() >= 0.015


def test_effects_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(3)
    levels, departments, channels = ["Junior", "Senior", None], ["Sales", "Legal"], ["LinkedIn", "Referral", "Unknown"]
    people = [
        (i, levels[rng.integers(3)], departments[rng.integers(2)], channels[rng.integers(3)]) for i in range(150)
    ]
    offers = [(i, bool(rng.random() < (0.8 if level == "Senior" else 0.4))) for i, level, *_ in people]
    got = certainty.acceptance_factors(
        spark.createDataFrame(people, "candidate_id long, role_level string, department string, source_channel string"),
        spark.createDataFrame([*offers, (1, None), (999, True)], "candidate_id long, accepted boolean"),
    ).collect()
    assert len(got) == 8
    bases = {row.factor: row for row in got if row.std_error is None}
    assert len(bases) == 3
    others = [row for row in got if row.std_error is not None]
    for row in got:
        at = certainty.FACTORS.index(row.factor) + 1
        held = [i for i, person in enumerate(people) if person[at] == row.value]
        assert (row.offers, row.accepted) == (len(held), sum(offers[i][1] for i in held))
        assert row.offers <= bases[row.factor].offers
    # One row per offer here, and plain steps down the slope.
    design = np.array([
        [1.0, *(person[certainty.FACTORS.index(row.factor) + 1] == row.value for row in others)] for person in people
    ])
    answers, free = np.array([yes for _, yes in offers], float), np.array([0.0] + [1.0] * len(others))
    effects = np.zeros(len(free))
    for _ in range(20_000):
        chance = 1 / (1 + np.exp(-design @ effects))
        effects -= 0.01 * (design.T @ (chance - answers) + free * effects)
    bend = (design.T * (chance * (1 - chance))) @ design + np.diag(free)
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    np.testing.assert_allclose([row.effect for row in others], effects[1:], atol=1e-6)
    np.testing.assert_allclose([row.std_error for row in others], errors[1:], atol=1e-6)
    np.testing.assert_allclose([row.high - row.low for row in others], 2 * 1.96 * errors[1:], atol=1e-5)


def test_effects_need_both_answers(spark):
    people = spark.createDataFrame(
        [(1, "Senior", None, "LinkedIn")],
        "candidate_id long, role_level string, department string, source_channel string",
    )
    for rows in ([], [(1, True)], [(1, False), (1, None)]):
        offers = spark.createDataFrame(rows, "candidate_id long, accepted boolean")
        assert certainty.acceptance_factors(people, offers).collect() == []


def test_reach_of_any_span_from_daily_summaries(spark, scratch_dir):
    rng = np.random.default_rng(5)
    seen = [(int(rng.integers(4_000)), int(day)) for day in [*rng.integers(0, 20, 30_000), 45]]
    rows = [(candidate, DAY + dt.timedelta(days=day)) for candidate, day in seen]
    events = spark.createDataFrame([*rows, (None, DAY), (1, None)], "candidate_id long, event_date date")
    breakdown.daily_reach(events).write.parquet(f"{scratch_dir}/days")
    got = breakdown.reach_by_period(spark.read.parquet(f"{scratch_dir}/days"), spans=(1, 10)).collect()
    assert len(got) == 2 * 46
    for row in got:
        last = (row.day - DAY).days
        exact = len({candidate for candidate, day in seen if last - row.span_days < day <= last})
        assert abs(row.approx_candidates - exact) <= max(2, 0.05 * exact)
    assert breakdown.reach_by_period(breakdown.daily_reach(events.limit(0))).collect() == []
