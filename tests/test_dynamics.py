"""Survival, change points, load, outlook and ranks on small made-up funnels with known answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hirelens.operators import dynamics, forecast

DAY = dt.date(2024, 1, 1)
OFFER = "Offer Extended"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def events_frame(spark, rows):
    """rows: event_id, candidate_id, stage_name, day, recruiter_id, outcome."""
    data = [(e, c, s, day(d), r, o) for e, c, s, d, r, o in rows]
    return spark.createDataFrame(
        data,
        "event_id long, candidate_id long, stage_name string, event_date date, recruiter_id long, outcome string",
    )


def test_survival_counts_those_still_waiting(spark):
    candidates = spark.createDataFrame(
        [(i, "Sales", day(0)) for i in range(1, 6)] + [(6, None, day(3)), (7, "Sales", None), (8, "Sales", day(99))],
        "candidate_id long, department string, application_date date",
    )
    events = events_frame(spark, [
        (1, 1, OFFER, 4, 1, "pass"), (2, 2, "Phone Screen", 2, 1, " Fail "), (3, 3, "Phone Screen", 20, 1, None),
        (4, 4, OFFER, 9, 1, "pass"), (5, 5, OFFER, 6, 1, "pass"),
    ])
    offers = spark.createDataFrame(
        [(1, 1, day(5), True), (2, 4, day(10), True), (3, 5, day(7), False), (4, 6, day(2), True), (5, 3, day(21), True)],
        "offer_id long, candidate_id long, offer_date date, accepted boolean",
    )
    got = dynamics.time_to_hire_survival(candidates, events, offers).collect()
    # Followed in Sales: hired on day 5 and 10, failed on 2, declined on 7, still waiting on 20.
    assert {tuple(row)[:4]: row.not_hired_share for row in got} == {
        ("Sales", 5, 4, 1): 0.75, ("Sales", 10, 2, 1): 0.375, (None, 0, 1, 1): 0.0
    }


def scores(offers, accepted, cuts):
    total, bounds = 0.0, [0, *cuts, len(offers)]
    for a, b in zip(bounds, bounds[1:], strict=False):
        n, yes = sum(offers[a:b]), sum(accepted[a:b])
        total += 2 * math.log(sum(offers))
        total -= 2 * sum(k * math.log(k / n) for k in (yes, n - yes) if k)
    return total


@pytest.mark.parametrize("seed", range(12))
def test_periods_are_the_best_of_all_cuts(seed):
    random = np.random.default_rng(seed)
    offers = random.integers(1, 9, 9)
    accepted = random.binomial(offers, [0.9] * 4 + [0.1] * 5) if seed % 3 else offers * (np.arange(9) % 2)
    every = [list(cuts) for k in range(9) for cuts in combinations(range(1, 9), k)]
    least = min(scores(offers, accepted, cuts) for cuts in every)
    want = min((len(c), c) for c in every if scores(offers, accepted, c) <= least + 1e-9)[1]
    assert dynamics.best_periods(offers, accepted) == [0, *want]


def test_a_fall_in_acceptance_is_found(spark):
    rows = [(i, day(i // 10), i % 10 < (8 if i < 300 else 3)) for i in range(600)] + [(900, day(2), None)]
    offers = spark.createDataFrame(rows, "offer_id long, offer_date date, accepted boolean")
    got = dynamics.acceptance_change_points(offers).orderBy("period_start").collect()
    assert [tuple(row) for row in got] == [
        (day(0), day(29), 300, 240, 0.8, None),
        (day(30), day(59), 300, 90, 0.3, pytest.approx(-0.5)),
    ]
    steady = dynamics.acceptance_change_points(offers.where("offer_id < 300")).collect()
    assert len(steady) == 1 and dynamics.acceptance_change_points(offers.limit(0)).count() == 0


def test_delay_follows_load(spark):
    recruiters = spark.createDataFrame([(1, "Ana"), (2, "Bo")], "recruiter_id long, name string")
    rows = [
        (1, 1, "Application Review", 0, 1, "pass"), (2, 1, "Phone Screen", 2, 1, "fail"),
        (3, 2, "Application Review", 1, 1, "pass"), (4, 2, "Phone Screen", 5, 2, "pass"),
        (5, 3, "Application Review", 1, 1, "pass"), (6, 3, "Phone Screen", 1, 9, "pass"),
        (7, 4, "Application Review", 5, 2, "pass"), (8, 4, "Phone Screen", 9, 2, "pass"),
    ]
    got = {row.recruiter_id: row for row in dynamics.load_and_delay(events_frame(spark, rows), recruiters).collect()}
    # Ana: one waits on day 0 (2 days), two on day 1 (4 and 0 days, the latter moved on at once).
    assert tuple(got[1])[:3] == (1, "Ana", 3)
    assert (got[1].mean_load, got[1].mean_days) == (pytest.approx(5 / 3), 2.0)
    assert got[1].slope == pytest.approx(0.0) and got[1].r == pytest.approx(0.0)
    assert tuple(got[2]) == (2, "Bo", 1, 2.0, 4.0, None, None) and 9 not in got


def test_outlook_of_a_funnel_with_a_loop_and_a_dead_end(spark):
    rows, number = [], 0
    paths = (
        [(["a", "b", OFFER], "pass")] * 2 + [(["a", "b", "a", "b", OFFER], "pass")] + [(["a", "b"], "fail")]
        + [(["a"], None)] * 3 + [(["c", "c"], "withdrawn"), (["b"], "pass")]
    )
    for candidate, (stages, outcome) in enumerate(paths):
        for i, stage in enumerate(stages):
            number += 1
            last = i == len(stages) - 1
            rows.append((number, candidate, stage, 3 * i, 1, outcome if last else "pass"))
    got = {row.stage_name: row for row in dynamics.stage_outlook(events_frame(spark, rows)).collect()}
    # From b: 3 of 5 moves lead to an offer, 1 back to a, 1 fails. From a every move leads to b.
    assert got["b"].offer_chance == pytest.approx(0.75) and got["a"].offer_chance == pytest.approx(0.75)
    assert (got["a"].exits, got["a"].waiting, got["a"].expected_offers) == (5, 3, pytest.approx(2.25))
    # Each way back to a adds six days and happens with odds 1 to 4.
    assert got["b"].days_to_offer == pytest.approx(3 + 6 / 4) and got["a"].days_to_offer == pytest.approx(7.5)
    assert tuple(got["offer extended"])[1:4] == (3, 1.0, 0.0)
    assert (got["c"].offer_chance, got["c"].days_to_offer) == (0.0, None)


def test_rank_test_equals_sorted_ranks(spark):
    random = np.random.default_rng(4)
    rows = [(str(random.choice(["x", "y", "z"])), int(random.integers(0, 12))) for _ in range(90)]
    frame = spark.createDataFrame([*rows, ("x", None)], "source_channel string, days_to_hire int")
    values = sorted(days for _, days in rows)
    rank = {v: np.mean([i + 1 for i, other in enumerate(values) if other == v]) for v in values}
    groups = defaultdict(list)
    for channel, days in rows:
        groups[channel].append(days)
    h = 12 / (90 * 91) * sum(len(g) * (np.mean([rank[v] for v in g]) - 45.5) ** 2 for g in groups.values())
    h /= 1 - sum(values.count(v) ** 3 - values.count(v) for v in set(values)) / (90**3 - 90)
    for row in dynamics.tth_rank_test(frame).collect():
        group = groups[row.source_channel]
        assert (row.hires, row.median_days, row.dof) == (len(group), np.median(group), 2)
        assert row.mean_rank == pytest.approx(np.mean([rank[v] for v in group]))
        assert row.h == pytest.approx(h) and row.p_value == pytest.approx(math.exp(-h / 2))
    for same in (frame.where("source_channel = 'x'"), frame.where("days_to_hire = 3")):
        assert {(row.h, row.p_value, row.significant) for row in dynamics.tth_rank_test(same).collect()} == {(None,) * 3}


def test_backtest_knows_only_the_past(spark):
    hires = [4, 6, 8, 10, 2]
    series = spark.createDataFrame(
        [(dt.date(2024, i + 1, 1), i, h) for i, h in enumerate(hires)], "month_dt date, month_num int, hires long"
    )
    tests = forecast.forecast_backtest(series)
    got = {(row.origin_month.month, row.step): tuple(row)[3:] for row in tests.collect()}
    assert got == {
        (3, 1): (10, pytest.approx(10.0), 6.5), (3, 2): (2, pytest.approx(12.0), 6.5), (4, 1): (2, pytest.approx(12.0), 8.25)
    }
    errors = {row.step: tuple(row)[1:] for row in forecast.forecast_errors(tests).collect()}
    assert errors == {1: (2, pytest.approx(5.0), pytest.approx(4.875)), 2: (1, pytest.approx(10.0), 4.5)}
