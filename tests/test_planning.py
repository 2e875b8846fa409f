"""Worklists, backlogs and headcount plans on few rows with answers worked out by hand.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens.operators import funnel, headcount, insights, workload
from hirelens.sources import schemas

APPLIED = "candidate_id long, application_date date, name string, source_channel string, role_level string, department string"


def day(number: int, month: int = 6) -> dt.date:
    return dt.date(2024, month, number)


def events(spark, rows):
    full = [(n, c, stage, d, r, outcome, None, None) for n, c, stage, d, r, outcome in rows]
    return spark.createDataFrame(full, schemas.PIPELINE_EVENTS)


def test_stalled_candidates(spark):
    applied = [(1, day(1)), (2, day(1)), (3, day(25)), (4, day(26)), (5, day(28)), (6, None), (1, day(3))]
    candidates = spark.createDataFrame([(*row, None, None, None, None) for row in applied], APPLIED)
    steps = [
        (1, 1, "Phone Screen", day(20), 7, "pass"),
        (2, 1, "Final Round", day(26), 8, None),
        (3, 2, " offer extended", day(2), 7, "Pass "),
        (4, 9, "Phone Screen", day(10), None, "pending"),
        (5, 9, "Final Round", day(1, 7), 7, "fail"),
    ]
    got = workload.stalled_candidates(candidates, events(spark, steps)).collect()
    assert {tuple(row) for row in got} == {
        (1, "Final Round", 8, day(26), 4, "warning"),
        (3, None, None, day(25), 5, "warning"),
        (4, None, None, day(26), 4, "warning"),
        (9, "Phone Screen", None, day(10), 20, "breach"),
    }


def test_daily_backlog_counts_a_candidate_once_a_day(spark):
    steps = [
        (1, 1, "A", day(1), 7, "pass"),
        (2, 1, "B ", day(1), 7, "pass"),
        (3, 1, "b", day(9), 7, "fail"),
        (4, 2, "A", day(10), 7, "withdrawn"),
        (5, None, "A", day(30), 7, "pass"),
    ]
    got = workload.daily_stage_backlog(events(spark, steps)).collect()
    assert {tuple(row) for row in got} == {(day(i), "b", 1, int(i > 6)) for i in range(1, 9)}


def test_recruiter_delay_against_all_others(spark):
    gaps = [(1, 7, 2), (2, 7, 4), (3, 8, 10), (4, 8, 20), (5, 9, 0), (6, 999, 5)]
    steps = []
    for candidate, recruiter, days in gaps:
        steps.append((candidate, candidate, "A", day(1), recruiter, "pass"))
        steps.append((candidate + 100, candidate, "B", day(1 + days), 7, "pending"))
    recruiters = spark.createDataFrame([(7, "Ann"), (8, "Ann"), (9, "Bo")], "recruiter_id long, name string")
    got = workload.recruiter_stage_delay(events(spark, steps), recruiters).collect()
    assert {tuple(row) for row in got} == {
        (7, "A", "Ann", 2, 3.0, 10.0, 0.3), (8, "A", "Ann", 2, 15.0, 2.0, 7.5), (9, "A", "Bo", 1, 0.0, 7.0, 0.0),
    }


@pytest.fixture
def roles(spark):
    rows = [(1, " Sales", 2, day(1), None), (2, "sales", None, day(1), None), (3, None, 0, day(1), day(9)), (4, "Ops", 3, day(5), None)]
    return spark.createDataFrame(
        rows, "role_id long, department string, headcount_target int, open_date date, closed_date date"
    )


@pytest.fixture
def sheet(spark):
    offers = [(10, day(7), True), (11, day(3), True), (12, day(2), False), (13, day(2), None), (14, day(1), True), (15, day(1), True)]
    links = [(10, 1), (11, 1), (12, 1), (13, 2), (14, None), (15, 99), (77, 2), (11, 1)]
    return (
        spark.createDataFrame(links, schemas.OFFER_ROLES),
        spark.createDataFrame(offers, "offer_id long, offer_date date, accepted boolean"),
    )


def test_role_fill_status(roles, sheet):
    got = headcount.role_fill_status(roles, *sheet).collect()
    assert {tuple(row) for row in got} == {
        (1, " Sales", 2, 3, 2, 0, day(7), 6), (2, "sales", 1, 1, 0, 1, None, None),
        (3, None, 0, 0, 0, 0, None, None), (4, "Ops", 3, 0, 0, 3, None, None),
    }


def test_headcount_plan(spark, roles, sheet):
    candidates = spark.createDataFrame([(day(1, 5),), (day(1, 6),)], "application_date date")
    got = headcount.headcount_plan(roles, *sheet, candidates).collect()
    # Sales hired 0 and 2 people in two months: a trend of 4, 6 and 8 more.
    assert {tuple(row) for row in got} == {
        ("sales", 1, 18.0, -17.0, True, 1 / 3), ("ops", 3, 0.0, 3.0, False, 1.0), (None, 0, 0.0, 0.0, True, 0.0),
    }
    short = headcount.headcount_plan(roles, *sheet, candidates.limit(0)).collect()
    assert {(row.department, row.on_track) for row in short} == {("sales", None), ("ops", None), (None, None)}


def test_contributions_add_up_to_the_change(spark):
    people = [(i, day(1, 1), None, "x", None, "AB"[i % 2]) for i in range(8)]
    made = [(i, day(2, 2), i < 2) for i in range(4)] + [(i, day(2, 11), i != 5) for i in range(4, 8)]
    offers = spark.createDataFrame(made, "candidate_id long, offer_date date, accepted boolean")
    candidates = spark.createDataFrame(people, APPLIED)
    rows = insights.hiring_change_drivers(candidates, offers).where("metric = 'acceptance'").collect()
    assert {row.quarter for row in rows} == {day(1, 10)}
    by_team = {row.segment: row.contribution for row in rows if row.dimension == "department"}
    # Overall from 50 to 75: A went from 50 to 100 and B stayed, each half of the offers.
    assert by_team == {"A": 25.0, "B": 0.0}
    assert [row.contribution for row in rows if row.dimension == "source_channel"] == [25.0]


def test_namesakes_who_share_a_candidate(spark):
    steps = [
        (1, 1, "A", day(1), 7, "pass"), (2, 1, "B", day(5), 7, "pass"),
        (3, 1, "C", day(6), 8, "pass"), (4, 1, "D", day(8), 8, "fail"),
        (5, 2, "A", day(1), 7, "fail"), (6, 3, "A", day(1), 9, "fail"),
    ]
    recruiters = spark.createDataFrame([(7, "Ann"), (8, "Ann"), (9, "Bo")], "recruiter_id long, name string")
    got = funnel.recruiter_performance(events(spark, steps), recruiters).collect()
    assert {tuple(row) for row in got} == {("Ann", 2, 2.0, 2.0), ("Bo", 1, 0.0, 0.0)}
