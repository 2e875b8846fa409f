"""Small hand-built inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hirelens.functions.expressions import pct, rounded_ratio, strip_white
from hirelens.operators import cleaning, forecast, funnel, stats
from hirelens.sources import schemas

D = dt.date


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.PIPELINE_EVENTS)


def _ev(eid, cand, stage, day, rec=1, outcome="pass", reason=None):
    return (eid, cand, stage, day, rec, outcome, reason, dt.datetime.combine(day, dt.time(9)))


def test_pct_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(1, 16, 1), (201, 20000, 2), (1, 0, 1), (-1, 8, 1), (1, 8, 1)], "a long, b long, d int")
    got = [
        (r[0], r[1], r[2])
        for r in df.select(
            pct("a", "b", 1).alias("p1"), pct("a", "b", 2).alias("p2"), rounded_ratio("a", "b", 0).alias("r0")
        ).collect()
    ]
    assert got[0][0] == 6.3
    assert got[1][1] == 1.01
    assert got[2] == (None, None, None)
    assert got[3][0] == -12.5 and got[4][0] == 12.5
    # 1/8 = 0.125: two places round the half away from zero
    assert got[4][1] == 12.5 and got[3][1] == -12.5


def test_strip_white_removes_unicode_blanks(spark):
    df = spark.createDataFrame([("  a b\t",), (" x　",), ("  ",)], "s string")
    assert [r[0] for r in df.select(strip_white("s")).collect()] == ["a b", "x", ""]


def test_dedup_keeps_earliest_dated_row(spark):
    rows = [
        (1, "C", "Referral", D(2024, 1, 3), "Mid", "Sales"),
        (1, "B", "Referral", D(2024, 1, 1), "Mid", "Sales"),
        (1, "A", "Referral", None, "Mid", "Sales"),
        (2, "Zed", None, None, None, None),
        (2, "Amy", None, None, None, None),
    ]
    out = cleaning.dedup_candidates(spark.createDataFrame(rows, schemas.CANDIDATES))
    got = {r.candidate_id: r.name for r in out.collect()}
    assert got == {1: "B", 2: "Amy"}


def test_standard_channel_cases(spark):
    raw = [" li ", "via LINKEDIN", "linked in ads", " Campus ", " ", None, "Linkedln", "Linked  In", "LinkedIn.com\t"]
    df = spark.createDataFrame([(s,) for s in raw], "source_channel string")
    got = [r[0] for r in df.select(cleaning.standard_channel("source_channel")).collect()]
    assert got == ["LinkedIn", "LinkedIn", "linked in ads", "Campus", "", "Unknown", "Linkedln", "Linked  In", "LinkedIn"]


def test_standardise_is_idempotent(spark):
    raw = [" li ", " Job Board", None, "", "Café Talks "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(raw)], "candidate_id long, source_channel string")
    once = cleaning.standardise_channels(df)
    twice = cleaning.standardise_channels(once)
    assert once.collect() == twice.collect()


def test_missing_reason_rates(spark):
    rows = [
        _ev(1, 1, "Phone Screen", D(2024, 1, 1)),
        _ev(2, 2, "Phone Screen", D(2024, 1, 1)),
        _ev(3, 3, "Phone Screen", D(2024, 1, 1)),
        _ev(4, 4, "Phone Screen", D(2024, 1, 1), outcome="fail", reason="Skills gap"),
        _ev(5, 5, "Phone Screen", D(2024, 1, 1), outcome="fail"),
    ]
    r = cleaning.missing_reason_rate(_events(spark, rows)).first()
    assert (r.rate_as_written, r.rate_documented) == (200.0, 50.0)


def test_date_inversion_flag(spark):
    rows = [
        (1, 1, D(2024, 1, 10), D(2024, 1, 17), True, D(2024, 1, 5), "Band 1"),
        (2, 2, D(2024, 1, 10), D(2024, 1, 17), True, D(2024, 1, 10), "Band 1"),
        (3, 3, D(2024, 1, 10), D(2024, 1, 17), True, D(2024, 2, 1), "Band 1"),
        (4, 4, D(2024, 1, 10), D(2024, 1, 17), None, None, None),
    ]
    out = cleaning.flag_offer_date_inversions(spark.createDataFrame(rows, schemas.OFFERS))
    assert [r.date_inversion_flag for r in out.orderBy("offer_id").collect()] == [True, False, False, False]


def test_time_in_stage_quantiles(spark):
    # One candidate per gap: stage A then B, gaps of 1, 2, 3 and 10 days.
    rows = []
    for i, gap in enumerate([1, 2, 3, 10]):
        rows.append(_ev(10 * i, i, "A", D(2024, 1, 1)))
        rows.append(_ev(10 * i + 1, i, "B", D(2024, 1, 1) + dt.timedelta(days=gap)))
    r = funnel.time_in_stage(_events(spark, rows)).first()
    assert (r.stage_name, r.median_days, r.p90_days, r.n_candidates) == ("A", 2.5, 7.9, 4)


def test_source_channel_roi_minimum_and_null_rate(spark):
    cands = [(i, f"n{i}", "Small", D(2024, 1, 1), "Mid", "Sales", True) for i in range(9)]
    cands += [(100 + i, f"m{i}", "Big", D(2024, 1, 1), "Mid", "Sales", True) for i in range(10)]
    c = spark.createDataFrame(cands, schemas.CLEAN_CANDIDATES)
    o = spark.createDataFrame([], schemas.OFFERS)
    rows = funnel.source_channel_roi(c, o).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.source_channel, r.applications, r.acceptance_rate_pct, r.source_quality_index) == ("Big", 10, None, 0.0)


def test_monthly_acceptance_counts_pending(spark):
    rows = [
        (1, 1, D(2024, 3, 2), D(2024, 3, 9), True, None, None),
        (2, 2, D(2024, 3, 5), D(2024, 3, 12), False, None, None),
        (3, 3, D(2024, 3, 9), D(2024, 3, 16), None, None, None),
    ]
    r = funnel.monthly_acceptance(spark.createDataFrame(rows, schemas.OFFERS)).first()
    assert (r.month, r.offers_extended, r.accepted, r.acceptance_rate_pct) == (D(2024, 3, 1), 3, 1, 33.3)


def test_time_to_hire_rounds_half_away(spark):
    c = spark.createDataFrame(
        [(1, "a", "x", D(2024, 1, 1), "Mid", "Sales", True), (2, "b", "x", D(2024, 1, 1), "Mid", "Sales", True)],
        schemas.CLEAN_CANDIDATES,
    )
    o = spark.createDataFrame(
        [(1, 1, D(2024, 1, 3), D(2024, 1, 10), True, None, None), (2, 2, D(2024, 1, 4), D(2024, 1, 11), True, None, None)],
        schemas.OFFERS,
    )
    r = funnel.time_to_hire_by_department(c, o).first()
    assert (r.hires, r.median_tth_days, r.mean_tth_days) == (2, 3.0, 3.0)


def test_namesakes_split_by_id_and_merge_by_name(spark):
    recruiters = spark.createDataFrame(
        [(1, "Sam Lee", None, D(2020, 1, 1), None), (2, "Sam Lee", None, D(2020, 1, 1), None)], schemas.RECRUITERS
    )
    ev = _events(spark, [_ev(1, 10, "Phone Screen", D(2024, 1, 1), rec=1), _ev(2, 11, "Phone Screen", D(2024, 1, 1), rec=2)])
    assert funnel.stage_conversion(ev, recruiters).count() == 2
    assert funnel.recruiter_performance(ev, recruiters).count() == 1


def test_ttest_closed_form(spark):
    df = spark.createDataFrame([(1.0, True), (3.0, True), (5.0, False), (7.0, False)], "v double, g boolean")
    r = stats.two_sample_ttest(df, "v", F.col("g")).first()
    assert r.dof == 2
    assert r.t_stat == pytest.approx(-2.828427, abs=1e-6)
    assert r.p_value == pytest.approx(1 - abs(r.t_stat) / math.sqrt(2 + r.t_stat**2), abs=1e-9)
    assert r.p_value == pytest.approx(0.105573, abs=1e-6)


def test_ttest_undefined_cases_are_null(spark):
    df = spark.createDataFrame([(2.0, True), (2.0, False), (2.0, False)], "v double, g boolean")
    r = stats.two_sample_ttest(df, "v", F.col("g")).first()
    assert (r.t_stat, r.p_value, r.significant) == (None, None, None)
    empty = spark.createDataFrame([(2.0, False), (3.0, False)], "v double, g boolean")
    r = stats.two_sample_ttest(empty, "v", F.col("g")).first()
    assert r.n1 == 0 and r.t_stat is None


def _cells(spark, table):
    rows = []
    for i, counts in enumerate(table):
        for j, n in enumerate(counts):
            rows += [(f"r{i}", f"c{j}")] * n
    return spark.createDataFrame(rows, "row string, col string")


def test_chi_square_yates_2x2(spark):
    r = stats.chi_square_test(_cells(spark, [[20, 10], [10, 20]]), "row", "col").first()
    assert r.dof == 1
    assert r.chi2 == pytest.approx(5.4, abs=1e-9)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(5.4 / 2)), abs=1e-12)
    assert r.p_value == pytest.approx(0.020137, abs=1e-6)


def test_chi_square_with_empty_cells(spark):
    r = stats.chi_square_test(_cells(spark, [[10, 0, 10], [10, 10, 0]]), "row", "col").first()
    assert (r.n_rows, r.n_cols, r.dof) == (2, 3, 2)
    assert r.chi2 == pytest.approx(20.0, abs=1e-9)
    assert r.p_value == pytest.approx(math.exp(-10), abs=1e-12)


def test_chi_square_yates_with_empty_cells(spark):
    # Observed [[5, 0], [0, 5]]: E = 2.5 everywhere, |O - E| - 0.5 = 2 in every cell.
    r = stats.chi_square_test(_cells(spark, [[5, 0], [0, 5]]), "row", "col").first()
    assert r.chi2 == pytest.approx(4 * 4 / 2.5, abs=1e-9)


def test_chi_square_single_row_has_no_dof(spark):
    r = stats.chi_square_test(_cells(spark, [[3, 4]]), "row", "col").first()
    assert (r.dof, r.chi2, r.p_value) == (0, 0.0, 1.0)


def test_pearson_closed_form(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    r = stats.pearson_test(df, "x", "y").first()
    assert r.r == pytest.approx(0.8, abs=1e-12)
    assert r.p_value == pytest.approx(0.2, abs=1e-9)
    assert r.direction == "positive" and r.dof == 2


def test_pearson_edge_cases(spark):
    two = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0)], "x double, y double")
    assert stats.pearson_test(two, "x", "y").first().p_value == 1.0
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    assert stats.pearson_test(line, "x", "y").first().p_value == 0.0
    flat = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = stats.pearson_test(flat, "x", "y").first()
    assert (r.r, r.p_value, r.direction) == (None, None, None)


def test_acceptance_rate_weights_events(spark):
    recruiters = spark.createDataFrame([(1, "Ann", None, D(2020, 1, 1), None)], schemas.RECRUITERS)
    ev = _events(
        spark,
        [_ev(1, 1, "A", D(2024, 1, 1)), _ev(2, 1, "B", D(2024, 1, 2)), _ev(3, 1, "C", D(2024, 1, 3)),
         _ev(4, 2, "A", D(2024, 1, 1)), _ev(5, 3, "A", D(2024, 1, 1))],
    )
    offers = spark.createDataFrame(
        [(1, 1, D(2024, 1, 5), D(2024, 1, 12), True, None, None), (2, 2, D(2024, 1, 5), D(2024, 1, 12), False, None, None)],
        schemas.OFFERS,
    )
    assert stats.recruiter_acceptance_rate(ev, recruiters, offers).first().acceptance_rate == 0.75


def test_monthly_series_skips_hire_only_months(spark):
    apps = spark.createDataFrame([(D(2024, 1, 1), 5), (D(2024, 3, 1), 4)], "month date, applications long")
    hires = spark.createDataFrame([(D(2024, 2, 1), 2), (D(2024, 3, 1), 1)], "month date, hires long")
    rows = forecast.monthly_hiring_series(apps, hires).orderBy("month_dt").collect()
    assert [(r.month_dt, r.month_num, r.hires) for r in rows] == [(D(2024, 1, 1), 0, 0), (D(2024, 3, 1), 1, 1)]


def _series(spark, hires):
    rows = [(D(2024, 1 + i, 1), i, 10, h, 0.0) for i, h in enumerate(hires)]
    return spark.createDataFrame(rows, "month_dt date, month_num int, applications long, hires long, mean_hires double")


def test_trend_projection_band_and_target(spark):
    s = _series(spark, [8, 6, 5, 4])
    fit = forecast.linear_trend(s, "hires")
    f = fit.first()
    assert f.slope == pytest.approx(-1.3) and f.intercept == pytest.approx(7.7)
    assert f.r2 == pytest.approx(0.965714, abs=1e-6)
    proj = forecast.project_hires(s)
    p = proj.orderBy("step").collect()
    assert [round(r.predicted_hires, 6) for r in p] == [2.5, 1.2, 0.0, 0.0, 0.0, 0.0]
    assert p[0].month_dt == D(2024, 5, 1) and p[0].month_num == 4
    assert p[-1].cumulative_hires == pytest.approx(3.7)
    res = forecast.trend_residuals(s).orderBy("month_num").collect()
    assert [round(r.fitted, 6) for r in res] == [7.7, 6.4, 5.1, 3.8]
    band = forecast.forecast_band(proj).orderBy("month_num").first()
    assert band.band_high - band.predicted_hires == pytest.approx(0.316228, abs=1e-6)
    t = forecast.target_shortfall(proj, 18.0, 3).first()
    assert t.projected == pytest.approx(3.7) and t.shortfall == pytest.approx(14.3)
    assert t.on_track is False and t.required_pace == 6.0


def test_one_month_fit_is_null_and_not_floored(spark):
    s = _series(spark, [5])
    fit = forecast.linear_trend(s, "hires")
    assert fit.first().slope is None
    proj = forecast.project_hires(s).collect()
    assert all(r.predicted_hires is None and r.band_low is None for r in proj)
    t = forecast.target_shortfall(forecast.project_hires(s), 18.0, 3).first()
    assert (t.projected, t.shortfall, t.on_track) == (None, None, None)


def test_distinct_ids_are_kept(spark):
    rows = [(i % 7, f"n{i}", None, D(2024, 1, 1 + i % 5), None, None) for i in range(40)]
    df = spark.createDataFrame(rows, schemas.CANDIDATES)
    out = cleaning.dedup_candidates(df)
    assert sorted(r[0] for r in out.select("candidate_id").collect()) == list(range(7))
    assert cleaning.dedup_candidates(out).collect() == out.collect()


def test_standard_band_spellings(spark):
    from hirelens.operators.insights import standard_band

    raw = ["Band 3", "band 3", "Band 2 ", "B4", None, "band05", "Grade A"]
    df = spark.createDataFrame([(s,) for s in raw], "b string")
    got = [r[0] for r in df.select(standard_band("b")).collect()]
    assert got == ["Band 3", "Band 3", "Band 2", "Band 4", "Unknown", "Band 5", "Grade A"]


def test_neighbours_split_hot_groups_exactly(spark):
    from hirelens.operators.sequences import with_neighbours

    # Made-up sequence: key 1 is hot (200 rows), keys 2-5 are small, one NULL key.
    rows = [(1, d // 3, d, f"s{d}") for d in range(200)]
    rows += [(k, d, 1000 * k + d, None if d == 1 else f"t{d}") for k in range(2, 6) for d in range(3)]
    rows += [(None, 0, 9999, "x")]
    df = spark.createDataFrame(rows, "k long, day int, id long, v string")
    got = with_neighbours(df, "k", ["day", "id"], ["v", "id"], hot_rows=50)
    plain = with_neighbours(df, "k", ["day", "id"], ["v", "id"], hot_rows=10_000)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    by_id = {r.id: r for r in got.collect()}
    assert by_id[0].prev_id is None and by_id[0].next_id == 1
    assert all(by_id[i].next_id == i + 1 and by_id[i + 1].prev_id == i for i in range(199))
    assert by_id[2001].prev_v == "t0" and by_id[2000].next_v is None and by_id[2002].prev_v is None
    assert by_id[9999].next_v is None


def test_assign_ids_matches_row_number(spark):
    from pyspark.sql import Window

    from hirelens.operators.identity import assign_ids

    # Made-up rows: repeated dates, NULL dates, ids out of order.
    rows = [(i, None if i % 7 == 0 else D(2024, 1, 1 + (i * 5) % 20)) for i in range(300, 0, -1)]
    df = spark.createDataFrame(rows, "candidate_id long, application_date date")
    order = [F.col("application_date").asc_nulls_last(), F.col("candidate_id").asc_nulls_last()]
    got = {r.candidate_id: r.seq_id for r in assign_ids(df, "seq_id", order, partitions=13).collect()}
    want = {
        r.candidate_id: r.n
        for r in df.select("candidate_id", F.row_number().over(Window.orderBy(*order)).alias("n")).collect()
    }
    assert got == want


def test_distinct_rows_lie_together_in_tasks_of_limited_size(spark):
    from hirelens.operators.sequences import distinct_by

    # Made-up rows: 400 keys with two rows each, all of them twice, and rows without a key.
    rows = spark.range(1600).selectExpr("id % 400 AS k", "id % 800 AS v").union(spark.sql("SELECT NULL, id FROM range(9)"))
    for ranges in (False, True):
        dealt = distinct_by(rows, "k", hot_rows=100, rows_per_task=20, ranges=ranges)
        placed = dealt.withColumn("task", F.spark_partition_id())
        assert {(r.k, r.v) for r in placed.collect()} == {(v % 400, v) for v in range(800)}
        assert placed.count() == 800
        assert placed.groupBy("k").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
        assert placed.select("task").distinct().count() > 40
    hot = distinct_by(rows.selectExpr("k * 0 AS k", "v"), "k", hot_rows=100)
    assert sorted(r.v for r in hot.collect()) == list(range(800))
