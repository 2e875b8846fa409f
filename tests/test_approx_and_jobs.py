"""Approximate reports against exact brute force, and the stats job against its parts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelens.operators import cleaning, funnel, stats
from hirelens.plans import jobs, queries


def test_channel_reach_within_five_percent(spark, sf001):
    approx = {
        (r.month, r.source_channel): r.approx_candidates
        for r in queries.approx_channel_reach(spark, sf001).collect()
    }
    raw = queries.Tables(spark, sf001).raw("candidates")
    exact_df = (
        raw.where(F.col("application_date").isNotNull())
        .groupBy(
            F.trunc("application_date", "month").alias("month"),
            cleaning.standard_channel("source_channel").alias("source_channel"),
        )
        .agg(F.count_distinct("candidate_id").alias("n"))
    )
    exact = {(r.month, r.source_channel): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 2), (k, approx[k], n)


def _rank_ok(value, ordered, q):
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_time_in_stage_quantiles_within_one_percent_of_rank(spark, sf001):
    t = queries.Tables(spark, sf001)
    gaps = defaultdict(list)
    for r in funnel.stage_gaps(t.events).select("stage_name", "gap_days").collect():
        gaps[r.stage_name].append(r.gap_days)
    rows = queries.approx_time_in_stage(spark, sf001).collect()
    assert {r.stage_name for r in rows} == set(gaps)
    for r in rows:
        ordered = sorted(gaps[r.stage_name])
        assert r.n_candidates == len(ordered)
        assert _rank_ok(r.median_days, ordered, 0.5)
        assert _rank_ok(r.p90_days, ordered, 0.9)


def test_recruiter_span_counts_and_median(spark, sf001):
    t = queries.Tables(spark, sf001)
    spans = defaultdict(list)
    cands = defaultdict(set)
    for r in funnel.candidate_spans(t.events, t.recruiters, by_name=False).collect():
        spans[r.recruiter_name].append(r.span_days)
        cands[r.recruiter_name].add(r.candidate_id)
    for r in queries.approx_recruiter_span(spark, sf001).collect():
        ordered = sorted(spans[r.recruiter_name])
        exact_n = len(cands[r.recruiter_name])
        assert abs(r.candidates_handled - exact_n) <= 0.02 * exact_n + 1e-9
        assert _rank_ok(r.median_tth_days, ordered, 0.5)
        assert abs(r.avg_tth_days - sum(ordered) / len(ordered)) < 1e-9


def test_stats_job_equals_its_three_tests(spark, sf0001, scratch_dir):
    clean_dir = os.path.join(scratch_dir, "clean")
    jobs.clean_hiring_tables(spark, sf0001, clean_dir)
    clean = jobs.read_layer(spark, clean_dir, clean=True)
    verdicts = {r.test_name: r for r in jobs.hiring_stats_job(clean).collect()}
    c, e, o, rec = clean["candidates"], clean["pipeline_events"], clean["offers"], clean["recruiters"]
    tt = stats.linkedin_tth_ttest(funnel.hire_durations(c, o)).first()
    chi = stats.recruiter_reason_chi_square(e, rec).first()
    pr = stats.speed_acceptance_correlation(e, rec, o).first()
    for name, row, stat in [
        ("ttest_linkedin_tth", tt, tt.t_stat),
        ("chi2_recruiter_reason", chi, chi.chi2),
        ("pearson_speed_acceptance", pr, pr.r),
    ]:
        v = verdicts[name]
        # Two separate aggregations may merge partial sums in a different order.
        assert v.statistic == pytest.approx(stat, rel=1e-9) and v.dof == float(row.dof)
        assert v.p_value == pytest.approx(row.p_value, rel=1e-9, abs=1e-12)
        assert v.significant == row.significant


def test_inferred_csv_schema_types(spark, sf0001, scratch_dir):
    from hirelens.sources.readers import csv_scan_inferred, read_table
    from hirelens.sources.sinks import csv_sink

    feed = os.path.join(scratch_dir, "candidates")
    raw = read_table(spark, sf0001, "candidates")
    csv_sink(raw, feed)
    inferred = csv_scan_inferred(spark, feed)
    types = dict(inferred.dtypes)
    assert types["candidate_id"] in ("int", "bigint")
    assert types["application_date"] == "date"
    assert inferred.count() == raw.count()
