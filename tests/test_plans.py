"""Plan shape of every report: no all-pairs joins, no row-at-a-time Python,
Python only after facts are aggregated, and filters reaching the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from hirelens.plans import queries

REPORTS = [
    name
    for name in (
        "dedup_candidates standardise_channels clean_candidates orphan_candidates clean_stage_events "
        "missing_reason_rate flag_offer_date_inversions stage_conversion time_in_stage "
        "time_in_stage_by_quarter source_channel_roi channel_funnel_by_cohort monthly_acceptance "
        "acceptance_by_level_quarter acceptance_change_by_quarter hire_durations "
        "time_to_hire_by_department time_to_hire_by_quarter recruiter_performance rejection_reasons "
        "final_stage_passers channel_tth_summary linkedin_tth_ttest department_tth_ttest "
        "channel_ttest_by_department recruiter_reason_chi_square reason_chi_square_by_stage "
        "recruiter_median_span recruiter_acceptance_rate recruiter_speed_summary "
        "speed_acceptance_correlation monthly_applications monthly_hires monthly_hiring_series "
        "hire_trend_fit hire_trend_residuals hire_projection target_shortfall forecast_band "
        "application_trend hire_forecast_by_department cleaning_audit validation_summary "
        "check_primary_keys check_foreign_keys check_column_rules candidate_journey stage_attrition "
        "stage_sequence_check expired_pending_offers role_headcount_summary late_event_audit "
        "recruiter_scorecard funnel_snapshot_as_known approx_channel_reach approx_time_in_stage "
        "approx_recruiter_span offer_band_acceptance reapplication_summary recruiter_monthly_load"
    ).split()
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _operators(text: str) -> list[tuple[int, str]]:
    out = []
    for line in text.splitlines():
        m = re.match(r"^([\s:+|-]*)(\w+)", line)
        if m and m.group(2)[0].isupper():
            out.append((len(m.group(1)), m.group(2)))
    return out


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, sf001, name):
    text = plan_text(getattr(queries, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    ops = _operators(text)
    for i, (depth, op) in enumerate(ops):
        if op == "ArrowEvalPython":
            below = []
            for d, o in ops[i + 1 :]:
                if d <= depth:
                    break
                below.append(o)
            first_agg = next((k for k, o in enumerate(below) if "Aggregate" in o), None)
            first_scan = next((k for k, o in enumerate(below) if o in ("FileScan", "Scan")), None)
            assert first_agg is not None and first_agg < first_scan, name


def test_event_filters_reach_the_scan(spark, sf001):
    text = plan_text(queries.recruiter_performance(spark, sf001))
    assert "PushedFilters: [IsNotNull(candidate_id), IsNotNull(recruiter_id)]" in text
    assert "ReadSchema: struct<candidate_id:bigint,event_date:date,recruiter_id:bigint>" in text


@pytest.mark.parametrize("name", ["stage_sequence_check", "funnel_subtotals"])
def test_events_are_shuffled_by_candidate_alone(spark, sf001, name):
    """Later steps then find a candidate's rows together, in tasks whose size does not grow with the table."""
    text = plan_text(getattr(queries, name)(spark, sf001))
    keys = [k for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text) if "candidate_id" in k]
    assert keys and all(re.fullmatch(r"candidate_id#\d+L?", key) for key in keys), keys
