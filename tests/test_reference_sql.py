"""Every query with a reference SQL statement matches it on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from hirelens.operators import (
    breakdown,
    cleaning,
    dynamics,
    forecast,
    funnel,
    headcount,
    identity,
    insights,
    journey,
    quality,
    stats,
    workload,
)
from hirelens.plans import jobs, queries
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = {
    "dedup_candidates": (queries.dedup_candidates, cleaning.DEDUP_CANDIDATES_SQL),
    "standardise_channels": (queries.standardise_channels, cleaning.STANDARDISE_CHANNELS_SQL),
    "clean_candidates": (queries.clean_candidates, cleaning.CLEAN_CANDIDATES_SQL),
    "orphan_candidates": (queries.orphan_candidates, cleaning.ORPHAN_CANDIDATES_SQL),
    "clean_stage_events": (queries.clean_stage_events, cleaning.CLEAN_STAGE_EVENTS_SQL),
    "missing_reason_rate": (queries.missing_reason_rate, cleaning.MISSING_REASON_RATE_SQL),
    "flag_offer_date_inversions": (
        queries.flag_offer_date_inversions,
        cleaning.FLAG_OFFER_DATE_INVERSIONS_SQL,
    ),
    "stage_conversion": (queries.stage_conversion, funnel.STAGE_CONVERSION_SQL),
    "time_in_stage": (queries.time_in_stage, funnel.TIME_IN_STAGE_SQL),
    "time_in_stage_by_quarter": (queries.time_in_stage_by_quarter, funnel.TIME_IN_STAGE_BY_QUARTER_SQL),
    "source_channel_roi": (queries.source_channel_roi, funnel.SOURCE_CHANNEL_ROI_SQL),
    "channel_funnel_by_cohort": (queries.channel_funnel_by_cohort, funnel.CHANNEL_FUNNEL_BY_COHORT_SQL),
    "monthly_acceptance": (queries.monthly_acceptance, funnel.MONTHLY_ACCEPTANCE_SQL),
    "acceptance_by_level_quarter": (
        queries.acceptance_by_level_quarter,
        funnel.ACCEPTANCE_BY_LEVEL_QUARTER_SQL,
    ),
    "acceptance_change_by_quarter": (
        queries.acceptance_change_by_quarter,
        funnel.ACCEPTANCE_CHANGE_BY_QUARTER_SQL,
    ),
    "hire_durations": (queries.hire_durations, funnel.HIRE_DURATIONS_SQL),
    "time_to_hire_by_department": (
        queries.time_to_hire_by_department,
        funnel.TIME_TO_HIRE_BY_DEPARTMENT_SQL,
    ),
    "time_to_hire_by_quarter": (queries.time_to_hire_by_quarter, funnel.TIME_TO_HIRE_BY_QUARTER_SQL),
    "recruiter_performance": (queries.recruiter_performance, funnel.RECRUITER_PERFORMANCE_SQL),
    "rejection_reasons": (queries.rejection_reasons, funnel.REJECTION_REASONS_SQL),
    "final_stage_passers": (queries.final_stage_passers, funnel.FINAL_STAGE_PASSERS_SQL),
}


CASES.update(
    {
        "channel_tth_summary": (queries.channel_tth_summary, stats.CHANNEL_TTH_SUMMARY_SQL),
        "recruiter_reason_crosstab": (
            queries.recruiter_reason_crosstab,
            stats.RECRUITER_REASON_CROSSTAB_SQL,
        ),
        "expected_reason_counts": (queries.expected_reason_counts, stats.EXPECTED_REASON_COUNTS_SQL),
        "recruiter_median_span": (queries.recruiter_median_span, stats.RECRUITER_MEDIAN_SPAN_SQL),
        "recruiter_acceptance_rate": (
            queries.recruiter_acceptance_rate,
            stats.RECRUITER_ACCEPTANCE_RATE_SQL,
        ),
        "recruiter_speed_summary": (queries.recruiter_speed_summary, stats.RECRUITER_SPEED_SUMMARY_SQL),
        "monthly_applications": (queries.monthly_applications, forecast.MONTHLY_APPLICATIONS_SQL),
        "monthly_hires": (queries.monthly_hires, forecast.MONTHLY_HIRES_SQL),
        "monthly_hiring_series": (queries.monthly_hiring_series, forecast.MONTHLY_HIRING_SERIES_SQL),
        "hire_trend_fit": (queries.hire_trend_fit, forecast.HIRE_TREND_FIT_SQL),
        "hire_trend_residuals": (queries.hire_trend_residuals, forecast.HIRE_TREND_RESIDUALS_SQL),
        "hire_projection": (queries.hire_projection, forecast.HIRE_PROJECTION_SQL),
        "target_shortfall": (queries.target_shortfall, forecast.TARGET_SHORTFALL_SQL),
        "forecast_band": (queries.forecast_band, forecast.FORECAST_BAND_SQL),
        "application_trend": (queries.application_trend, forecast.APPLICATION_TREND_SQL),
        "hire_forecast_by_department": (
            queries.hire_forecast_by_department,
            forecast.HIRE_FORECAST_BY_DEPARTMENT_SQL,
        ),
        "cleaning_audit": (queries.cleaning_audit, quality.CLEANING_AUDIT_SQL),
        "validation_summary": (queries.validation_summary, quality.VALIDATION_SUMMARY_SQL),
        "check_primary_keys": (queries.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
        "check_foreign_keys": (queries.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
        "check_column_rules": (queries.check_column_rules, quality.CHECK_COLUMN_RULES_SQL),
        "candidate_journey": (queries.candidate_journey, journey.CANDIDATE_JOURNEY_SQL),
        "stage_attrition": (queries.stage_attrition, journey.STAGE_ATTRITION_SQL),
        "stage_sequence_check": (queries.stage_sequence_check, journey.STAGE_SEQUENCE_CHECK_SQL),
        "expired_pending_offers": (queries.expired_pending_offers, journey.EXPIRED_PENDING_OFFERS_SQL),
        "role_headcount_summary": (queries.role_headcount_summary, journey.ROLE_HEADCOUNT_SUMMARY_SQL),
        "late_event_audit": (queries.late_event_audit, journey.LATE_EVENT_AUDIT_SQL),
        "recruiter_scorecard": (queries.recruiter_scorecard, journey.RECRUITER_SCORECARD_SQL),
        "assign_surrogate_ids": (queries.assign_surrogate_ids, identity.ASSIGN_SURROGATE_IDS_SQL),
        "clean_hiring_tables": (queries.clean_hiring_tables, quality.VALIDATION_SUMMARY_SQL),
        "hire_forecast_job": (queries.hire_forecast_job, forecast.HIRE_FORECAST_JOB_SQL),
        "ingest_raw_tables": (queries.ingest_raw_tables, jobs.INGEST_RAW_TABLES_SQL),
        "replace_warehouse_tables": (queries.replace_warehouse_tables, jobs.REPLACE_WAREHOUSE_TABLES_SQL),
        "hiring_report_batch": (queries.hiring_report_batch, jobs.HIRING_REPORT_BATCH_SQL),
        "export_clean_csv": (queries.export_clean_csv, jobs.EXPORT_CLEAN_CSV_SQL),
        "quarantine_invalid_rows": (queries.quarantine_invalid_rows, jobs.QUARANTINE_INVALID_ROWS_SQL),
        "offer_band_acceptance": (queries.offer_band_acceptance, insights.OFFER_BAND_ACCEPTANCE_SQL),
        "reapplication_summary": (queries.reapplication_summary, insights.REAPPLICATION_SUMMARY_SQL),
        "channel_time_to_offer": (queries.channel_time_to_offer, insights.CHANNEL_TIME_TO_OFFER_SQL),
        "hiring_change_drivers": (queries.hiring_change_drivers, insights.HIRING_CHANGE_DRIVERS_SQL),
        "stalled_candidates": (queries.stalled_candidates, workload.STALLED_CANDIDATES_SQL),
        "daily_stage_backlog": (queries.daily_stage_backlog, workload.DAILY_STAGE_BACKLOG_SQL),
        "recruiter_stage_delay": (queries.recruiter_stage_delay, workload.RECRUITER_STAGE_DELAY_SQL),
        "time_to_hire_survival": (queries.time_to_hire_survival, dynamics.TIME_TO_HIRE_SURVIVAL_SQL),
        "load_and_delay": (queries.load_and_delay, dynamics.LOAD_AND_DELAY_SQL),
        "forecast_backtest": (queries.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
        "funnel_subtotals": (queries.funnel_subtotals, breakdown.FUNNEL_SUBTOTALS_SQL),
        "role_fill_status": (queries.role_fill_status, headcount.ROLE_FILL_STATUS_SQL),
        "headcount_plan_job": (queries.headcount_plan_job, headcount.HEADCOUNT_PLAN_SQL),
        "stage_reason_mix": (queries.stage_reason_mix, insights.STAGE_REASON_MIX_SQL),
        "recruiter_monthly_load": (queries.recruiter_monthly_load, insights.RECRUITER_MONTHLY_LOAD_SQL),
        "funnel_snapshot_as_known": (
            queries.funnel_snapshot_as_known,
            journey.FUNNEL_SNAPSHOT_AS_KNOWN_SQL,
        ),
    }
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    source = os.path.join(data_root(), folder)
    assert_matches(run(spark, source), sql, source)
