"""Named queries over a folder of raw feeds.

Each function takes a SparkSession and a folder holding the five raw tables
as ``<table>.parquet`` and returns the query's DataFrame, lazily. Reports
apply the cleaning rules on the way, so they read only the raw feeds; a
pipeline that has already written the clean layer calls the operators in
``hirelens.operators`` on the clean tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import (
    approx,
    breakdown,
    certainty,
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
from hirelens.operators.sequences import ROWS_PER_TASK, distinct_by
from hirelens.plans import jobs
from hirelens.sources.sinks import CatalogTarget, write_parquet
from hirelens.sources.workspace import new_run_dir
from hirelens.sources import schemas
from hirelens.sources.readers import read_raw_tables, read_table, table_path


class Tables:
    """Raw and clean tables of one folder of feeds, built lazily and once."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.source_dir, table)
        return self._raw[table]

    @property
    def recruiters(self) -> DataFrame:
        return self.raw("recruiters")

    @property
    def job_roles(self) -> DataFrame:
        return self.raw("job_roles")

    @property
    def offers(self) -> DataFrame:
        return self.raw("offers")

    @property
    def candidates(self) -> DataFrame:
        """Clean candidates."""
        return cleaning.clean_candidates(self.raw("candidates"), self.raw("pipeline_events"))

    @property
    def events(self) -> DataFrame:
        """Clean stage events."""
        return cleaning.clean_stage_events(self.raw("pipeline_events"))

    @property
    def event_steps(self) -> DataFrame:
        """Each candidate's stage events once, with no more than their place in the candidate's order.

        Copies of an event share its id, so these columns tell events apart, and
        removing copies shuffles no others. A candidate's events lie together.
        """
        return self.event_steps_with()

    def event_steps_with(self, *more: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
        """``event_steps`` with further event columns."""
        steps = ["candidate_id", "stage_name", "event_date", "event_id"]
        return distinct_by(self.raw("pipeline_events").select(*steps, *more), "candidate_id", rows_per_task=rows_per_task)

    @property
    def offer_roles(self) -> DataFrame:
        path = table_path(self.source_dir, "offer_roles")
        return self.spark.read.schema(schemas.OFFER_ROLES).parquet(path)

    def all_raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.source_dir)


# Cleaning and its audits.


def dedup_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole row per ``key``: the earliest ``order_by`` (NULL loses)."""
    return cleaning.dedup_candidates(Tables(spark, source_dir).raw("candidates"))


def standardise_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``col`` by its standard spelling; every row is kept."""
    return cleaning.standardise_channels(Tables(spark, source_dir).raw("candidates"))


def clean_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean candidates: one row per candidate, standard channel, has_events flag."""
    return Tables(spark, source_dir).candidates


def orphan_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct candidate ids with no stage event at all."""
    t = Tables(spark, source_dir)
    return cleaning.orphan_candidates(t.raw("candidates"), t.raw("pipeline_events"))


def clean_stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean stage events: one row per event id, missing reasons labelled."""
    return Tables(spark, source_dir).events


def missing_reason_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often failures lack a reason, over raw rows as stored."""
    return cleaning.missing_reason_rate(Tables(spark, source_dir).raw("pipeline_events"))


def flag_offer_date_inversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add ``date_inversion_flag``: join date present and before the offer date."""
    return cleaning.flag_offer_date_inversions(Tables(spark, source_dir).offers)


# Funnel reports.


def stage_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recruiter id and stage: candidates seen, candidates passed, conversion %."""
    t = Tables(spark, source_dir)
    return funnel.stage_conversion(t.events, t.recruiters)


def time_in_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile days spent in each stage before the next event."""
    t = Tables(spark, source_dir)
    return funnel.time_in_stage(t.event_steps, sample_from=t.raw("pipeline_events"))


def time_in_stage_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage medians per calendar quarter of the earlier event."""
    t = Tables(spark, source_dir)
    return funnel.time_in_stage_by_quarter(t.event_steps, sample_from=t.raw("pipeline_events"))


def source_channel_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: applicants, offered, accepted, and the three rates."""
    t = Tables(spark, source_dir)
    return funnel.source_channel_roi(t.candidates, t.offers)


def channel_funnel_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application month and channel: applicants, offered, accepted, quality index."""
    t = Tables(spark, source_dir)
    return funnel.channel_funnel_by_cohort(t.candidates, t.offers)


def monthly_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers made and accepted per offer month, pending ones in the denominator."""
    return funnel.monthly_acceptance(Tables(spark, source_dir).offers)


def acceptance_by_level_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance per candidate seniority level and offer quarter."""
    t = Tables(spark, source_dir)
    return funnel.acceptance_by_level_quarter(t.offers, t.candidates)


def acceptance_change_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly acceptance and its relative change from the previous quarter."""
    return funnel.acceptance_change_by_quarter(Tables(spark, source_dir).offers)


def hire_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per accepted offer of a known candidate, with days from application to offer."""
    t = Tables(spark, source_dir)
    return funnel.hire_durations(t.candidates, t.offers)


def time_to_hire_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: hires, median and mean days from application to accepted offer."""
    t = Tables(spark, source_dir)
    return funnel.time_to_hire_by_department(t.candidates, t.offers)


def time_to_hire_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department time to hire per offer quarter."""
    t = Tables(spark, source_dir)
    return funnel.time_to_hire_by_quarter(t.candidates, t.offers)


def recruiter_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recruiter name: candidates handled, median and mean first-to-last days."""
    t = Tables(spark, source_dir)
    return funnel.recruiter_performance(t.events, t.recruiters)


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per recruiter name and reason, with the reason's share of the name's failures."""
    t = Tables(spark, source_dir)
    return funnel.rejection_reasons(t.events, t.recruiters)


def final_stage_passers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates who passed the final stage, with their latest event date over all stages."""
    return funnel.final_stage_passers(Tables(spark, source_dir).events)


# Hypothesis tests.


def _durations(t: Tables) -> DataFrame:
    return funnel.hire_durations(t.candidates, t.offers)


def channel_tth_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, median and mean days to hire for LinkedIn against everyone else."""
    return stats.channel_tth_summary(_durations(Tables(spark, source_dir)))


def linkedin_tth_ttest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to hire, LinkedIn (group 1) against the rest (group 2)."""
    return stats.linkedin_tth_ttest(_durations(Tables(spark, source_dir)))


def department_tth_ttest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to hire in one department (group 1) against all others, NULL included."""
    return stats.department_tth_ttest(_durations(Tables(spark, source_dir)))


def channel_ttest_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """The LinkedIn-against-rest test inside every department, in one job."""
    return stats.channel_ttest_by_department(_durations(Tables(spark, source_dir)))


def recruiter_reason_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures by recruiter name and stated reason, every pair present, zero-filled."""
    t = Tables(spark, source_dir)
    return stats.recruiter_reason_crosstab(t.events, t.recruiters)


def expected_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed and expected failure counts per recruiter name and reason."""
    t = Tables(spark, source_dir)
    return stats.expected_reason_counts(t.events, t.recruiters)


def recruiter_reason_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """Are rejection reasons independent of the recruiter (by name)?"""
    t = Tables(spark, source_dir)
    return stats.recruiter_reason_chi_square(t.events, t.recruiters)


def reason_chi_square_by_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recruiter-by-reason test separately inside every stage, in one job."""
    t = Tables(spark, source_dir)
    return stats.reason_chi_square_by_stage(t.events, t.recruiters)


def recruiter_median_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recruiter name: unrounded median days from a candidate's first to last event."""
    t = Tables(spark, source_dir)
    return stats.recruiter_median_span(t.events, t.recruiters)


def recruiter_acceptance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recruiter name: share of accepted offers over event rows joined to offers."""
    t = Tables(spark, source_dir)
    return stats.recruiter_acceptance_rate(t.events, t.recruiters, t.offers)


def recruiter_speed_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median span and acceptance rate side by side, for names that have both."""
    t = Tables(spark, source_dir)
    return stats.recruiter_speed_summary(t.events, t.recruiters, t.offers)


def speed_acceptance_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do slower recruiters see different offer acceptance? Pearson over recruiter names."""
    t = Tables(spark, source_dir)
    return stats.speed_acceptance_correlation(t.events, t.recruiters, t.offers)


# Forecasts.


def _forecast(spark: SparkSession, source_dir: str, by=()) -> forecast.HireForecast:
    t = Tables(spark, source_dir)
    return forecast.HireForecast(t.candidates, t.offers, by=by)


def monthly_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per month of the application date."""
    return forecast.monthly_applications(Tables(spark, source_dir).candidates)


def monthly_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted offers per month of the offer date."""
    return forecast.monthly_hires(Tables(spark, source_dir).offers)


def monthly_hiring_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly applications and hires numbered by position: the forecast input."""
    return _forecast(spark, source_dir).series


def hire_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of monthly hires: n_months, slope, intercept, r2."""
    return _forecast(spark, source_dir).fit


def hire_trend_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted monthly hires and residuals for every past month."""
    return _forecast(spark, source_dir).residuals


def hire_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hires projected for the next six months, floored at zero, with a running total."""
    return _forecast(spark, source_dir).projection.select(
        "month_dt", "month_num", "predicted_hires", "cumulative_hires"
    )


def target_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projected hires over the next three months against the target of 18."""
    return _forecast(spark, source_dir).target


def forecast_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month projection with a band of one residual standard deviation."""
    return _forecast(spark, source_dir).band


def application_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend of monthly applications with the fitted value of every past month."""
    return forecast.application_trend(_forecast(spark, source_dir).series)


def hire_forecast_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six-month hire projection fitted separately for every department."""
    return _forecast(spark, source_dir, by=["department"]).projection.select(
        "department", "month_dt", "month_num", "predicted_hires", "cumulative_hires"
    )


# Audits and constraint checks.


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of each cleaning rule as named counts, over the raw tables."""
    t = Tables(spark, source_dir)
    return quality.cleaning_audit(t.raw("candidates"), t.raw("pipeline_events"), t.offers)


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and key defects of the clean tables."""
    t = Tables(spark, source_dir)
    offers = cleaning.flag_offer_date_inversions(t.offers)
    return quality.validation_summary(t.candidates, t.events, offers)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """``check_primary_key`` over every table's declared key."""
    return quality.check_primary_keys(Tables(spark, source_dir).all_raw())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """``check_foreign_key`` over every declared reference."""
    return quality.check_foreign_keys(Tables(spark, source_dir).all_raw())


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every NOT NULL and length rule, one row per rule (0 when none)."""
    return quality.check_column_rules(Tables(spark, source_dir).all_raw())


# Journeys and operational reports.


def candidate_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clean candidate: event counts and dates, last stage and outcome, offers."""
    t = Tables(spark, source_dir)
    return journey.candidate_journey(t.candidates, t.events, t.offers)


def stage_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per funnel stage: candidates reaching it, and by outcome, with the share lost."""
    return journey.stage_attrition(Tables(spark, source_dir).events)


def stage_sequence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates whose stage events skip a stage or run out of funnel order."""
    t = Tables(spark, source_dir)
    return journey.stage_sequence_check(t.event_steps, sample_from=t.raw("pipeline_events"))


def expired_pending_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers still pending after their expiry date, with days overdue at ``as_of``."""
    return journey.expired_pending_offers(Tables(spark, source_dir).offers)


def role_headcount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: roles, open roles and headcount, closed roles and days open."""
    return journey.role_headcount_summary(Tables(spark, source_dir).job_roles)


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event month: events, late arrivals (over ``late_hours``), share, worst delay in days."""
    return journey.late_event_audit(Tables(spark, source_dir).events)


def recruiter_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per recruiter: candidates, passes, fails, median span, accepted candidates."""
    t = Tables(spark, source_dir)
    return journey.recruiter_scorecard(t.events, t.recruiters, t.offers)


def funnel_snapshot_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates by stage and outcome of their latest event, as known at ``known_at``."""
    return journey.funnel_snapshot_as_known(Tables(spark, source_dir).raw("pipeline_events"))


# Further analyses.


def offer_band_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standardised salary band: offers, accepted, declined, pending, acceptance %."""
    return insights.offer_band_acceptance(Tables(spark, source_dir).offers)


def reapplication_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates with more than one raw row: rows, dated applications, span, channel change."""
    return insights.reapplication_summary(Tables(spark, source_dir).raw("candidates"))


def recruiter_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates in flight per recruiter and month (first event to last event)."""
    t = Tables(spark, source_dir)
    return insights.recruiter_monthly_load(t.events, t.recruiters)


def channel_time_to_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days from application to first offer per channel and application quarter."""
    t = Tables(spark, source_dir)
    return insights.channel_time_to_offer(t.raw("candidates"), t.offers)


def stage_reason_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each stated rejection reason per stage and quarter."""
    return insights.stage_reason_mix(Tables(spark, source_dir).events)


def hiring_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each segment added to the quarterly change of acceptance and time to hire."""
    t = Tables(spark, source_dir)
    return insights.hiring_change_drivers(t.raw("candidates"), t.offers)


# Waiting candidates and headcount.


def stalled_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates nobody has moved on for more than three days."""
    t = Tables(spark, source_dir)
    return workload.stalled_candidates(t.raw("candidates"), t.raw("pipeline_events"))


def daily_stage_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates waiting in each stage at the end of every day."""
    t = Tables(spark, source_dir)
    return workload.daily_stage_backlog(
        t.event_steps_with("outcome"), sample_from=t.raw("pipeline_events")
    )


def recruiter_stage_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recruiter's median days in a stage against all other recruiters'."""
    t = Tables(spark, source_dir)
    return workload.recruiter_stage_delay(
        t.event_steps_with("recruiter_id"), t.recruiters, sample_from=t.raw("pipeline_events")
    )


def role_fill_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hires against the headcount target of every role."""
    t = Tables(spark, source_dir)
    return headcount.role_fill_status(t.job_roles, t.offer_roles, t.offers)


def headcount_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Openings per department against projected hires; role status and trends are stored beside it."""
    t = Tables(spark, source_dir)
    clean = cleaning.dedup_candidates(t.raw("candidates"))
    return jobs.headcount_plan_job(
        t.job_roles, t.offer_roles, t.offers, clean, new_run_dir(spark, "headcount")
    )


def time_to_hire_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of candidates not yet hired by days since application, per department."""
    t = Tables(spark, source_dir)
    candidates = cleaning.dedup_candidates(t.raw("candidates"))
    return dynamics.time_to_hire_survival(candidates, t.raw("pipeline_events"), t.offers)


def acceptance_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods between which offer acceptance really changed."""
    return dynamics.acceptance_change_points(Tables(spark, source_dir).offers)


def load_and_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether recruiters slow down when more candidates wait with them."""
    t = Tables(spark, source_dir)
    return dynamics.load_and_delay(
        t.event_steps_with("recruiter_id", "outcome"), t.recruiters, sample_from=t.raw("pipeline_events")
    )


def stage_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of an offer and days until it from each stage, and the offers to expect."""
    t = Tables(spark, source_dir)
    return dynamics.stage_outlook(t.event_steps_with("outcome"), sample_from=t.raw("pipeline_events"))


def tth_rank_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank test of days to hire between source channels."""
    t = Tables(spark, source_dir)
    return dynamics.tth_rank_test(funnel.hire_durations(t.candidates, t.offers))


def median_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days to hire per department, and how sure it is."""
    t = Tables(spark, source_dir)
    candidates = cleaning.standardise_channels(cleaning.dedup_candidates(t.raw("candidates")))
    return certainty.median_intervals(funnel.hire_durations(candidates, t.offers))


def acceptance_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """What level, department and channel each change about offer acceptance."""
    t = Tables(spark, source_dir)
    return certainty.acceptance_factors(cleaning.standardise_channels(cleaning.dedup_candidates(t.raw("candidates"))), t.offers)


def funnel_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subtotal of candidates, passes and stage delay for dashboards."""
    t = Tables(spark, source_dir)
    return breakdown.funnel_subtotals(
        # A task repeats its rows for each subset, so it takes fewer of them.
        t.event_steps_with("recruiter_id", "outcome", rows_per_task=ROWS_PER_TASK // len(breakdown.SUBSETS) * 2),
        cleaning.dedup_candidates(t.raw("candidates")),
        sample_from=t.raw("pipeline_events"),
    )


def reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each day's candidates, then read the last 7, 30 and 90 days from them."""
    path = new_run_dir(spark, "daily_reach")
    write_parquet(breakdown.daily_reach(Tables(spark, source_dir).raw("pipeline_events")), path)
    return breakdown.reach_by_period(spark.read.parquet(path))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past forecasts of monthly hires against what came; errors per method are stored beside them."""
    return jobs.forecast_backtest(monthly_hiring_series(spark, source_dir), new_run_dir(spark, "backtest"))


# Approximate reports and identities.


def approx_channel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct candidates per application month and standard channel."""
    return approx.approx_channel_reach(Tables(spark, source_dir).raw("candidates"))


def approx_time_in_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile gap per stage; the gap count is exact."""
    t = Tables(spark, source_dir)
    return approx.approx_time_in_stage(t.event_steps, sample_from=t.raw("pipeline_events"))


def approx_recruiter_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recruiter name: candidates, approximate median span, exact mean span."""
    t = Tables(spark, source_dir)
    return approx.approx_recruiter_span(t.events, t.recruiters)


def assign_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """seq_id 1..n over clean candidates by application date (NULL last), then id."""
    return identity.assign_surrogate_ids(Tables(spark, source_dir).candidates)


# Jobs. Each run writes under a fresh folder of the session's checkpoint folder.


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the five feeds into a raw layer under a fresh work folder; rows per table."""
    return jobs.ingest_raw_tables(spark, source_dir, new_run_dir(spark, "raw"))


def _clean_layer(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    clean_dir = new_run_dir(spark, "clean")
    summary = jobs.clean_hiring_tables(spark, source_dir, clean_dir)
    return clean_dir, summary


def clean_hiring_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean layer under a fresh work folder; return its validation summary."""
    return _clean_layer(spark, source_dir)[1]


def replace_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the feeds and load the clean tables into the catalog; rows per table."""
    clean_dir, _ = _clean_layer(spark, source_dir)
    root = new_run_dir(spark, "warehouse")
    return jobs.replace_warehouse_tables(spark, clean_dir, CatalogTarget("hiring", root))


def hiring_report_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the feeds and write the eight funnel reports; rows per report."""
    clean_dir, _ = _clean_layer(spark, source_dir)
    return jobs.hiring_report_batch(spark, clean_dir, new_run_dir(spark, "reports"))


def hiring_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the feeds and run the three hypothesis tests; one verdict row each."""
    clean_dir, _ = _clean_layer(spark, source_dir)
    return jobs.hiring_stats_job(jobs.read_layer(spark, clean_dir, clean=True))


def hire_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project hires six months ahead with a band, from clean candidates and offers."""
    t = Tables(spark, source_dir)
    clean = {"candidates": cleaning.dedup_candidates(t.raw("candidates")), "offers": t.offers}
    return jobs.hire_forecast_job(clean, side_dir=new_run_dir(spark, "forecast"))


def export_clean_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the feeds, export them as CSV and read the candidates back."""
    clean_dir, _ = _clean_layer(spark, source_dir)
    clean = jobs.read_layer(spark, clean_dir, clean=True)
    return jobs.export_clean_csv(spark, clean, new_run_dir(spark, "csv"))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the raw tables into valid and quarantined rows; the quarantined ones."""
    raw = Tables(spark, source_dir).all_raw()
    return jobs.quarantine_invalid_rows(spark, raw, new_run_dir(spark, "quarantine"))
