"""Funnel reports over the clean layer.

Every report is a lazy DataFrame plan. Patterns used throughout:

* reduce to candidate grain before counting distinct candidates, so no
  ``Expand`` multiplies rows and each shuffle carries one row per key;
* aggregate facts before joining the recruiters dimension, so the join sees
  one row per group rather than one per event; the planner broadcasts the
  dimension only when its measured size is under the broadcast threshold;
* exact percentiles use Spark's ``percentile`` aggregate, whose partial state
  is a map from value to count -- a handful of whole-day values -- so a hot
  group (a shared sourcing queue, the LinkedIn channel) is combined map-side.

Inputs are the clean tables: ``candidates`` from ``clean_candidates``,
``events`` from ``clean_stage_events``, ``offers`` from
``flag_offer_date_inversions`` (or the raw offers; the flag is not read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import (
    days_between,
    exact_median,
    exact_quantile,
    month_start,
    pct,
    quarter_start,
    rounded_ratio,
)
from hirelens.functions.sql_text import pct_sql, ratio_sql
from hirelens.operators.sequences import with_neighbours
from hirelens.operators.cleaning import CLEAN_CANDIDATES_SQL, CLEAN_STAGE_EVENTS_SQL
from hirelens.sources import schemas

PASS, FAIL, WITHDRAWN, PENDING = "pass", "fail", "withdrawn", "pending"


# Presentation order of each report as (column, descending) pairs.
REPORT_ORDER = {
    "stage_conversion": [("recruiter_name", False), ("stage_name", False)],
    "time_in_stage": [("median_days", True), ("stage_name", False)],
    "source_channel_roi": [("source_quality_index", True), ("source_channel", False)],
    "monthly_acceptance": [("month", False)],
    "time_to_hire_by_department": [("median_tth_days", True), ("department", False)],
    "recruiter_performance": [("median_tth_days", True), ("recruiter_name", False)],
    "acceptance_by_level_quarter": [("quarter", False), ("role_level", False)],
    "rejection_reasons": [("recruiter_name", False), ("rejections", True), ("reject_reason", False)],
}


def report_order(name: str) -> list:
    """Sort columns of a report: NULL first when descending, last when ascending."""
    return [
        F.desc_nulls_first(c) if desc else F.asc_nulls_last(c) for c, desc in REPORT_ORDER[name]
    ]


def _recruiter_names(recruiters: DataFrame) -> DataFrame:
    return recruiters.select("recruiter_id", F.col("name").alias("recruiter_name"))


def stage_conversion(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Per recruiter id and stage: candidates seen, candidates passed, conversion %."""
    per_candidate = (
        events.where(F.col("recruiter_id").isNotNull())
        .groupBy("recruiter_id", "stage_name", "candidate_id")
        .agg(F.max(F.col("outcome") == PASS).alias("_passed"))
    )
    known = F.col("candidate_id").isNotNull()
    counts = per_candidate.groupBy("recruiter_id", "stage_name").agg(
        F.count("candidate_id").alias("total_candidates"),
        F.count_if(known & F.col("_passed")).alias("passed"),
    )
    return counts.join(_recruiter_names(recruiters), "recruiter_id").select(
        "recruiter_id",
        "recruiter_name",
        "stage_name",
        "total_candidates",
        "passed",
        pct("passed", "total_candidates", 1).alias("conversion_pct"),
    )


def stage_gaps(
    events: DataFrame, sample_from: DataFrame | None = None, keep: tuple = ()
) -> DataFrame:
    """Days from each event to the candidate's next one, charged to the earlier stage.

    Events are ordered per candidate by date, then event id; the last event of
    a candidate has no gap and is dropped. Columns: candidate_id, stage_name,
    event_date, gap_days. The next event comes from ``with_neighbours``, which
    splits any candidate with an outsized number of events across tasks;
    ``sample_from`` (such as the raw events) is where it looks for them.
    ``keep`` names extra columns of the earlier event to carry along.
    """
    ev = events.where(F.col("candidate_id").isNotNull()).select(
        "candidate_id", "stage_name", "event_date", "event_id", *keep
    )
    nb = with_neighbours(
        ev, "candidate_id", ["event_date", "event_id"], ["event_date"], sample_from=sample_from
    )
    return nb.where(F.col("next_event_date").isNotNull()).select(
        "candidate_id",
        "stage_name",
        "event_date",
        days_between("next_event_date", "event_date").alias("gap_days"),
        *keep,
    )


def _gap_quantiles(gaps: DataFrame, keys: list[str]) -> DataFrame:
    return gaps.groupBy(*keys).agg(
        F.round(exact_median("gap_days"), 1).alias("median_days"),
        F.round(exact_quantile("gap_days", 0.9), 1).alias("p90_days"),
        F.count("*").alias("n_candidates"),
    )


def time_in_stage(events: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Median and 90th-percentile days spent in each stage before the next event."""
    return _gap_quantiles(stage_gaps(events, sample_from), ["stage_name"])


def time_in_stage_by_quarter(events: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Stage medians per calendar quarter of the earlier event."""
    gaps = stage_gaps(events, sample_from).withColumn("quarter", quarter_start("event_date"))
    return _gap_quantiles(gaps, ["stage_name", "quarter"]).select(
        "stage_name", "quarter", "median_days", "p90_days", "n_candidates"
    )


def offers_per_candidate(offers: DataFrame) -> DataFrame:
    """One row per candidate with an offer: ``any_accepted`` if one offer was accepted."""
    return (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.coalesce(F.max(F.col("accepted")), F.lit(False)).alias("any_accepted"))
    )


def _channel_counts(candidates: DataFrame, offers: DataFrame, keys: list) -> DataFrame:
    per = offers_per_candidate(offers).withColumn("_offered", F.lit(True))
    joined = candidates.join(per, "candidate_id", "left")
    return joined.groupBy(*keys).agg(
        F.count("*").alias("applications"),
        F.count_if(F.col("_offered").isNotNull()).alias("offers_extended"),
        F.count_if(F.col("any_accepted")).alias("offers_accepted"),
    )


def source_channel_roi(
    candidates: DataFrame, offers: DataFrame, min_applications: int = 10
) -> DataFrame:
    """Per channel: applicants, offered, accepted, and the three rates."""
    counts = _channel_counts(candidates, offers, ["source_channel"])
    return counts.where(F.col("applications") >= min_applications).select(
        "source_channel",
        "applications",
        "offers_extended",
        "offers_accepted",
        pct("offers_extended", "applications", 1).alias("offer_rate_pct"),
        pct("offers_accepted", "offers_extended", 1).alias("acceptance_rate_pct"),
        pct("offers_accepted", "applications", 2).alias("source_quality_index"),
    )


def channel_funnel_by_cohort(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Per application month and channel: applicants, offered, accepted, quality index."""
    dated = candidates.where(F.col("application_date").isNotNull()).withColumn(
        "cohort", month_start("application_date")
    )
    counts = _channel_counts(dated, offers, ["cohort", "source_channel"])
    return counts.select(
        "cohort",
        "source_channel",
        "applications",
        "offers_extended",
        "offers_accepted",
        pct("offers_accepted", "applications", 2).alias("source_quality_index"),
    )


def _acceptance(offers: DataFrame, keys: list, n_name: str, rate_name: str) -> DataFrame:
    counts = offers.groupBy(*keys).agg(
        F.count("*").alias(n_name), F.count_if(F.col("accepted")).alias("accepted")
    )
    return counts.withColumn(rate_name, pct("accepted", n_name, 1))


def monthly_acceptance(offers: DataFrame) -> DataFrame:
    """Offers made and accepted per offer month, pending ones in the denominator."""
    monthly = offers.withColumn("month", month_start("offer_date"))
    return _acceptance(monthly, ["month"], "offers_extended", "acceptance_rate_pct")


def acceptance_by_level_quarter(offers: DataFrame, candidates: DataFrame) -> DataFrame:
    """Acceptance per candidate seniority level and offer quarter."""
    joined = offers.join(candidates.select("candidate_id", "role_level"), "candidate_id").withColumn(
        "quarter", quarter_start("offer_date")
    )
    return _acceptance(joined, ["role_level", "quarter"], "offers", "acceptance_pct")


def acceptance_change_by_quarter(offers: DataFrame) -> DataFrame:
    """Quarterly acceptance and its relative change from the previous quarter.

    The lag runs over one row per quarter, so the unpartitioned window sees a
    few dozen rows whatever the size of the offers table.
    """
    q = _acceptance(
        offers.withColumn("quarter", quarter_start("offer_date")),
        ["quarter"],
        "offers",
        "acceptance_pct",
    )
    w = Window.orderBy("quarter")
    # Products of two counts can outgrow a BIGINT.
    accepted, offers_made = (F.col(c).cast("decimal(19,0)") for c in ("accepted", "offers"))
    prev_acc, prev_n = F.lag(accepted).over(w), F.lag(offers_made).over(w)
    # (r - p) / p with r = a1/n1 and p = a0/n0 is (a1*n0 - a0*n1) / (n1*a0).
    num = accepted * prev_n - prev_acc * offers_made
    den = offers_made * prev_acc
    return q.select(
        "quarter", "offers", "accepted", "acceptance_pct", pct(num, den, 1).alias("change_pct")
    )


def hire_durations(candidates: DataFrame, offers: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per accepted offer of a known candidate, with days from application to offer.

    ``keep`` names extra offer columns to carry along (for grouping).
    """
    accepted = offers.where(F.col("accepted")).select(
        "offer_id", "candidate_id", "offer_date", *keep
    )
    joined = accepted.join(
        candidates.select("candidate_id", "source_channel", "department", "application_date"),
        "candidate_id",
    )
    return joined.select(
        "offer_id",
        "candidate_id",
        "source_channel",
        "department",
        days_between("offer_date", "application_date").alias("days_to_hire"),
        *keep,
    )


def _hire_time(durations: DataFrame, keys: list) -> DataFrame:
    return durations.groupBy(*keys).agg(
        F.count("*").alias("hires"),
        F.round(exact_median("days_to_hire"), 0).alias("median_tth_days"),
        rounded_ratio(F.sum("days_to_hire"), F.count("days_to_hire"), 0).alias("mean_tth_days"),
    )


def time_to_hire_by_department(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Per department: hires, median and mean days from application to accepted offer."""
    return _hire_time(hire_durations(candidates, offers), ["department"])


def time_to_hire_by_quarter(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Department time to hire per offer quarter."""
    dated = offers.withColumn("quarter", quarter_start("offer_date"))
    dur = hire_durations(candidates, dated, keep=("quarter",))
    return _hire_time(dur, ["department", "quarter"]).select(
        "department", "quarter", "hires", "median_tth_days", "mean_tth_days"
    )


def candidate_spans(events: DataFrame, recruiters: DataFrame, by_name: bool) -> DataFrame:
    """Days from first to last event per recruiter and candidate.

    With ``by_name`` the recruiter is its name, so namesakes merge before the
    span is taken; otherwise it is the recruiter id. Events of unknown or
    NULL recruiters and of NULL candidates drop out.
    """
    ev = events.where(F.col("candidate_id").isNotNull() & F.col("recruiter_id").isNotNull())
    names = _recruiter_names(recruiters)
    if by_name:
        keyed = ev.select("recruiter_id", "candidate_id", "event_date").join(names, "recruiter_id")
        keys = ["recruiter_name", "candidate_id"]
    else:
        keyed = ev
        keys = ["recruiter_id", "candidate_id"]
    spans = keyed.groupBy(*keys).agg(
        days_between(F.max("event_date"), F.min("event_date")).alias("span_days")
    )
    if not by_name:
        spans = spans.join(names, "recruiter_id")
    return spans


def spans_by_name(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Spans per recruiter id and candidate, placed from 0 within recruiter name and candidate.

    Namesakes may share a candidate: counting the rows at place 0 counts each
    candidate of a name once, with no distinct count beside the quantiles.
    """
    spans = candidate_spans(events, recruiters, by_name=False)
    shared = spans.groupBy("recruiter_name", "candidate_id").agg(F.collect_list("span_days").alias("_spans"))
    return shared.select("recruiter_name", F.posexplode("_spans").alias("place", "span_days"))


def recruiter_performance(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Per recruiter name: candidates handled, median and mean first-to-last days."""
    spans = spans_by_name(events, recruiters)
    return spans.groupBy("recruiter_name").agg(
        F.count_if(F.col("place") == 0).alias("candidates_handled"),
        F.round(exact_median("span_days"), 1).alias("median_tth_days"),
        rounded_ratio(F.sum("span_days"), F.count("span_days"), 1).alias("avg_tth_days"),
    )


def stated_failures(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Failed events with a stated reason, labelled by recruiter name."""
    fails = events.where(
        (F.col("outcome") == FAIL) & (F.col("reject_reason") != schemas.NOT_PROVIDED)
    ).select("recruiter_id", "stage_name", "reject_reason")
    return fails.join(_recruiter_names(recruiters), "recruiter_id")


def rejection_reasons(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Failures per recruiter name and reason, with the reason's share of the name's failures."""
    fails = events.where(
        (F.col("outcome") == FAIL) & (F.col("reject_reason") != schemas.NOT_PROVIDED)
    )
    per_id = fails.groupBy("recruiter_id", "reject_reason").agg(F.count("*").alias("_n"))
    named = per_id.join(_recruiter_names(recruiters), "recruiter_id")
    counts = named.groupBy("recruiter_name", "reject_reason").agg(F.sum("_n").alias("rejections"))
    total = F.sum("rejections").over(Window.partitionBy("recruiter_name"))
    return counts.select(
        "recruiter_name",
        "reject_reason",
        "rejections",
        pct(F.col("rejections"), total, 1).alias("pct_of_recruiter_rejections"),
    )


def final_stage_passers(events: DataFrame, final_stage: str = schemas.FINAL_STAGE) -> DataFrame:
    """Candidates who passed the final stage, with their latest event date over all stages."""
    passed_final = (F.col("stage_name") == final_stage) & (F.col("outcome") == PASS)
    per = (
        events.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.max("event_date").alias("last_event_date"),
            F.max(passed_final).alias("_passed_final"),
        )
    )
    return per.where(F.col("_passed_final")).select("candidate_id", "last_event_date")


# Reference SQL (DuckDB) over the raw tables.

CLEAN_LAYER_CTE = f"""
WITH clean_candidates AS ({CLEAN_CANDIDATES_SQL}),
clean_events AS ({CLEAN_STAGE_EVENTS_SQL})
"""

STAGE_CONVERSION_SQL = f"""{CLEAN_LAYER_CTE}
SELECT e.recruiter_id, r.name AS recruiter_name, e.stage_name,
       count(DISTINCT e.candidate_id)::BIGINT AS total_candidates,
       count(DISTINCT CASE WHEN e.outcome = 'pass' THEN e.candidate_id END)::BIGINT AS passed,
       {pct_sql("count(DISTINCT CASE WHEN e.outcome = 'pass' THEN e.candidate_id END)", "count(DISTINCT e.candidate_id)", 1)} AS conversion_pct
FROM clean_events e JOIN recruiters r ON e.recruiter_id = r.recruiter_id
GROUP BY e.recruiter_id, r.name, e.stage_name
"""

_GAPS_SQL = """
gaps AS (
  SELECT stage_name, event_date,
         (lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) - event_date) AS gap
  FROM clean_events WHERE candidate_id IS NOT NULL)
"""

TIME_IN_STAGE_SQL = f"""{CLEAN_LAYER_CTE}, {_GAPS_SQL}
SELECT stage_name, round(quantile_cont(gap, 0.5), 1) AS median_days,
       round(quantile_cont(gap, 0.9), 1) AS p90_days, count(*)::BIGINT AS n_candidates
FROM gaps WHERE gap IS NOT NULL GROUP BY stage_name
"""

TIME_IN_STAGE_BY_QUARTER_SQL = f"""{CLEAN_LAYER_CTE}, {_GAPS_SQL}
SELECT stage_name, date_trunc('quarter', event_date)::DATE AS quarter,
       round(quantile_cont(gap, 0.5), 1) AS median_days,
       round(quantile_cont(gap, 0.9), 1) AS p90_days, count(*)::BIGINT AS n_candidates
FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2
"""

_CHANNEL_COUNTS = """
SELECT {keys}, count(DISTINCT c.candidate_id)::BIGINT AS applications,
       count(DISTINCT o.candidate_id)::BIGINT AS offers_extended,
       count(DISTINCT CASE WHEN o.accepted THEN o.candidate_id END)::BIGINT AS offers_accepted
FROM {cands} c LEFT JOIN offers o ON c.candidate_id = o.candidate_id
GROUP BY {keys}
"""

SOURCE_CHANNEL_ROI_SQL = f"""{CLEAN_LAYER_CTE},
counts AS ({_CHANNEL_COUNTS.format(keys="c.source_channel", cands="clean_candidates")})
SELECT source_channel, applications, offers_extended, offers_accepted,
       {pct_sql("offers_extended", "applications", 1)} AS offer_rate_pct,
       {pct_sql("offers_accepted", "offers_extended", 1)} AS acceptance_rate_pct,
       {pct_sql("offers_accepted", "applications", 2)} AS source_quality_index
FROM counts WHERE applications >= 10
"""

CHANNEL_FUNNEL_BY_COHORT_SQL = f"""{CLEAN_LAYER_CTE},
dated AS (SELECT *, date_trunc('month', application_date)::DATE AS cohort
          FROM clean_candidates WHERE application_date IS NOT NULL),
counts AS ({_CHANNEL_COUNTS.format(keys="c.cohort, c.source_channel", cands="dated")})
SELECT cohort, source_channel, applications, offers_extended, offers_accepted,
       {pct_sql("offers_accepted", "applications", 2)} AS source_quality_index
FROM counts
"""

MONTHLY_ACCEPTANCE_SQL = f"""
SELECT date_trunc('month', offer_date)::DATE AS month, count(*)::BIGINT AS offers_extended,
       count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       {pct_sql("count(*) FILTER (WHERE accepted)", "count(*)", 1)} AS acceptance_rate_pct
FROM offers GROUP BY 1
"""

ACCEPTANCE_BY_LEVEL_QUARTER_SQL = f"""{CLEAN_LAYER_CTE}
SELECT c.role_level, date_trunc('quarter', o.offer_date)::DATE AS quarter, count(*)::BIGINT AS offers,
       count(*) FILTER (WHERE o.accepted)::BIGINT AS accepted,
       {pct_sql("count(*) FILTER (WHERE o.accepted)", "count(*)", 1)} AS acceptance_pct
FROM offers o JOIN clean_candidates c ON o.candidate_id = c.candidate_id
GROUP BY 1, 2
"""

ACCEPTANCE_CHANGE_BY_QUARTER_SQL = f"""
WITH q AS (
  SELECT date_trunc('quarter', offer_date)::DATE AS quarter, count(*)::BIGINT AS offers,
         count(*) FILTER (WHERE accepted)::BIGINT AS accepted
  FROM offers GROUP BY 1),
l AS (SELECT *, lag(offers) OVER (ORDER BY quarter) AS n0, lag(accepted) OVER (ORDER BY quarter) AS a0 FROM q)
SELECT quarter, offers, accepted, {pct_sql("accepted", "offers", 1)} AS acceptance_pct,
       {pct_sql("accepted * n0 - a0 * offers", "offers * a0", 1)} AS change_pct
FROM l
"""

HIRE_DURATIONS_SQL = f"""{CLEAN_LAYER_CTE}
SELECT o.offer_id, o.candidate_id, c.source_channel, c.department,
       (o.offer_date - c.application_date)::INTEGER AS days_to_hire
FROM offers o JOIN clean_candidates c ON o.candidate_id = c.candidate_id
WHERE o.accepted
"""

_HIRE_TIME = f"""count(*)::BIGINT AS hires, round(quantile_cont(days_to_hire, 0.5), 0) AS median_tth_days,
       {ratio_sql("sum(days_to_hire)", "count(days_to_hire)", 0)} AS mean_tth_days"""

TIME_TO_HIRE_BY_DEPARTMENT_SQL = f"""
WITH d AS ({HIRE_DURATIONS_SQL})
SELECT department, {_HIRE_TIME} FROM d GROUP BY department
"""

TIME_TO_HIRE_BY_QUARTER_SQL = f"""
WITH d AS ({HIRE_DURATIONS_SQL}),
q AS (SELECT d.*, date_trunc('quarter', o.offer_date)::DATE AS quarter FROM d JOIN offers o ON d.offer_id = o.offer_id)
SELECT department, quarter, {_HIRE_TIME} FROM q GROUP BY department, quarter
"""

RECRUITER_PERFORMANCE_SQL = f"""{CLEAN_LAYER_CTE},
spans AS (
  SELECT e.recruiter_id, e.candidate_id, (max(e.event_date) - min(e.event_date)) AS span
  FROM clean_events e WHERE e.candidate_id IS NOT NULL GROUP BY 1, 2)
SELECT r.name AS recruiter_name, count(DISTINCT s.candidate_id)::BIGINT AS candidates_handled,
       round(quantile_cont(s.span, 0.5), 1) AS median_tth_days,
       {ratio_sql("sum(s.span)", "count(s.span)", 1)} AS avg_tth_days
FROM spans s JOIN recruiters r ON s.recruiter_id = r.recruiter_id
GROUP BY r.name
"""

REJECTION_REASONS_SQL = f"""{CLEAN_LAYER_CTE},
c AS (
  SELECT r.name AS recruiter_name, e.reject_reason, count(*)::BIGINT AS rejections
  FROM clean_events e JOIN recruiters r ON e.recruiter_id = r.recruiter_id
  WHERE e.outcome = 'fail' AND e.reject_reason <> 'Not Provided'
  GROUP BY 1, 2)
SELECT recruiter_name, reject_reason, rejections,
       {pct_sql("rejections", "sum(rejections) OVER (PARTITION BY recruiter_name)", 1)} AS pct_of_recruiter_rejections
FROM c
"""

FINAL_STAGE_PASSERS_SQL = f"""{CLEAN_LAYER_CTE}
SELECT candidate_id, max(event_date) AS last_event_date
FROM clean_events WHERE candidate_id IS NOT NULL
GROUP BY candidate_id
HAVING bool_or(stage_name = 'Offer Extended' AND outcome = 'pass')
"""
