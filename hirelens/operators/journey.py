"""Per-candidate journeys and operational reports on the funnel.

Latest-event lookups use ``max`` over a struct ordered (event_date, event_id)
inside a group-by, which combines partially before the shuffle, rather than
a ranking window that would gather a whole candidate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import (
    days_between,
    exact_median,
    month_start,
    pct,
)
from hirelens.functions.sql_text import pct_sql
from hirelens.operators.funnel import CLEAN_LAYER_CTE, FAIL, PASS, PENDING, WITHDRAWN
from hirelens.operators.sequences import with_neighbours
from hirelens.sources import schemas

AS_OF = "2024-08-15"
KNOWN_AT = "2024-03-31 00:00:00"
LATE_HOURS = 72


def stage_order(col: str = "stage_name"):
    """Position 1..6 of an exact funnel stage name; 0 for any other spelling."""
    return F.array_position(F.array(*[F.lit(s) for s in schemas.STAGES]), F.col(col)).cast("int")


def _latest(*fields: str):
    """Struct ordered by event date, then event id, carrying ``fields``."""
    return F.struct("event_date", "event_id", *fields)


def candidate_journey(candidates: DataFrame, events: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per clean candidate: event counts and dates, last stage and outcome, offers."""
    ev = (
        events.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count("*").alias("events"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
            F.max(_latest("stage_name", "outcome")).alias("_last"),
        )
    )
    of = (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count("*").alias("offers"),
            F.max("accepted").alias("accepted"),
            F.min("offer_date").alias("_first_offer"),
        )
    )
    j = candidates.join(ev, "candidate_id", "left").join(of, "candidate_id", "left")
    return j.select(
        "candidate_id",
        "source_channel",
        "department",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "first_event_date",
        "last_event_date",
        F.col("_last.stage_name").alias("last_stage"),
        F.col("_last.outcome").alias("last_outcome"),
        F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
        "accepted",
        days_between("_first_offer", "application_date").alias("days_to_offer"),
    )


def stage_attrition(events: DataFrame) -> DataFrame:
    """Per funnel stage: candidates reaching it, and by outcome, with the share lost."""
    staged = events.where(F.col("candidate_id").isNotNull()).withColumn("stage_order", stage_order())
    per = (
        staged.where(F.col("stage_order") > 0)
        .groupBy("stage_order", "stage_name", "candidate_id")
        .agg(*[F.max(F.col("outcome") == o).alias(f"_{o}") for o in (PASS, FAIL, WITHDRAWN, PENDING)])
    )
    counts = per.groupBy("stage_order", "stage_name").agg(
        F.count("*").alias("reached"),
        F.count_if(F.col(f"_{PASS}")).alias("passed"),
        F.count_if(F.col(f"_{FAIL}")).alias("failed"),
        F.count_if(F.col(f"_{WITHDRAWN}")).alias("withdrawn"),
        F.count_if(F.col(f"_{PENDING}")).alias("pending"),
    )
    return counts.withColumn(
        "attrition_pct", pct(F.col("reached") - F.col("passed"), F.col("reached"), 1)
    )


def stage_sequence_check(events: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Candidates whose stage events skip a stage or run out of funnel order."""
    staged = (
        events.where(F.col("candidate_id").isNotNull())
        .withColumn("_order", stage_order())
        .where(F.col("_order") > 0)
        .select("candidate_id", "event_date", "event_id", "_order")
    )
    nb = with_neighbours(
        staged, "candidate_id", ["event_date", "event_id"], ["_order"], sample_from=sample_from
    )
    flagged = nb.select(
        "candidate_id",
        "_order",
        F.coalesce(F.col("_order") <= F.col("prev__order"), F.lit(False)).alias("_back"),
    )
    per = flagged.groupBy("candidate_id").agg(
        F.max("_order").alias("highest_stage"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, _order)"))).alias("_present"),
        F.count_if("_back").alias("out_of_order"),
    )
    out = per.select(
        "candidate_id",
        F.col("highest_stage").cast("int").alias("highest_stage"),
        (F.col("highest_stage") - F.col("_present")).cast("int").alias("missing_stages"),
        F.col("out_of_order").cast("int").alias("out_of_order"),
    )
    return out.where((F.col("missing_stages") > 0) | (F.col("out_of_order") > 0))


def expired_pending_offers(offers: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Offers still pending after their expiry date, with days overdue at ``as_of``."""
    day = F.lit(as_of).cast("date")
    return offers.where(F.col("accepted").isNull() & (F.col("offer_expiry") < day)).select(
        "offer_id",
        "candidate_id",
        "offer_date",
        "offer_expiry",
        days_between(day, "offer_expiry").alias("days_overdue"),
    )


def role_headcount_summary(roles: DataFrame) -> DataFrame:
    """Per department: roles, open roles and headcount, closed roles and days open."""
    is_open = F.col("closed_date").isNull()
    days_open = F.when(~is_open, days_between("closed_date", "open_date"))
    return roles.groupBy("department").agg(
        F.count("*").alias("roles"),
        F.count_if(is_open).alias("open_roles"),
        F.coalesce(
            F.sum(F.when(is_open, F.coalesce(F.col("headcount_target"), F.lit(1)))), F.lit(0)
        ).cast("long").alias("open_headcount"),
        F.count_if(~is_open).alias("closed_roles"),
        exact_median(days_open).alias("median_days_open"),
        F.count_if(F.col("closed_date") < F.col("open_date")).alias("bad_close"),
    )


def _lateness_us():
    start = F.col("event_date").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col("loaded_at"))


def late_event_audit(events: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per event month: events, late arrivals (over ``late_hours``), share, worst delay in days."""
    lat = _lateness_us()
    counts = events.groupBy(month_start("event_date").alias("month")).agg(
        F.count("*").alias("events"),
        F.count_if(lat > late_hours * 3600 * 1_000_000).alias("late_events"),
        F.max(lat).alias("_max_us"),
    )
    return counts.select(
        "month",
        "events",
        "late_events",
        pct("late_events", "events", 1).alias("late_pct"),
        F.floor(F.col("_max_us") / F.lit(86_400_000_000)).cast("long").alias("max_late_days"),
    )


def recruiter_scorecard(events: DataFrame, recruiters: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per recruiter: candidates, passes, fails, median span, accepted candidates."""
    per = events.groupBy("recruiter_id", "candidate_id").agg(
        F.count_if(F.col("outcome") == PASS).alias("_pass"),
        F.count_if(F.col("outcome") == FAIL).alias("_fail"),
        days_between(F.max("event_date"), F.min("event_date")).alias("_span"),
    )
    acc = (
        offers.where(F.col("accepted") & F.col("candidate_id").isNotNull())
        .select("candidate_id")
        .distinct()
        .withColumn("_hired", F.lit(True))
    )
    per = per.join(acc, "candidate_id", "left")
    known = F.col("candidate_id").isNotNull()
    agg = per.where(F.col("recruiter_id").isNotNull()).groupBy("recruiter_id").agg(
        F.count("candidate_id").alias("candidates"),
        F.sum("_pass").alias("passes"),
        F.sum("_fail").alias("fails"),
        exact_median(F.when(known, F.col("_span"))).alias("median_span"),
        F.count_if(known & F.coalesce(F.col("_hired"), F.lit(False))).alias("offers_accepted"),
    )
    j = recruiters.select("recruiter_id", "name").join(agg, "recruiter_id", "left")
    return j.select(
        "recruiter_id",
        "name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("candidates", "passes", "fails")],
        "median_span",
        F.coalesce("offers_accepted", F.lit(0)).cast("long").alias("offers_accepted"),
    )


def funnel_snapshot_as_known(raw_events: DataFrame, known_at: str = KNOWN_AT) -> DataFrame:
    """Candidates by stage and outcome of their latest event, as known at ``known_at``."""
    cut = F.lit(known_at).cast("timestamp_ntz")
    known = (
        raw_events.where((F.col("loaded_at") <= cut) & F.col("candidate_id").isNotNull())
        .select("event_id", "candidate_id", "stage_name", "event_date", "outcome")
        .distinct()
    )
    latest = known.groupBy("candidate_id").agg(F.max(_latest("stage_name", "outcome")).alias("_l"))
    return latest.groupBy(
        F.col("_l.stage_name").alias("stage_name"), F.col("_l.outcome").alias("outcome")
    ).agg(F.count("*").alias("candidates"))


# Reference SQL (DuckDB) over the raw tables.

CANDIDATE_JOURNEY_SQL = f"""{CLEAN_LAYER_CTE},
ev AS (
  SELECT candidate_id, count(*) AS events, min(event_date) AS first_event_date, max(event_date) AS last_event_date,
         arg_max(struct_pack(s := stage_name, o := outcome), (event_date, event_id)) AS l
  FROM clean_events WHERE candidate_id IS NOT NULL GROUP BY 1),
o AS (SELECT candidate_id, count(*) AS offers, bool_or(accepted) AS accepted, min(offer_date) AS first_offer
      FROM offers WHERE candidate_id IS NOT NULL GROUP BY 1)
SELECT c.candidate_id, c.source_channel, c.department, coalesce(ev.events, 0)::BIGINT AS events,
       ev.first_event_date, ev.last_event_date, ev.l.s AS last_stage, ev.l.o AS last_outcome,
       coalesce(o.offers, 0)::BIGINT AS offers, o.accepted,
       (o.first_offer - c.application_date)::INTEGER AS days_to_offer
FROM clean_candidates c LEFT JOIN ev ON c.candidate_id = ev.candidate_id
LEFT JOIN o ON c.candidate_id = o.candidate_id
"""

_STAGE_ORDER_SQL = (
    "CASE stage_name "
    + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(schemas.STAGES, 1))
    + " ELSE 0 END"
)

STAGE_ATTRITION_SQL = f"""{CLEAN_LAYER_CTE},
s AS (SELECT *, {_STAGE_ORDER_SQL} AS stage_order FROM clean_events WHERE candidate_id IS NOT NULL),
c AS (
  SELECT stage_order::INTEGER AS stage_order, stage_name, count(DISTINCT candidate_id)::BIGINT AS reached,
         count(DISTINCT CASE WHEN outcome = 'pass' THEN candidate_id END)::BIGINT AS passed,
         count(DISTINCT CASE WHEN outcome = 'fail' THEN candidate_id END)::BIGINT AS failed,
         count(DISTINCT CASE WHEN outcome = 'withdrawn' THEN candidate_id END)::BIGINT AS withdrawn,
         count(DISTINCT CASE WHEN outcome = 'pending' THEN candidate_id END)::BIGINT AS pending
  FROM s WHERE stage_order > 0 GROUP BY 1, 2)
SELECT *, {pct_sql("reached - passed", "reached", 1)} AS attrition_pct FROM c
"""

STAGE_SEQUENCE_CHECK_SQL = f"""{CLEAN_LAYER_CTE},
s AS (SELECT candidate_id, event_date, event_id, {_STAGE_ORDER_SQL} AS o FROM clean_events WHERE candidate_id IS NOT NULL),
f AS (SELECT *, lag(o) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) AS prev FROM s WHERE o > 0),
g AS (SELECT candidate_id, max(o)::INTEGER AS highest_stage, (max(o) - count(DISTINCT o))::INTEGER AS missing_stages,
             count(*) FILTER (WHERE o <= prev)::INTEGER AS out_of_order
      FROM f GROUP BY 1)
SELECT * FROM g WHERE missing_stages > 0 OR out_of_order > 0
"""

EXPIRED_PENDING_OFFERS_SQL = f"""
SELECT offer_id, candidate_id, offer_date, offer_expiry, (DATE '{AS_OF}' - offer_expiry)::INTEGER AS days_overdue
FROM offers WHERE accepted IS NULL AND offer_expiry < DATE '{AS_OF}'
"""

ROLE_HEADCOUNT_SUMMARY_SQL = """
SELECT department, count(*)::BIGINT AS roles, count(*) FILTER (WHERE closed_date IS NULL)::BIGINT AS open_roles,
       coalesce(sum(CASE WHEN closed_date IS NULL THEN coalesce(headcount_target, 1) END), 0)::BIGINT AS open_headcount,
       count(*) FILTER (WHERE closed_date IS NOT NULL)::BIGINT AS closed_roles,
       quantile_cont(CASE WHEN closed_date IS NOT NULL THEN closed_date - open_date END, 0.5) AS median_days_open,
       count(*) FILTER (WHERE closed_date < open_date)::BIGINT AS bad_close
FROM job_roles GROUP BY department
"""

LATE_EVENT_AUDIT_SQL = f"""{CLEAN_LAYER_CTE},
l AS (SELECT event_date, date_diff('microsecond', event_date::TIMESTAMP, loaded_at) AS us FROM clean_events)
SELECT date_trunc('month', event_date)::DATE AS month, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE us > {LATE_HOURS * 3600 * 1_000_000})::BIGINT AS late_events,
       {pct_sql(f"count(*) FILTER (WHERE us > {LATE_HOURS * 3600 * 1_000_000})", "count(*)", 1)} AS late_pct,
       floor(max(us) / 86400000000)::BIGINT AS max_late_days
FROM l GROUP BY 1
"""

RECRUITER_SCORECARD_SQL = f"""{CLEAN_LAYER_CTE},
spans AS (SELECT recruiter_id, candidate_id, max(event_date) - min(event_date) AS span
          FROM clean_events WHERE candidate_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT recruiter_id, count(DISTINCT candidate_id) AS candidates,
             count(*) FILTER (WHERE outcome = 'pass') AS passes, count(*) FILTER (WHERE outcome = 'fail') AS fails
      FROM clean_events GROUP BY 1),
m AS (SELECT recruiter_id, quantile_cont(span, 0.5) AS median_span FROM spans GROUP BY 1),
a AS (SELECT s.recruiter_id, count(DISTINCT s.candidate_id) AS offers_accepted
      FROM spans s WHERE s.candidate_id IN (SELECT candidate_id FROM offers WHERE accepted) GROUP BY 1)
SELECT r.recruiter_id, r.name, coalesce(e.candidates, 0)::BIGINT AS candidates, coalesce(e.passes, 0)::BIGINT AS passes,
       coalesce(e.fails, 0)::BIGINT AS fails, m.median_span, coalesce(a.offers_accepted, 0)::BIGINT AS offers_accepted
FROM recruiters r LEFT JOIN e ON r.recruiter_id = e.recruiter_id LEFT JOIN m ON r.recruiter_id = m.recruiter_id
LEFT JOIN a ON r.recruiter_id = a.recruiter_id
"""

FUNNEL_SNAPSHOT_AS_KNOWN_SQL = f"""
WITH k AS (SELECT DISTINCT event_id, candidate_id, stage_name, event_date, outcome FROM pipeline_events
           WHERE loaded_at <= TIMESTAMP '{KNOWN_AT}' AND candidate_id IS NOT NULL),
l AS (SELECT candidate_id, arg_max(struct_pack(s := stage_name, o := outcome), (event_date, event_id)) AS x
      FROM k GROUP BY 1)
SELECT x.s AS stage_name, x.o AS outcome, count(*)::BIGINT AS candidates FROM l GROUP BY 1, 2
"""
