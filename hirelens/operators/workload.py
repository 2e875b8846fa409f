"""Who is waiting, where, and for how long: worklists and backlogs of the funnel.

A candidate waits at the stage of their latest event unless that event ended the
path: a failure, a withdrawal, or a pass of the last stage. Latest events are
aggregates and next events come from ``with_neighbours``, so a candidate with an
outsized number of events does not land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import days_between, exact_median, plain
from hirelens.functions.sql_text import plain_sql
from hirelens.operators.funnel import CLEAN_LAYER_CTE, stage_gaps
from hirelens.operators.sequences import with_neighbours

AS_OF = dt.date(2024, 6, 30)
WARN_DAYS = 3
SLA_DAYS = 5
LAST_STAGE = "offer extended"


def still_waiting(stage: str = "stage_name", outcome: str = "outcome") -> Column:
    """Whether an event leaves its candidate waiting; an unknown outcome does."""
    ended = plain(outcome).isin("fail", "withdrawn") | (
        (plain(outcome) == "pass") & (plain(stage) == LAST_STAGE)
    )
    return ~F.coalesce(ended, F.lit(False))


def stalled_candidates(
    candidates: DataFrame,
    events: DataFrame,
    as_of: dt.date = AS_OF,
    warn_days: int = WARN_DAYS,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Candidates waiting longer than ``warn_days``: since when, at which stage, with whom.

    Takes raw candidates and events; repeated rows change nothing. A candidate
    without an event up to ``as_of`` waits since the earliest application.
    """
    day = F.lit(as_of)
    latest = (
        events.where((F.col("event_date") <= day) & F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.max(
                F.struct("event_date", "event_id", "stage_name", "recruiter_id", "outcome")
            ).alias("last")
        )
    )
    applied = candidates.groupBy("candidate_id").agg(F.min("application_date").alias("applied"))
    everyone = applied.join(latest, "candidate_id", "full").select(
        "candidate_id", "applied", "last.*"
    )
    no_event = F.col("event_date").isNull()
    since = F.when(no_event, F.col("applied")).when(still_waiting(), F.col("event_date"))
    waiting = everyone.select(
        "candidate_id",
        "stage_name",
        "recruiter_id",
        since.alias("waiting_since"),
        days_between(day, since).alias("days_waiting"),
    )
    return waiting.where(F.col("days_waiting") > warn_days).withColumn(
        "status", F.when(F.col("days_waiting") > sla_days, "breach").otherwise("warning")
    )


def stall_alerts(
    events: DataFrame,
    until: dt.datetime,
    since: dt.datetime | None = None,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Alerts that fell due from ``since`` to ``until``: nobody moved the candidate on in time.

    Takes each event once, with all that were loaded up to ``until``. An event
    falls due when the day after its last allowed one begins, or when it is
    loaded if that is later. It raises an alert unless it ended the path or a later event of the
    candidate was loaded by then. Events without a candidate raise none.
    """
    steps = events.where(F.col("candidate_id").isNotNull())
    limit = F.date_add("event_date", sla_days + 1).cast("timestamp_ntz")
    raised_at = F.greatest(limit, "loaded_at")
    due = steps.where((raised_at <= F.lit(until)) & still_waiting())
    if since is not None:
        due = due.where(raised_at >= F.lit(since))
        # Only events from the first due day on can be later ones, so older files are passed over.
        first_day = due.agg(F.min("event_date")).first()[0]
        steps = steps.where(F.col("event_date") >= F.lit(first_day))
        steps = steps.join(due.select("candidate_id").distinct(), "candidate_id", "left_semi")
    # The first load of any later event: over later days from one row a day, then within the day.
    later_days = Window.partitionBy("candidate_id").orderBy(F.desc("event_date"))
    later_events = Window.partitionBy("candidate_id", "event_date").orderBy(F.desc("event_id"))
    before = (Window.unboundedPreceding, -1)
    days = (
        steps.groupBy("candidate_id", "event_date")
        .agg(F.min("loaded_at").alias("loaded"))
        .select(
            "candidate_id", "event_date", F.min("loaded").over(later_days.rowsBetween(*before)).alias("later_day")
        )
    )
    moved = steps.withColumn("same_day", F.min("loaded_at").over(later_events.rowsBetween(*before))).join(
        days, ["candidate_id", "event_date"]
    )
    in_time = F.coalesce(F.least("same_day", "later_day") <= raised_at, F.lit(False))
    alerts = moved.where((raised_at <= F.lit(until)) & still_waiting() & ~in_time)
    if since is not None:
        alerts = alerts.where(raised_at >= F.lit(since))
    return alerts.select(
        "event_id",
        "candidate_id",
        "stage_name",
        "recruiter_id",
        F.col("event_date").alias("waiting_since"),
        raised_at.alias("raised_at"),
    )


def daily_stage_backlog(
    events: DataFrame, sla_days: int = SLA_DAYS, sample_from: DataFrame | None = None
) -> DataFrame:
    """Candidates waiting per day and stage, and those past the limit.

    Takes each event once. Each event adds its candidate on its day and removes
    them on the day of the next event; the daily counts are running sums of these changes, so
    no row is made for each day that a candidate waits.
    """
    steps = events.where(F.col("candidate_id").isNotNull()).select(
        "candidate_id", "event_date", "event_id", "stage_name", "outcome"
    )
    spans = with_neighbours(
        steps, "candidate_id", ["event_date", "event_id"], ["event_date"], sample_from=sample_from
    )
    until = F.col("next_event_date")
    late_from = F.date_add("event_date", sla_days + 1)
    waits = still_waiting().cast("long")
    late = F.when(until.isNull() | (until > late_from), waits).otherwise(F.lit(0))

    def change(day: Column, waiting: Column, over: Column, seen: Column) -> Column:
        return F.struct(
            day.alias("day"), waiting.alias("waiting"), over.alias("over"), seen.alias("seen")
        )

    none, nobody = F.lit(None).cast("date"), F.lit(0).cast("long")
    changes = spans.select(
        plain("stage_name").alias("stage_name"),
        F.inline(
            F.array(
                change(F.col("event_date"), waits, nobody, F.col("event_date")),
                change(late_from, nobody, late, none),
                change(until, -waits, -late, none),
            )
        ),
    )
    per_day = (
        changes.where(F.col("day").isNotNull())
        .groupBy("stage_name", "day")
        .agg(F.sum("waiting").alias("waiting"), F.sum("over").alias("over"), F.max("seen").alias("seen"))
    )
    # From here on there is one row per stage and day of the calendar at most.
    by_day = Window.partitionBy("stage_name").orderBy("day")
    levels = per_day.select(
        "stage_name",
        "day",
        F.sum("waiting").over(by_day).alias("waiting"),
        F.sum("over").over(by_day).alias("over_sla"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        F.max("seen").over(Window.partitionBy()).alias("last_day"),
    )
    held = levels.where((F.col("waiting") > 0) & (F.col("day") <= F.col("last_day")))
    days = F.sequence("day", F.least("until", "last_day"))
    return held.select(F.explode(days).alias("day"), "stage_name", "waiting", "over_sla")


def recruiter_stage_delay(
    events: DataFrame, recruiters: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Median days in each stage per recruiter, next to that of all other recruiters.

    Takes each event once. Gaps are first counted per recruiter, stage and number of days; the
    others' median comes from the stage's counts less the recruiter's own, so
    its work grows with recruiters and distinct day counts, not with events.
    """
    gaps = stage_gaps(events, sample_from, keep=("recruiter_id",))
    names = recruiters.select("recruiter_id", F.col("name").alias("recruiter_name"))
    own = (
        gaps.groupBy("recruiter_id", "stage_name", "gap_days")
        .agg(F.count("*").alias("own"))
        .join(names, "recruiter_id")
    )
    everyone = own.groupBy("stage_name", "gap_days").agg(F.sum("own").alias("everyone"))
    recruiter = ["recruiter_id", "stage_name", "recruiter_name"]
    counted = (
        own.select(*recruiter)
        .distinct()
        .join(everyone, "stage_name")
        .join(own.drop("recruiter_name"), ["recruiter_id", "stage_name", "gap_days"], "left")
        .withColumn("own", F.coalesce("own", F.lit(0)))
    )
    half = F.lit(0.5)
    medians = counted.groupBy(*recruiter).agg(
        F.sum("own").alias("gaps"),
        F.percentile("gap_days", half, F.col("own")).alias("median_days"),
        F.percentile("gap_days", half, F.col("everyone") - F.col("own")).alias("peer_median_days"),
    )
    slowness = F.when(
        F.col("peer_median_days") != 0, F.col("median_days") / F.col("peer_median_days")
    )
    return medians.withColumn("slowness", slowness)


# Reference SQL (DuckDB) over the raw tables.

ENDED_SQL = f"""coalesce({plain_sql('outcome')} IN ('fail', 'withdrawn')
  OR ({plain_sql('outcome')} = 'pass' AND {plain_sql('stage_name')} = 'offer extended'), false)"""

STALLED_CANDIDATES_SQL = f"""{CLEAN_LAYER_CTE},
latest AS (SELECT * FROM clean_events WHERE event_date <= DATE '2024-06-30' AND candidate_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY event_date DESC, event_id DESC) = 1),
w AS (SELECT candidate_id, stage_name, recruiter_id, event_date AS waiting_since FROM latest WHERE NOT {ENDED_SQL}
      UNION ALL
      SELECT candidate_id, NULL, NULL, application_date FROM clean_candidates c
      WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.candidate_id = c.candidate_id))
SELECT *, (DATE '2024-06-30' - waiting_since)::INTEGER AS days_waiting,
       CASE WHEN DATE '2024-06-30' - waiting_since > 5 THEN 'breach' ELSE 'warning' END AS status
FROM w WHERE DATE '2024-06-30' - waiting_since > 3
"""

STALL_ALERTS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, candidate_id, stage_name, recruiter_id, event_date, outcome, loaded_at,
                  greatest(event_date + INTERVAL 6 DAY, loaded_at) AS raised_at
           FROM pipeline_events WHERE candidate_id IS NOT NULL)
SELECT event_id, candidate_id, stage_name, recruiter_id, event_date AS waiting_since, raised_at
FROM e WHERE raised_at <= (SELECT max(loaded_at) FROM pipeline_events) AND NOT {ENDED_SQL}
  AND NOT EXISTS (SELECT 1 FROM e later
                  WHERE later.candidate_id = e.candidate_id AND later.loaded_at <= e.raised_at
                    AND (later.event_date > e.event_date
                         OR (later.event_date = e.event_date AND later.event_id > e.event_id)))
"""

DAILY_STAGE_BACKLOG_SQL = f"""{CLEAN_LAYER_CTE},
e AS (SELECT *, lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) AS next_date
      FROM clean_events WHERE candidate_id IS NOT NULL),
d AS (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM e)
SELECT day, {plain_sql('stage_name')} AS stage_name, count(*)::BIGINT AS waiting,
       count(*) FILTER (WHERE day - event_date > 5)::BIGINT AS over_sla
FROM d JOIN e ON day >= event_date AND (next_date IS NULL OR day < next_date)
WHERE NOT {ENDED_SQL} GROUP BY 1, 2
"""

RECRUITER_STAGE_DELAY_SQL = f"""{CLEAN_LAYER_CTE},
g AS (SELECT recruiter_id, stage_name,
             lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) - event_date AS days
      FROM clean_events WHERE candidate_id IS NOT NULL),
k AS (SELECT g.*, r.name FROM g JOIN recruiters r USING (recruiter_id) WHERE days IS NOT NULL),
o AS (SELECT recruiter_id, stage_name, name AS recruiter_name, count(*)::BIGINT AS gaps,
             median(days)::DOUBLE AS median_days FROM k GROUP BY ALL),
p AS (SELECT o.recruiter_id, o.stage_name, median(k.days)::DOUBLE AS peer_median_days
      FROM o JOIN k ON o.stage_name = k.stage_name AND o.recruiter_id <> k.recruiter_id GROUP BY ALL)
SELECT o.*, peer_median_days,
       CASE WHEN peer_median_days <> 0 THEN median_days / peer_median_days END AS slowness
FROM o LEFT JOIN p USING (recruiter_id, stage_name)
"""
