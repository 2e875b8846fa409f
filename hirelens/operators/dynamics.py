"""How hiring moves: time to hire with those still waiting, turning points, load and outlook.

Every report first reduces events and offers to counts per day, stage or recruiter;
what is solved or ordered as a whole is bounded by the calendar or by the stages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.distributions import with_chi2_upper
from hirelens.functions.expressions import days_between, plain
from hirelens.functions.sql_text import plain_sql
from hirelens.operators.funnel import CLEAN_LAYER_CTE
from hirelens.operators.sequences import with_neighbours
from hirelens.operators.workload import ENDED_SQL, LAST_STAGE, still_waiting

#: Sums of two divisions of the calendar that differ by less count as equal.
SAME_SCORE = 1e-9


def time_to_hire_survival(candidates: DataFrame, events: DataFrame, offers: DataFrame) -> DataFrame:
    """Share of each department's candidates not yet hired, by days since they applied.

    A Kaplan-Meier estimate: a candidate counts until hired, turned down or withdrawn, or until
    the latest event of all, and so says how long hiring takes at least.
    Takes one row per candidate; repeated events change nothing.
    """
    as_of = events.agg(F.max("event_date")).scalar()
    made = (
        offers.where(F.col("offer_date") <= as_of)
        .groupBy("candidate_id")
        .agg(
            F.min(F.when(F.col("accepted"), F.col("offer_date"))).alias("hired_on"),
            F.max(F.struct("offer_date", "offer_id", "accepted")).alias("offer"),
        )
    )
    last = events.groupBy("candidate_id").agg(
        F.max(F.struct("event_date", "event_id", "outcome")).alias("event")
    )
    applied = candidates.where(F.col("application_date") <= as_of)
    followed = applied.join(made, "candidate_id", "left").join(last, "candidate_id", "left")
    until = F.coalesce(
        "hired_on",
        F.when(plain("event.outcome").isin("fail", "withdrawn"), F.col("event.event_date")),
        F.when(~F.col("offer.accepted"), F.col("offer.offer_date")),
        as_of,
    )
    per_day = (
        followed.select(
            "department",
            F.greatest(days_between(until, "application_date"), F.lit(0)).alias("days"),
            "hired_on",
        )
        .groupBy("department", "days")
        .agg(F.count("*").alias("followed"), F.count("hired_on").alias("hired"))
    )
    department = Window.partitionBy("department")
    at_risk = F.sum("followed").over(department.orderBy(F.desc("days")))
    shares = per_day.withColumn("at_risk", at_risk).withColumn(
        "not_hired_share", F.product(1 - F.col("hired") / F.col("at_risk")).over(department.orderBy("days"))
    )
    return shares.where(F.col("hired") > 0).select("department", "days", "at_risk", "hired", "not_hired_share")


def best_periods(offers: np.ndarray, accepted: np.ndarray) -> list[int]:
    """First days of the periods with the least sum of scores.

    A period scores as unlikely as its offers are under one rate of acceptance, and a fixed
    price for being a period. Of equal sums, fewer periods win, then earlier cuts.
    """
    days = len(offers)
    made, taken = (np.concatenate([[0], np.cumsum(counts)]) for counts in (offers, accepted))
    price = 2 * np.log(made[-1])
    best, periods, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for day in range(days - 1, -1, -1):
        n = made[day + 1 :] - made[day]
        yes = taken[day + 1 :] - taken[day]
        no = n - yes
        unlikely = yes * np.log(np.maximum(yes, 1) / n) + no * np.log(np.maximum(no, 1) / n)
        sums = price - 2 * unlikely + best[day + 1 :]
        near = np.flatnonzero(sums <= sums.min() + SAME_SCORE * max(1.0, abs(sums.min())))
        end = near[np.argmin(periods[day + 1 :][near])]
        best[day], periods[day], ends[day] = sums[end], periods[day + 1 + end] + 1, day + 1 + end
    starts, day = [], 0
    while day < days:
        starts.append(day)
        day = ends[day]
    return starts


def acceptance_change_points(offers: DataFrame) -> DataFrame:
    """Periods between which the rate of accepted offers really changed.

    The days with decided offers are cut where two rates explain them so much better than
    one that chance is a poor reason. A single row means that no change was found.
    """
    per_day = (
        offers.where(F.col("accepted").isNotNull())
        .groupBy("offer_date")
        .agg(F.count("*").alias("offers"), F.count_if("accepted").alias("accepted"))
    )

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("offer_date", ignore_index=True)
        starts = best_periods(days["offers"].to_numpy(), days["accepted"].to_numpy())
        days["period"] = np.isin(np.arange(len(days)), starts).cumsum()
        return days

    # One group of as many rows as the calendar has days.
    dated = per_day.groupBy().applyInPandas(
        cut, "offer_date date, offers long, accepted long, period int"
    )
    periods = dated.groupBy("period").agg(
        F.min("offer_date").alias("period_start"),
        F.max("offer_date").alias("period_end"),
        F.sum("offers").alias("offers"),
        F.sum("accepted").alias("accepted"),
    )
    rated = periods.withColumn("acceptance_rate", F.col("accepted") / F.col("offers"))
    before = F.lag("acceptance_rate").over(Window.orderBy("period"))
    return rated.withColumn("change", F.col("acceptance_rate") - before).drop("period")


def load_and_delay(
    events: DataFrame, recruiters: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Per recruiter, how the days until a candidate moves on follow the number of waiting candidates.

    Takes each event once. An event adds its candidate to its recruiter's load until the
    candidate's next event. Loads are running sums of daily changes, and the
    gaps of a recruiter's day share its load, so gaps are never joined to intervals.
    """
    steps = events.where(F.col("candidate_id").isNotNull()).select(
        "candidate_id", "event_date", "event_id", "stage_name", "outcome", "recruiter_id"
    )
    spans = with_neighbours(
        steps, "candidate_id", ["event_date", "event_id"], ["event_date"], sample_from=sample_from
    )
    waits = still_waiting().cast("long")
    gap = days_between("next_event_date", "event_date").cast("long")
    none = F.lit(None).cast("long")
    changes = spans.where(F.col("recruiter_id").isNotNull()).select(
        "recruiter_id",
        F.inline(
            F.array(
                F.struct(F.col("event_date").alias("day"), waits.alias("change"), gap.alias("gap")),
                F.struct(F.col("next_event_date").alias("day"), (-waits).alias("change"), none.alias("gap")),
            )
        ),
    )
    per_day = (
        changes.where(F.col("day").isNotNull())
        .groupBy("recruiter_id", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count("gap").alias("gaps"),
            F.coalesce(F.sum("gap"), F.lit(0)).alias("days"),
            F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("days_squared"),
        )
    )
    load = F.sum("change").over(Window.partitionBy("recruiter_id").orderBy("day")).cast("decimal(12,0)")
    sums = (
        per_day.withColumn("load", load)
        .groupBy("recruiter_id")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.sum(F.col("load") * F.col("gaps")).alias("x"),
            F.sum("days").cast("decimal(20,0)").alias("y"),
            F.sum(F.col("load") * F.col("load") * F.col("gaps")).alias("xx"),
            F.sum(F.col("load") * F.col("days")).alias("xy"),
            F.sum("days_squared").cast("decimal(20,0)").alias("yy"),
        )
        .where(F.col("gaps") > 0)
    )
    # Whole numbers, so that a constant load or delay gives exactly 0.
    spread = {
        name: F.expr(f"gaps * {name} - {name[0]} * {name[1]}").cast("double") for name in ("xx", "xy", "yy")
    }
    names = recruiters.select("recruiter_id", F.col("name").alias("recruiter_name"))
    return sums.join(names, "recruiter_id").select(
        "recruiter_id",
        "recruiter_name",
        "gaps",
        (F.col("x").cast("double") / F.col("gaps")).alias("mean_load"),
        (F.col("y").cast("double") / F.col("gaps")).alias("mean_days"),
        F.when(spread["xx"] != 0, spread["xy"] / spread["xx"]).alias("slope"),
        F.when(
            (spread["xx"] != 0) & (spread["yy"] != 0),
            spread["xy"] / (F.sqrt(spread["xx"]) * F.sqrt(spread["yy"])),
        ).alias("r"),
    )


def stage_outlook(events: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """From each stage, the chance of an offer, the days until it, and the offers to expect of those waiting.

    Takes each event once. The funnel is an absorbing Markov chain whose moves are counted from
    each event to the candidate's next; steps back and repeated stages are moves like others.
    """
    steps = events.where(F.col("candidate_id").isNotNull()).select(
        "candidate_id", "event_date", "event_id", "stage_name", "outcome"
    )
    linked = with_neighbours(
        steps, "candidate_id", ["event_date", "event_id"], ["event_date", "stage_name"], sample_from=sample_from
    )
    last = F.col("next_event_date").isNull()
    offered = F.coalesce((plain("outcome") == "pass") & (plain("stage_name") == LAST_STAGE), F.lit(False))
    moves = linked.groupBy(plain("stage_name").alias("stage_name"), plain("next_stage_name").alias("next")).agg(
        F.count("next_event_date").alias("moved"),
        F.coalesce(F.sum(days_between("next_event_date", "event_date")), F.lit(0)).alias("days"),
        F.count_if(last & offered).alias("offered"),
        F.count_if(last & ~still_waiting()).alias("ended"),
        F.count_if(last & still_waiting()).alias("waiting"),
    )
    # One group of at most a row for each pair of stages.
    return moves.groupBy().applyInPandas(
        solve_outlook,
        "stage_name string, exits long, offer_chance double, days_to_offer double, waiting long, "
        "expected_offers double",
    )


def solve_outlook(moves: pd.DataFrame) -> pd.DataFrame:
    """Chances and days of the chain whose moves are counted by stage_name and next."""
    per_stage = moves.groupby("stage_name")[["moved", "offered", "ended", "waiting"]].sum()
    place = {stage: i for i, stage in enumerate(per_stage.index)}
    exits = (per_stage["moved"] + per_stage["ended"]).to_numpy()
    each = np.maximum(exits, 1)
    share, days = np.zeros((2, len(place), len(place)))
    for row in moves[moves["moved"] > 0].itertuples():
        at = place[row.stage_name], place[row.next]
        share[at] = row.moved / each[at[0]]
        days[at] = row.days / each[at[0]]
    offered = per_stage["offered"].to_numpy() / each
    # A stage without any way to an offer has chance 0; among the others the equations have one solution.
    hopeful = offered > 0
    for _ in place:
        hopeful = hopeful | (share[:, hopeful] > 0).any(axis=1)
    chance, weighted = np.zeros((2, len(place)))
    within = np.ix_(hopeful, hopeful)
    rest = np.eye(hopeful.sum()) - share[within]
    chance[hopeful] = np.linalg.solve(rest, offered[hopeful])
    weighted[hopeful] = np.linalg.solve(rest, days[within] @ chance[hopeful])
    waiting = per_stage["waiting"].to_numpy()
    return pd.DataFrame(
        {
            "stage_name": per_stage.index,
            "exits": exits,
            "offer_chance": chance,
            "days_to_offer": [w / c if c else None for w, c in zip(weighted, chance, strict=True)],
            "waiting": waiting,
            "expected_offers": waiting * chance,
        }
    )


def tth_rank_test(durations: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis test of days to hire between source channels.

    Ranks come from the number of hires per channel and day count, so hires are never sorted.
    """
    counts = durations.where(F.col("days_to_hire").isNotNull()).groupBy("source_channel", "days_to_hire").count()
    # Windows over all rows: there are only as many as channels and distinct day counts.
    everyone = Window.partitionBy()
    ties = F.sum("count").over(Window.partitionBy("days_to_hire"))
    ranked = counts.select(
        "*",
        (F.sum("count").over(Window.orderBy("days_to_hire")) - (ties - 1) / 2).alias("rank"),
        F.sum("count").over(everyone).cast("double").alias("total"),
        ties.cast("double").alias("ties"),
    )
    channels = ranked.groupBy("source_channel", "total").agg(
        F.sum("count").alias("hires"),
        F.percentile("days_to_hire", F.lit(0.5), F.col("count")).alias("median_days"),
        (F.sum(F.col("rank") * F.col("count")) / F.sum("count")).alias("mean_rank"),
        F.sum(F.col("count") * (F.col("ties") * F.col("ties") - 1)).alias("tied"),
    )
    total = F.col("total")
    off = F.col("mean_rank") - (total + 1) / 2
    spread = 12 * F.sum(F.col("hires") * off * off).over(everyone) / (total * (total + 1))
    untied = 1 - F.sum("tied").over(everyone) / (total * total * total - total)
    tested = channels.withColumn("dof", F.count("*").over(everyone) - 1).withColumn("untied", untied)
    tested = tested.withColumn("h", F.when((F.col("dof") > 0) & (F.col("untied") > 1e-15), spread / F.col("untied")))
    return with_chi2_upper(tested, "h", "dof", "p_value").select(
        "source_channel", "hires", "median_days", "mean_rank", "h", "dof", "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )


# Reference SQL (DuckDB) over the raw tables.

TIME_TO_HIRE_SURVIVAL_SQL = f"""{CLEAN_LAYER_CTE},
d AS (SELECT max(event_date) AS as_of FROM clean_events),
o AS (SELECT offers.* FROM offers, d WHERE offer_date <= as_of),
h AS (SELECT candidate_id, min(offer_date) AS hired_on FROM o WHERE accepted GROUP BY 1),
lo AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY offer_date DESC, offer_id DESC) = 1),
le AS (SELECT * FROM clean_events
       QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY event_date DESC, event_id DESC) = 1),
f AS (SELECT c.department, h.hired_on IS NOT NULL AS hired,
             greatest(0, CASE WHEN h.hired_on IS NOT NULL THEN h.hired_on
                              WHEN {plain_sql('le.outcome')} IN ('fail', 'withdrawn') THEN le.event_date
                              WHEN lo.accepted = false THEN lo.offer_date ELSE as_of END - c.application_date) AS days
      FROM clean_candidates c CROSS JOIN d LEFT JOIN h USING (candidate_id) LEFT JOIN lo USING (candidate_id)
      LEFT JOIN le USING (candidate_id) WHERE c.application_date <= as_of),
k AS (SELECT DISTINCT department, days FROM f WHERE hired),
r AS (SELECT k.department, k.days, count(*)::BIGINT AS at_risk,
             count(*) FILTER (WHERE f.hired AND f.days = k.days)::BIGINT AS hired
      FROM k JOIN f ON k.department IS NOT DISTINCT FROM f.department AND f.days >= k.days GROUP BY 1, 2)
SELECT department, days::INTEGER AS days, at_risk, hired,
       product(1 - hired / at_risk) OVER (PARTITION BY department ORDER BY days) AS not_hired_share FROM r
"""

LOAD_AND_DELAY_SQL = f"""{CLEAN_LAYER_CTE},
e AS (SELECT *, lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) AS next_date
      FROM clean_events WHERE candidate_id IS NOT NULL),
w AS (SELECT recruiter_id, event_date, next_date FROM e WHERE NOT {ENDED_SQL}),
k AS (SELECT DISTINCT recruiter_id, event_date AS day FROM e),
l AS (SELECT k.recruiter_id, k.day, count(w.event_date) AS load FROM k LEFT JOIN w ON k.recruiter_id = w.recruiter_id
      AND w.event_date <= k.day AND (w.next_date IS NULL OR w.next_date > k.day) GROUP BY 1, 2),
g AS (SELECT e.recruiter_id, r.name AS recruiter_name, l.load, next_date - e.event_date AS days
      FROM e JOIN recruiters r USING (recruiter_id) JOIN l ON e.recruiter_id = l.recruiter_id AND e.event_date = l.day
      WHERE next_date IS NOT NULL)
SELECT recruiter_id, recruiter_name, count(*)::BIGINT AS gaps, avg(load) AS mean_load, avg(days) AS mean_days,
       CASE WHEN min(load) < max(load) THEN regr_slope(days, load) END AS slope,
       CASE WHEN min(load) < max(load) AND min(days) < max(days) THEN corr(load, days) END AS r
FROM g GROUP BY 1, 2
"""
