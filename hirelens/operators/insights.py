"""Further funnel analyses over the same tables.

* ``offer_band_acceptance``: do declines concentrate in some salary bands?
* ``reapplication_summary``: who applied more than once, how far apart, and
  did the hand-typed channel change between applications?
* ``recruiter_monthly_load``: how many candidates each recruiter has in
  flight per month, to spot overloaded recruiters and queues.
* ``channel_time_to_offer``: how fast does each source channel lead to an offer?
* ``stage_reason_mix``: how do the stated rejection reasons shift from stage to stage?
* ``hiring_change_drivers``: which departments, levels and channels moved a quarter's figures?

All are group-bys with a map-side partial stage; the monthly load expands each
(recruiter, candidate) span into the months it covers, a handful per candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import (
    days_between,
    exact_median,
    month_start,
    pct,
    quarter_start,
    strip_white,
)
from hirelens.functions.sql_text import pct_sql
from hirelens.operators.cleaning import dedup_candidates, standardise_channels
from hirelens.operators.funnel import CLEAN_LAYER_CTE
from hirelens.sources.schemas import NOT_PROVIDED

UNKNOWN_BAND = "Unknown"
# A band number written as "Band 3", "band 3", "Band3" or "B3".
_BAND_PATTERN = r"^(?i)(?:band\s*|b)([0-9]+)$"


def standard_band(c: Column | str) -> Column:
    """``Band N`` for any spelling of a band number; NULL becomes ``Unknown``.

    Other text is kept with its edges stripped.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_white(c)
    number = F.regexp_extract(s, _BAND_PATTERN, 1)
    return (
        F.when(c.isNull(), F.lit(UNKNOWN_BAND))
        .when(number != "", F.concat(F.lit("Band "), F.regexp_replace(number, "^0+(?=[0-9])", "")))
        .otherwise(s)
    )


def offer_band_acceptance(offers: DataFrame) -> DataFrame:
    """Per standardised salary band: offers, accepted, declined, pending, acceptance %."""
    banded = offers.withColumn("salary_band", standard_band("salary_band"))
    counts = banded.groupBy("salary_band").agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("declined"),
        F.count_if(F.col("accepted").isNull()).alias("pending"),
    )
    return counts.withColumn("acceptance_pct", pct("accepted", "offers", 1))


def reapplication_summary(raw_candidates: DataFrame) -> DataFrame:
    """Candidates with more than one raw row: rows, dated applications, span, channel change.

    ``channel_spellings`` counts distinct raw spellings (NULL not counted);
    ``days_between_first_last`` spans the earliest and latest non-NULL dates.
    """
    per = raw_candidates.groupBy("candidate_id").agg(
        F.count("*").alias("rows"),
        F.count("application_date").alias("dated_rows"),
        days_between(F.max("application_date"), F.min("application_date")).alias(
            "days_between_first_last"
        ),
        F.count_distinct("source_channel").alias("channel_spellings"),
    )
    return per.where(F.col("rows") > 1)


def recruiter_monthly_load(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Candidates in flight per recruiter and month (first event to last event)."""
    spans = (
        events.where(F.col("candidate_id").isNotNull() & F.col("recruiter_id").isNotNull())
        .groupBy("recruiter_id", "candidate_id")
        .agg(F.min("event_date").alias("_first"), F.max("event_date").alias("_last"))
    )
    months = spans.select(
        "recruiter_id",
        F.explode(
            F.sequence(month_start("_first"), month_start("_last"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    load = months.groupBy("recruiter_id", "month").agg(F.count("*").alias("candidates_in_flight"))
    names = recruiters.select("recruiter_id", F.col("name").alias("recruiter_name"))
    return load.join(names, "recruiter_id").select(
        "recruiter_id", "recruiter_name", "month", "candidates_in_flight"
    )


def channel_time_to_offer(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Candidates offered and their median days to the first offer, per channel and quarter.

    Takes raw candidates. A candidate counts once, in the quarter of the
    application, if it has a date and any offer; negative days are kept.
    """
    clean = standardise_channels(dedup_candidates(candidates)).where("application_date is not null")
    first = offers.groupBy("candidate_id").agg(F.min("offer_date").alias("first_offer"))
    timed = clean.join(first, "candidate_id").select(
        "source_channel",
        quarter_start("application_date").alias("quarter"),
        days_between("first_offer", "application_date").alias("days"),
    )
    return timed.groupBy("source_channel", "quarter").agg(
        F.count("*").alias("candidates_offered"), exact_median("days").alias("median_days_to_offer")
    )


def stage_reason_mix(events: DataFrame) -> DataFrame:
    """Rejections per stage, quarter and stated reason, and each reason's share there.

    Takes clean events. The shares are taken over the few counted rows of a stage and quarter.
    """
    stated = events.where((F.col("outcome") == "fail") & (F.col("reject_reason") != NOT_PROVIDED))
    counts = stated.groupBy(
        "stage_name", quarter_start("event_date").alias("quarter"), "reject_reason"
    ).agg(F.count("*").alias("rejections"))
    of_stage = F.sum("rejections").over(Window.partitionBy("stage_name", "quarter"))
    return counts.withColumn("_all", of_stage).select(
        "stage_name",
        "quarter",
        "reject_reason",
        "rejections",
        pct("rejections", "_all", 1).alias("pct_of_stage_rejections"),
    )


def hiring_change_drivers(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """What each segment added to the change of acceptance and time to hire since the last quarter.

    Takes raw candidates. The contributions of one dimension's segments add up to
    the change of the overall mean. All windows run over counted rows: one per
    metric, quarter and segment.
    """
    clean = standardise_channels(dedup_candidates(candidates))
    dimensions = ["department", "role_level", "source_channel"]
    days = F.when(F.col("accepted"), days_between("offer_date", "application_date")).cast("long")
    accepted = F.when(F.col("accepted"), 100).otherwise(0).cast("long")
    rows = offers.join(clean, "candidate_id").groupBy(
        quarter_start("offer_date").alias("quarter"), *dimensions
    ).agg(
        F.count("*").alias("_offers"),
        F.sum(accepted).alias("_accepted"),
        F.count(days).alias("_hires"),
        F.sum(days).alias("_days"),
    )
    segments = (
        rows.select(
            "quarter",
            F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dimensions])),
            F.array(
                F.struct(F.lit("acceptance").alias("metric"), F.col("_offers").alias("n"), F.col("_accepted").alias("total")),
                F.struct(F.lit("time_to_hire").alias("metric"), F.col("_hires").alias("n"), F.col("_days").alias("total")),
            ).alias("_metrics"),
        )
        .select("quarter", "dimension", "segment", F.inline("_metrics"))
        .where(F.col("n") > 0)
        .groupBy("metric", "dimension", "quarter", "segment")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    later = Window.partitionBy("metric", "dimension").orderBy(F.unix_date("quarter"))
    following = F.min("quarter").over(later.rangeBetween(1, Window.unboundedFollowing))
    none = F.lit(0).cast("long")

    def counted(quarter: Column, n: Column, total: Column, prev_n: Column, prev_total: Column) -> Column:
        return F.struct(
            quarter.alias("quarter"), n.alias("n"), total.alias("total"),
            prev_n.alias("prev_n"), prev_total.alias("prev_total"),
        )

    # Each quarter's counts serve twice: as its own, and as the previous ones of the next quarter.
    n, total = F.col("n"), F.col("total")
    both = F.array(
        counted(F.col("quarter"), n, total, none, none), counted(F.col("_following"), none, none, n, total)
    )
    paired = (
        segments.withColumn("_following", following)
        .select("metric", "dimension", "segment", F.inline(both))
        .where(F.col("quarter").isNotNull())
        .groupBy("metric", "quarter", "dimension", "segment")
        .agg(*[F.sum(c).alias(c) for c in ("n", "total", "prev_n", "prev_total")])
    )
    whole = Window.partitionBy("metric", "quarter", "dimension")
    all_n, all_prev = F.sum("n").over(whole), F.sum("prev_n").over(whole)
    compared = paired.select(
        "*", all_n.alias("_n"), all_prev.alias("_prev"), F.sum("prev_total").over(whole).alias("_prev_total")
    ).where(F.col("_prev") > 0)
    mean_before = F.col("_prev_total") / F.col("_prev")
    contribution = (total - n * mean_before) / F.col("_n") - (
        F.col("prev_total") - F.col("prev_n") * mean_before
    ) / F.col("_prev")
    return compared.select(
        "metric", "quarter", "dimension", "segment", "n", "prev_n",
        F.try_divide("total", "n").alias("mean_value"),
        F.try_divide("prev_total", "prev_n").alias("prev_mean_value"),
        contribution.alias("contribution"),
    )


# Reference SQL (DuckDB) over the raw tables.

_STRIPPED_BAND_SQL = r"regexp_replace(salary_band, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')"
_BAND_RE_SQL = r"'^(?i)(?:band\s*|b)([0-9]+)$'"

OFFER_BAND_ACCEPTANCE_SQL = f"""
WITH s AS (SELECT *, {_STRIPPED_BAND_SQL} AS stripped FROM offers),
b AS (
  SELECT *, CASE
      WHEN salary_band IS NULL THEN 'Unknown'
      WHEN regexp_matches(stripped, {_BAND_RE_SQL})
        THEN 'Band ' || CAST(CAST(regexp_extract(stripped, {_BAND_RE_SQL}, 1) AS INTEGER) AS VARCHAR)
      ELSE stripped END AS band
  FROM s)
SELECT band AS salary_band, count(*)::BIGINT AS offers, count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS declined,
       count(*) FILTER (WHERE accepted IS NULL)::BIGINT AS pending,
       {pct_sql("count(*) FILTER (WHERE accepted)", "count(*)", 1)} AS acceptance_pct
FROM b GROUP BY band
"""

REAPPLICATION_SUMMARY_SQL = """
SELECT candidate_id, count(*)::BIGINT AS rows, count(application_date)::BIGINT AS dated_rows,
       (max(application_date) - min(application_date))::INTEGER AS days_between_first_last,
       count(DISTINCT source_channel)::BIGINT AS channel_spellings
FROM candidates GROUP BY candidate_id HAVING count(*) > 1
"""

RECRUITER_MONTHLY_LOAD_SQL = f"""{CLEAN_LAYER_CTE},
spans AS (SELECT recruiter_id, candidate_id, min(event_date) AS f, max(event_date) AS l
          FROM clean_events WHERE candidate_id IS NOT NULL AND recruiter_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT recruiter_id, unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH))::DATE AS month
      FROM spans)
SELECT m.recruiter_id, r.name AS recruiter_name, m.month, count(*)::BIGINT AS candidates_in_flight
FROM m JOIN recruiters r ON m.recruiter_id = r.recruiter_id
GROUP BY 1, 2, 3
"""

CHANNEL_TIME_TO_OFFER_SQL = f"""{CLEAN_LAYER_CTE},
first_offer AS (SELECT candidate_id, min(offer_date) AS day FROM offers GROUP BY 1)
SELECT source_channel, date_trunc('quarter', application_date)::DATE AS quarter,
       count(*)::BIGINT AS candidates_offered,
       median((day - application_date)::INTEGER)::DOUBLE AS median_days_to_offer
FROM clean_candidates JOIN first_offer USING (candidate_id)
WHERE application_date IS NOT NULL GROUP BY 1, 2
"""

STAGE_REASON_MIX_SQL = f"""{CLEAN_LAYER_CTE},
n AS (SELECT stage_name, date_trunc('quarter', event_date)::DATE AS quarter, reject_reason,
             count(*)::BIGINT AS rejections
      FROM clean_events WHERE outcome = 'fail' AND reject_reason <> 'Not Provided' GROUP BY ALL),
t AS (SELECT *, sum(rejections) OVER (PARTITION BY stage_name, quarter) AS stage_rejections FROM n)
SELECT stage_name, quarter, reject_reason, rejections,
       {pct_sql("rejections", "stage_rejections", 1)} AS pct_of_stage_rejections
FROM t
"""

HIRING_CHANGE_DRIVERS_SQL = f"""{CLEAN_LAYER_CTE},
o AS (SELECT date_trunc('quarter', offer_date)::DATE AS quarter, accepted, offer_date - application_date AS days,
             department, role_level, source_channel FROM offers JOIN clean_candidates USING (candidate_id)),
v AS (SELECT 'acceptance' AS metric, *, CASE WHEN accepted THEN 100 ELSE 0 END AS value FROM o
      UNION ALL SELECT 'time_to_hire', *, days FROM o WHERE accepted AND days IS NOT NULL),
q AS (SELECT metric, quarter, count(*) AS n, avg(value) AS mean FROM v GROUP BY 1, 2),
p AS (SELECT metric, quarter, n, lag(quarter) OVER w AS before, lag(n) OVER w AS prev_n, lag(mean) OVER w AS prev_mean
      FROM q WINDOW w AS (PARTITION BY metric ORDER BY quarter)),
d AS (SELECT metric, quarter, value, 'department' AS dimension, department AS segment FROM v
      UNION ALL SELECT metric, quarter, value, 'role_level', role_level FROM v
      UNION ALL SELECT metric, quarter, value, 'source_channel', source_channel FROM v),
s AS (SELECT p.metric, p.quarter, dimension, segment, p.n AS all_n, p.prev_n AS all_prev, prev_mean,
             count(*) FILTER (WHERE d.quarter = p.quarter)::BIGINT AS n,
             count(*) FILTER (WHERE d.quarter = p.before)::BIGINT AS prev_n,
             avg(value) FILTER (WHERE d.quarter = p.quarter) AS mean_value,
             avg(value) FILTER (WHERE d.quarter = p.before) AS prev_mean_value
      FROM p JOIN d ON d.metric = p.metric AND d.quarter IN (p.quarter, p.before)
      WHERE p.before IS NOT NULL GROUP BY ALL)
SELECT metric, quarter, dimension, segment, n, prev_n, mean_value, prev_mean_value,
       coalesce(n / all_n * (mean_value - prev_mean), 0)
       - coalesce(prev_n / all_prev * (prev_mean_value - prev_mean), 0) AS contribution
FROM s
"""
