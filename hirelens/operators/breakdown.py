"""Figures that cannot be added up: every subtotal of the funnel, and distinct candidates over any span of days."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import null_safe_join, pct, quarter_start
from hirelens.functions.sql_text import pct_sql
from hirelens.operators.funnel import CLEAN_LAYER_CTE, PASS, stage_gaps

DIMENSIONS = ["quarter", "stage_name", "recruiter_id", "department"]
SUBSETS = [list(some) for size in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, size)]

#: Registers of a day's summary, as a power of two: a standard error below 1%.
SUMMARY_BITS = 14


def _grouped_by():
    """The names of the dimensions that a row is grouped by; NULL can be a value, so values don't tell."""
    return F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS])


def _cell(rows: DataFrame, subset: Sequence[str]) -> Column:
    """A row's place among the groups of one subset: its name and values, NULL for the other dimensions."""
    values = [
        (F.col(name) if name in subset else F.lit(None).cast(rows.schema[name].dataType)).alias(name)
        for name in DIMENSIONS
    ]
    return F.struct(F.lit(",".join(subset)).alias("grouped_by"), *values)


def funnel_subtotals(events: DataFrame, candidates: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Candidates, passes and median days in stage for each subset of quarter, stage, recruiter and department.

    Takes each event once and one row per candidate. Events are reduced to one
    row per candidate and cell, and gaps to a count per cell and number of days,
    before either is repeated for the subsets. A gap belongs to its earlier event.
    Where a candidate's events lie together, so do its repeated rows, and only counts are shuffled.
    """
    known = events.where(F.col("candidate_id").isNotNull())
    departments = candidates.select("candidate_id", "department")
    seen = (
        known.groupBy("candidate_id", quarter_start("event_date").alias("quarter"), "stage_name", "recruiter_id")
        .agg(F.coalesce(F.max(F.col("outcome") == PASS), F.lit(False)).alias("passed"))
        .join(departments, "candidate_id", "left")
    )
    cells = F.array(*[_cell(seen, some) for some in SUBSETS])
    per_candidate = (
        seen.select("candidate_id", "passed", F.explode(cells).alias("cell"))
        .groupBy("candidate_id", *[F.col(f"cell.{name}").alias(name) for name in ["grouped_by", *DIMENSIONS]])
        .agg(F.max("passed").alias("passed"))
    )
    keys = ["grouped_by", *DIMENSIONS]
    counts = per_candidate.groupBy(*keys).agg(
        F.count("*").alias("candidates"), F.count_if("passed").alias("passed")
    )
    gaps = (
        stage_gaps(known, sample_from, keep=("recruiter_id",))
        .join(departments, "candidate_id", "left")
        .groupBy(quarter_start("event_date").alias("quarter"), *DIMENSIONS[1:], "gap_days")
        .agg(F.count("*").alias("times"))
    )
    medians = gaps.groupingSets(SUBSETS, *DIMENSIONS).agg(
        _grouped_by().alias("grouped_by"), F.percentile("gap_days", F.lit(0.5), F.col("times")).alias("median_days")
    )
    return null_safe_join(counts, medians, keys, "left").select(
        *keys, "candidates", "passed", pct("passed", "candidates", 1).alias("conversion_pct"), "median_days"
    )


def daily_reach(events: DataFrame) -> DataFrame:
    """A summary (sketch) of the distinct candidates of each day with events: columns day and seen.

    Copies of an event change nothing. A summary takes some kilobytes, however many candidates it stands for.
    """
    dated = events.where(F.col("candidate_id").isNotNull() & F.col("event_date").isNotNull())
    return dated.groupBy(F.col("event_date").alias("day")).agg(
        F.hll_sketch_agg("candidate_id", F.lit(SUMMARY_BITS)).alias("seen")
    )


def reach_by_period(summaries: DataFrame, spans: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Distinct candidates of the last so many days, for each day from the first summary to the last.

    Needs the summaries of ``daily_reach`` only. Days without events have rows too, with what
    their span still holds. The rows merged are as many as days times the spans' lengths.
    """
    limits = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    span = F.explode(F.array(*[F.lit(days) for days in spans])).alias("span_days")
    calendar = limits.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", span)
    reached = summaries.select("day", "seen", span).select(
        F.explode(F.expr("sequence(day, date_add(day, span_days - 1))")).alias("day"), "span_days", "seen"
    )
    merged = reached.groupBy("day", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("approx_candidates")
    )
    return calendar.join(merged, ["day", "span_days"], "left").select(
        "day", "span_days", F.coalesce("approx_candidates", F.lit(0)).alias("approx_candidates")
    )


# Reference SQL (DuckDB) over the raw tables.

_CANDIDATES = "count(DISTINCT candidate_id)"
_PASSED = "count(DISTINCT CASE WHEN outcome = 'pass' THEN candidate_id END)"

FUNNEL_SUBTOTALS_SQL = f"""{CLEAN_LAYER_CTE}, steps AS (
  SELECT e.candidate_id, date_trunc('quarter', e.event_date)::DATE AS quarter, e.stage_name, e.recruiter_id,
         c.department, e.outcome,
         lead(e.event_date) OVER (PARTITION BY e.candidate_id ORDER BY e.event_date, e.event_id) - e.event_date AS gap
  FROM clean_events e LEFT JOIN clean_candidates c ON e.candidate_id = c.candidate_id
  WHERE e.candidate_id IS NOT NULL)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in DIMENSIONS)})
         AS grouped_by,
       {", ".join(DIMENSIONS)}, {_CANDIDATES}::BIGINT AS candidates, {_PASSED}::BIGINT AS passed,
       {pct_sql(_PASSED, _CANDIDATES, 1)} AS conversion_pct, quantile_cont(gap, 0.5)::DOUBLE AS median_days
FROM steps GROUP BY CUBE ({", ".join(DIMENSIONS)})
"""
