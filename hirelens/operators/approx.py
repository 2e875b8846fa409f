"""Approximate versions of the distinct-count and percentile reports.

For very large event tables the exact distinct counts need a shuffle keyed by
the counted id, and exact percentiles keep one map entry per distinct value.
These use HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-
Khanna summaries (``percentile_approx``) instead, which merge map-side in
fixed memory per group. Groups and row counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import month_start
from hirelens.operators import cleaning, funnel

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_channel_reach(raw_candidates: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct candidates per application month and standard channel."""
    dated = raw_candidates.where(F.col("application_date").isNotNull())
    return dated.groupBy(
        month_start("application_date").alias("month"),
        cleaning.standard_channel("source_channel").alias("source_channel"),
    ).agg(F.approx_count_distinct("candidate_id", rsd).alias("approx_candidates"))


def approx_time_in_stage(
    events: DataFrame, accuracy: int = PERCENTILE_ACCURACY, sample_from: DataFrame | None = None
) -> DataFrame:
    """Approximate median and 90th-percentile gap per stage; the gap count is exact."""
    gaps = funnel.stage_gaps(events, sample_from)
    q = F.percentile_approx("gap_days", [0.5, 0.9], accuracy)
    agg = gaps.groupBy("stage_name").agg(q.alias("_q"), F.count("*").alias("n_candidates"))
    return agg.select(
        "stage_name",
        F.col("_q")[0].cast("double").alias("median_days"),
        F.col("_q")[1].cast("double").alias("p90_days"),
        "n_candidates",
    )


def approx_recruiter_span(
    events: DataFrame, recruiters: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per recruiter name: candidates, approximate median span, exact mean span.

    The spans are already one row per recruiter and candidate, so the
    candidate count is taken exactly from them: a distinct-count sketch that
    stays within 2% for every name would need about 64K registers per name,
    more than the count itself costs here.
    """
    spans = funnel.spans_by_name(events, recruiters)
    return spans.groupBy("recruiter_name").agg(
        F.count_if(F.col("place") == 0).alias("candidates_handled"),
        F.percentile_approx("span_days", 0.5, accuracy).cast("double").alias("median_tth_days"),
        F.avg("span_days").alias("avg_tth_days"),
    )
