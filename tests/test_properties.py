"""Properties: rounding equals exact decimal rounding, standardising is idempotent,
grouped tests equal per-group tests, and funnel counts are nested."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.functions.expressions import pct, strip_white
from hirelens.operators import cleaning, funnel, stats
from hirelens.plans import queries

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _exact_pct(a: int, b: int, places: int):
    if b == 0:
        return None
    q = Decimal(100 * a) / Decimal(b)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=60
    )
)
def test_pct_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select(pct("a", "b", 1), pct("a", "b", 2)).collect()
    for (a, b), row in zip(pairs, got, strict=True):
        assert (row[0], row[1]) == (_exact_pct(a, b, 1), _exact_pct(a, b, 2))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=60))
def test_standardise_twice_changes_nothing(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "candidate_id long, source_channel string")
    once = cleaning.standardise_channels(df)
    twice = cleaning.standardise_channels(once)
    a = sorted(once.collect())
    assert a == sorted(twice.collect())
    stripped = once.select((F.col("source_channel") == strip_white("source_channel")).alias("ok"))
    assert all(r.ok for r in stripped.collect())


def test_grouped_ttest_equals_per_group(spark, sf001):
    t = queries.Tables(spark, sf001)
    durations = funnel.hire_durations(t.candidates, t.offers).cache()
    grouped = {
        r.department: r for r in stats.channel_ttest_by_department(durations).collect()
    }
    for dept in [d for d in grouped if d is not None][:4]:
        single = stats.linkedin_tth_ttest(durations.where(F.col("department") == dept)).first()
        g = grouped[dept]
        assert (g.n1, g.n2, g.dof) == (single.n1, single.n2, single.dof)
        if single.t_stat is None:
            assert g.t_stat is None
        else:
            assert abs(g.t_stat - single.t_stat) < 1e-9 and abs(g.p_value - single.p_value) < 1e-9
    durations.unpersist()


def test_funnel_counts_are_nested(spark, sf001):
    t = queries.Tables(spark, sf001)
    for r in funnel.source_channel_roi(t.candidates, t.offers, min_applications=1).collect():
        assert r.offers_accepted <= r.offers_extended <= r.applications
    for r in funnel.stage_conversion(t.events, t.recruiters).collect():
        assert r.passed <= r.total_candidates


def test_reports_ignore_partitioning(spark, sf001, scratch_dir):
    t = queries.Tables(spark, sf001)
    split = os.path.join(scratch_dir, "events.parquet")
    t.raw("pipeline_events").repartition(11).write.parquet(split)
    events = cleaning.clean_stage_events(spark.read.parquet(split))
    a = sorted(funnel.time_in_stage(t.events).collect())
    b = sorted(funnel.time_in_stage(events).collect())
    assert a == b
