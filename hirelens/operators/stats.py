"""Hypothesis tests as Spark aggregates.

Executors reduce the fact rows to counts, means and variances with built-in
aggregates, grouped by any ``by`` columns, so one job runs one test per group
(per department, per stage). The p-value is one more expression on each
result row, evaluated in the JVM (``hirelens.functions.distributions``).

* ``two_sample_ttest``: Student's t with pooled variance;
* ``chi_square_test``: independence of two labels, with Yates' correction
  for a 2x2 table. Empty cells are never materialised: their expected counts
  sum to ``N - sum(E over non-empty cells)``, and a 2x2 table's four cells
  come from its two row and two column totals. Per-test totals are window
  aggregates over the (small) label totals, so no aggregate is joined back;
* ``pearson_test``: correlation with a two-sided t-based p-value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.distributions import with_chi2_upper, with_t_two_sided
from hirelens.functions.expressions import exact_median, null_safe_join
from hirelens.operators import funnel
from hirelens.operators.funnel import CLEAN_LAYER_CTE, HIRE_DURATIONS_SQL

LINKEDIN = "LinkedIn"
ALPHA = 0.05


def _significant(p: Column, alpha: float) -> Column:
    return F.when(p.isNotNull(), p < alpha)


def linkedin_flag(channel: str = "source_channel") -> Column:
    """True for the exact channel ``LinkedIn``; NULL and every other channel are false."""
    return F.coalesce(F.col(channel) == LINKEDIN, F.lit(False))


def two_group_summary(
    df: DataFrame,
    value: str,
    in_group: Column,
    labels: tuple[str, str] = ("in", "out"),
    by: list[str] | tuple = (),
    group_col: str = "group",
) -> DataFrame:
    """Count, continuous median and mean of ``value`` inside and outside a group.

    NULL values are dropped; a NULL ``in_group`` counts as outside.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn(
        group_col,
        F.when(F.coalesce(in_group, F.lit(False)), F.lit(labels[0])).otherwise(F.lit(labels[1])),
    )
    return rows.groupBy(*by, group_col).agg(
        F.count("*").alias("n"),
        exact_median(value).alias("median"),
        F.avg(value).alias("mean"),
    )


def channel_tth_summary(durations: DataFrame) -> DataFrame:
    """Count, median and mean days to hire for LinkedIn against everyone else."""
    summary = two_group_summary(
        durations, "days_to_hire", linkedin_flag(), (LINKEDIN, "Other"), group_col="channel_group"
    )
    return summary.select(
        "channel_group", "n", F.col("median").alias("median_days"), F.col("mean").alias("mean_days")
    )


def two_sample_ttest(
    df: DataFrame, value: str, in_group: Column, by: list[str] | tuple = (), alpha: float = ALPHA
) -> DataFrame:
    """Pooled-variance two-sample t-test of ``value`` between ``in_group`` and the rest.

    One row per ``by`` group: n1, n2, t_stat, dof, p_value, significant.
    t_stat, p_value and significant are NULL when a side is empty, dof < 1 or
    the pooled variance is 0.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn("_g1", F.coalesce(in_group, F.lit(False)))
    v = F.col(value).cast("double")
    g1 = F.col("_g1")
    stats = rows.groupBy(*by).agg(
        F.count_if(g1).alias("n1"),
        F.count_if(~g1).alias("n2"),
        F.avg(F.when(g1, v)).alias("_m1"),
        F.avg(F.when(~g1, v)).alias("_m2"),
        F.var_samp(F.when(g1, v)).alias("_v1"),
        F.var_samp(F.when(~g1, v)).alias("_v2"),
    )
    n1, n2 = F.col("n1"), F.col("n2")
    dof = n1 + n2 - 2
    ss1 = F.when(n1 > 1, (n1 - 1) * F.col("_v1")).otherwise(F.lit(0.0))
    ss2 = F.when(n2 > 1, (n2 - 1) * F.col("_v2")).otherwise(F.lit(0.0))
    sp2 = F.try_divide(ss1 + ss2, dof.cast("double"))
    valid = (n1 > 0) & (n2 > 0) & (dof >= 1) & (sp2 != 0)
    t = F.when(
        valid, (F.col("_m1") - F.col("_m2")) / F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    )
    out = stats.select(*by, "n1", "n2", t.alias("t_stat"), dof.cast("long").alias("dof"))
    out = with_t_two_sided(out, "t_stat", "dof", "p_value")
    return out.withColumn("significant", _significant(F.col("p_value"), alpha))


def linkedin_tth_ttest(durations: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Days to hire, LinkedIn (group 1) against the rest (group 2)."""
    return two_sample_ttest(durations, "days_to_hire", linkedin_flag(), alpha=alpha)


def department_tth_ttest(
    durations: DataFrame, department: str = "Engineering", alpha: float = ALPHA
) -> DataFrame:
    """Days to hire in one department (group 1) against all others, NULL included."""
    test = two_sample_ttest(
        durations, "days_to_hire", F.col("department") == F.lit(department), alpha=alpha
    )
    return test.select(F.lit(department).alias("department"), *test.columns)


def channel_ttest_by_department(durations: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The LinkedIn-against-rest test inside every department, in one job."""
    return two_sample_ttest(
        durations, "days_to_hire", linkedin_flag(), by=["department"], alpha=alpha
    )


def contingency_counts(df: DataFrame, row: str, col: str, by: list[str] | tuple = ()) -> DataFrame:
    """Non-empty cells of the ``row`` by ``col`` table: (by..., row, col, n)."""
    return df.groupBy(*by, row, col).agg(F.count("*").alias("n"))


def crosstab_zero_filled(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every (row label, column label) pair that each occur in ``df``, with its count.

    The cells are counted once, and the column labels come from those cells.
    Missing pairs count 0; rows without a column label are left out.
    """
    cells = contingency_counts(df.where(F.col(col).isNotNull()), row, col)
    by_row = cells.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(col, "n"))).alias("_n"))
    labels = F.flatten(F.collect_list(F.map_keys("_n")).over(_over([])))
    filled = by_row.select(row, "_n", F.array_distinct(labels).alias("_labels"))
    filled = filled.select(row, "_n", F.explode("_labels").alias(col))
    return filled.select(row, col, F.coalesce(F.col("_n")[F.col(col)], F.lit(0)).cast("long").alias("n"))


def _over(by: list[str]) -> Window:
    """Window over one test's rows (the whole frame when there is no grouping).

    Only ever applied to per-label totals or to contingency cells, whose
    count is bounded by the label vocabularies, never to fact rows.
    """
    return Window.partitionBy(*by)


def expected_counts(cells: DataFrame, row: str, col: str, by: list[str] | tuple = ()) -> DataFrame:
    """Observed and expected (row total * column total / N) count of each given cell."""
    by = list(by)
    rt = F.sum("n").over(Window.partitionBy(*by, row))
    ct = F.sum("n").over(Window.partitionBy(*by, col))
    total = F.sum("n").over(_over(by))
    return cells.select(
        *by, row, col, F.col("n").alias("observed"), (rt.cast("double") * ct / total).alias("expected")
    )


def chi_square_test(
    df: DataFrame, row: str, col: str, by: list[str] | tuple = (), alpha: float = ALPHA
) -> DataFrame:
    """Chi-square test of independence of ``row`` and ``col`` labels, per ``by`` group.

    One row per group: n_rows, n_cols, chi2, dof, p_value, significant.
    """
    by = list(by)
    cells = contingency_counts(df, row, col, by)
    w = _over(by)
    # Row and column totals, each carrying its side's count and, for a 2x2
    # table (the Yates case), its two totals as min and max.
    rows = cells.groupBy(*by, row).agg(F.sum("n").alias("_rt")).select(
        *by, row, "_rt",
        F.count("*").over(w).alias("n_rows"),
        F.sum("_rt").over(w).alias("_n"),
        F.min("_rt").over(w).alias("_r0"),
        F.max("_rt").over(w).alias("_r1"),
    )
    cols = cells.groupBy(*by, col).agg(F.sum("n").alias("_ct")).select(
        *by, col, "_ct",
        F.count("*").over(w).alias("n_cols"),
        F.min("_ct").over(w).alias("_c0"),
        F.max("_ct").over(w).alias("_c1"),
    )
    j = null_safe_join(null_safe_join(cells, rows, [*by, row]), cols, [*by, col])
    dof = (F.col("n_rows") - 1) * (F.col("n_cols") - 1)
    yates = dof == 1
    exp = F.col("_rt").cast("double") * F.col("_ct") / F.col("_n")
    diff = F.abs(F.col("n") - exp)
    adj = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    res = j.groupBy(*by).agg(
        F.first("n_rows").alias("n_rows"),
        F.first("n_cols").alias("n_cols"),
        F.first("_n").alias("_n"),
        *[F.first(c).alias(c) for c in ("_r0", "_r1", "_c0", "_c1")],
        F.sum(adj * adj / exp).alias("_obs_part"),
        F.sum(exp).alias("_exp_seen"),
        F.sum(F.when(yates, F.greatest(exp - 0.5, F.lit(0.0)) ** 2 / exp).otherwise(0.0)).alias(
            "_yates_seen"
        ),
    )
    dof = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("long")
    yates = dof == 1

    def yates_cell(r: str, c: str) -> Column:
        e = F.col(r).cast("double") * F.col(c) / F.col("_n")
        return F.greatest(e - 0.5, F.lit(0.0)) ** 2 / e

    # Empty cells: with Yates, all four cells minus the non-empty ones; without,
    # (0 - E)^2 / E = E, and the expected counts of all cells sum to N.
    yates_all = (
        yates_cell("_r0", "_c0") + yates_cell("_r0", "_c1")
        + yates_cell("_r1", "_c0") + yates_cell("_r1", "_c1")
    )
    empty_part = F.when(yates, yates_all - F.col("_yates_seen")).otherwise(
        F.col("_n") - F.col("_exp_seen")
    )
    chi2 = F.when(dof == 0, F.lit(0.0)).otherwise(
        F.col("_obs_part") + F.greatest(empty_part, F.lit(0.0))
    )
    out = res.select(*by, "n_rows", "n_cols", chi2.alias("chi2"), dof.alias("dof"))
    out = with_chi2_upper(out, "chi2", "dof", "_p")
    out = out.withColumn(
        "p_value", F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(F.col("_p"))
    ).drop("_p")
    return out.withColumn("significant", _significant(F.col("p_value"), alpha))


def recruiter_reason_crosstab(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Failures by recruiter name and stated reason, every pair present, zero-filled."""
    fails = funnel.stated_failures(events, recruiters)
    return crosstab_zero_filled(fails, "recruiter_name", "reject_reason")


def expected_reason_counts(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Observed and expected failure counts per recruiter name and reason."""
    cells = recruiter_reason_crosstab(events, recruiters)
    return expected_counts(cells, "recruiter_name", "reject_reason")


def recruiter_reason_chi_square(
    events: DataFrame, recruiters: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Are rejection reasons independent of the recruiter (by name)?"""
    fails = funnel.stated_failures(events, recruiters)
    return chi_square_test(fails, "recruiter_name", "reject_reason", alpha=alpha)


def reason_chi_square_by_stage(
    events: DataFrame, recruiters: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """The recruiter-by-reason test separately inside every stage, in one job."""
    fails = funnel.stated_failures(events, recruiters)
    return chi_square_test(fails, "recruiter_name", "reject_reason", by=["stage_name"], alpha=alpha)


def recruiter_median_span(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Per recruiter name: unrounded median days from a candidate's first to last event."""
    spans = funnel.candidate_spans(events, recruiters, by_name=True)
    return spans.groupBy(F.col("recruiter_name").alias("name")).agg(
        exact_median("span_days").alias("median_tth")
    )


def recruiter_acceptance_rate(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame
) -> DataFrame:
    """Per recruiter name: share of accepted offers over event rows joined to offers.

    A candidate with k events and m decided offers weighs k*m. Events are
    counted per candidate and offers per candidate before the join, so no
    event row is repeated per offer.
    """
    per_cand = events.groupBy("recruiter_id", "candidate_id").agg(F.count("*").alias("_k"))
    named = per_cand.join(funnel._recruiter_names(recruiters), "recruiter_id")
    decided = (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count_if(F.col("accepted")).alias("_acc"),
            F.count_if(~F.col("accepted")).alias("_dec"),
        )
    )
    j = named.join(decided, "candidate_id", "left")
    k = F.col("_k")
    agg = j.groupBy(F.col("recruiter_name").alias("name")).agg(
        F.sum(k * F.coalesce("_acc", F.lit(0))).alias("_a"),
        F.sum(k * (F.coalesce("_acc", F.lit(0)) + F.coalesce("_dec", F.lit(0)))).alias("_d"),
    )
    return agg.select("name", F.try_divide(F.col("_a").cast("double"), F.col("_d")).alias("acceptance_rate"))


def recruiter_speed_summary(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame
) -> DataFrame:
    """Median span and acceptance rate side by side, for names that have both."""
    span = recruiter_median_span(events, recruiters)
    rate = recruiter_acceptance_rate(events, recruiters, offers).where(
        F.col("acceptance_rate").isNotNull()
    )
    return span.join(rate, "name").select("name", "median_tth", "acceptance_rate")


def pearson_test(
    df: DataFrame, x: str, y: str, by: list[str] | tuple = (), alpha: float = ALPHA
) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` with a two-sided p-value, per ``by`` group."""
    by = list(by)
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"),
        F.covar_samp(xs, ys).alias("_cov"),
        F.stddev_samp(xs).alias("_sx"),
        F.stddev_samp(ys).alias("_sy"),
    )
    r_raw = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    r = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw)))
    out = agg.select(*by, "n", r.alias("r"), (F.col("n") - 2).cast("long").alias("dof"))
    rc, dof = F.col("r"), F.col("dof")
    t = F.when((F.abs(rc) < 1.0) & (dof > 0), rc * F.sqrt(dof / (F.lit(1.0) - rc * rc)))
    out = with_t_two_sided(out.withColumn("_t", t), "_t", "dof", "_p")
    p = (
        F.when(rc.isNull(), F.lit(None).cast("double"))
        .when(F.col("n") == 2, F.lit(1.0))
        .when(F.abs(rc) == 1.0, F.lit(0.0))
        .otherwise(F.col("_p"))
    )
    direction = (
        F.when(rc < -0.3, F.lit("negative")).when(rc > 0.3, F.lit("positive")).when(rc.isNotNull(), F.lit("weak"))
    )
    out = out.withColumn("p_value", p).withColumn("direction", direction).drop("_t", "_p")
    return out.withColumn("significant", _significant(F.col("p_value"), alpha))


def speed_acceptance_correlation(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Do slower recruiters see different offer acceptance? Pearson over recruiter names."""
    summary = recruiter_speed_summary(events, recruiters, offers)
    return pearson_test(summary, "median_tth", "acceptance_rate", alpha=alpha)


# Reference SQL (DuckDB) for the parts that need no tail probability.

CHANNEL_TTH_SUMMARY_SQL = f"""
WITH d AS ({HIRE_DURATIONS_SQL})
SELECT CASE WHEN source_channel = 'LinkedIn' THEN 'LinkedIn' ELSE 'Other' END AS channel_group,
       count(*)::BIGINT AS n, quantile_cont(days_to_hire, 0.5) AS median_days, avg(days_to_hire) AS mean_days
FROM d WHERE days_to_hire IS NOT NULL GROUP BY 1
"""

_FAILS_SQL = """
fails AS (
  SELECT r.name AS recruiter_name, e.reject_reason, e.stage_name
  FROM clean_events e JOIN recruiters r ON e.recruiter_id = r.recruiter_id
  WHERE e.outcome = 'fail' AND e.reject_reason <> 'Not Provided')
"""

RECRUITER_REASON_CROSSTAB_SQL = f"""{CLEAN_LAYER_CTE}, {_FAILS_SQL}
SELECT n.recruiter_name, c.reject_reason,
       (SELECT count(*) FROM fails f WHERE f.recruiter_name = n.recruiter_name AND f.reject_reason = c.reject_reason)::BIGINT AS n
FROM (SELECT DISTINCT recruiter_name FROM fails) n, (SELECT DISTINCT reject_reason FROM fails) c
"""

EXPECTED_REASON_COUNTS_SQL = f"""
WITH x AS ({RECRUITER_REASON_CROSSTAB_SQL})
SELECT recruiter_name, reject_reason, n AS observed,
       (sum(n) OVER (PARTITION BY recruiter_name))::DOUBLE * (sum(n) OVER (PARTITION BY reject_reason))
         / (sum(n) OVER ()) AS expected
FROM x
"""

RECRUITER_MEDIAN_SPAN_SQL = f"""{CLEAN_LAYER_CTE},
spans AS (
  SELECT r.name, e.candidate_id, max(e.event_date) - min(e.event_date) AS span
  FROM clean_events e JOIN recruiters r ON e.recruiter_id = r.recruiter_id
  WHERE e.candidate_id IS NOT NULL GROUP BY 1, 2)
SELECT name, quantile_cont(span, 0.5) AS median_tth FROM spans GROUP BY name
"""

RECRUITER_ACCEPTANCE_RATE_SQL = f"""{CLEAN_LAYER_CTE}
SELECT r.name, avg(CASE WHEN o.accepted THEN 1.0 WHEN NOT o.accepted THEN 0.0 END) AS acceptance_rate
FROM clean_events e JOIN recruiters r ON e.recruiter_id = r.recruiter_id
LEFT JOIN offers o ON e.candidate_id = o.candidate_id
GROUP BY r.name
"""

RECRUITER_SPEED_SUMMARY_SQL = f"""
WITH s AS ({RECRUITER_MEDIAN_SPAN_SQL}), a AS ({RECRUITER_ACCEPTANCE_RATE_SQL})
SELECT s.name, s.median_tth, a.acceptance_rate FROM s JOIN a ON s.name = a.name
WHERE a.acceptance_rate IS NOT NULL
"""
