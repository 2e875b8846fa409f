"""Monthly hiring series and their straight-line trend forecasts.

Facts are reduced to monthly counts by the aggregates first; everything after
that works on one row per month and series, so the windows and the fit see a
few dozen rows per series whatever the size of the tables. Series are keyed by
``by`` columns, so one job fits and projects every department at once (the
ordinary least-squares fit is the ``regr_*`` family of aggregates).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import month_start, null_safe_join
from hirelens.operators.funnel import CLEAN_LAYER_CTE

HORIZON = 6
TARGET = 18.0
TARGET_MONTHS = 3


def _key(by) -> list[str]:
    return list(by)


def monthly_counts(df: DataFrame, date_col: str, name: str, by=()) -> DataFrame:
    """Rows per calendar month of ``date_col`` (NULL dates skipped), per ``by`` group."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*by, month_start(date_col).alias("month"))
        .agg(F.count("*").alias(name))
    )


def monthly_applications(candidates: DataFrame, by=()) -> DataFrame:
    """Applications per month of the application date."""
    return monthly_counts(candidates, "application_date", "applications", by)


def monthly_hires(offers: DataFrame, by=()) -> DataFrame:
    """Accepted offers per month of the offer date."""
    return monthly_counts(offers.where(F.col("accepted")), "offer_date", "hires", by)


def monthly_hiring_series(
    applications: DataFrame, hires: DataFrame, by=()
) -> DataFrame:
    """Application months with their hires (0 when none), numbered by position from 0.

    Hire months without applications are left out; ``mean_hires`` is the mean
    over the series' rows, repeated on each row.
    """
    by = _key(by)
    keys = [*by, "month"]
    s = null_safe_join(applications, hires, keys, "left")
    w_order = Window.partitionBy(*by).orderBy("month")
    w_all = Window.partitionBy(*by)
    hires_col = F.coalesce(F.col("hires"), F.lit(0)).cast("long")
    s = s.select(
        *by,
        F.col("month").alias("month_dt"),
        (F.row_number().over(w_order) - 1).cast("int").alias("month_num"),
        F.col("applications").cast("long").alias("applications"),
        hires_col.alias("hires"),
    )
    return s.withColumn("mean_hires", F.avg("hires").over(w_all))


def _fit_stats(y: str, x: str):
    ys, xs = F.col(y).cast("double"), F.col(x).cast("double")
    return {
        "n_months": F.count(F.lit(1)),
        "_slope": F.regr_slope(ys, xs),
        "_intercept": F.regr_intercept(ys, xs),
        "_cxy": F.covar_pop(xs, ys),
        "_vx": F.var_pop(xs),
        "_vy": F.var_pop(ys),
    }


def _fit_values():
    enough = F.col("n_months") >= 2
    r2 = F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(
        F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))
    )
    return {
        "slope": F.when(enough, F.col("_slope")),
        "intercept": F.when(enough, F.col("_intercept")),
        "r2": F.when(enough, r2),
    }


def linear_trend(series: DataFrame, y: str, x: str = "month_num", by=()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series: n_months, slope, intercept, r2.

    r2 is 1 - SSres/SStot (1 when SStot is 0); all three are NULL below two rows.
    """
    by = _key(by)
    agg = series.groupBy(*by).agg(*[c.alias(n) for n, c in _fit_stats(y, x).items()])
    return agg.select(*by, "n_months", *[c.alias(n) for n, c in _fit_values().items()])


def with_trend(series: DataFrame, y: str, x: str = "month_num", by=()) -> DataFrame:
    """Each series row with its series' fit (slope, intercept, r2) and fitted value.

    The fit is a window aggregate over the series' months, so no per-series
    result is joined back (and a single series needs no join at all).
    """
    by = _key(by)
    w = Window.partitionBy(*by)
    fitted = series.select("*", *[c.over(w).alias(n) for n, c in _fit_stats(y, x).items()])
    fitted = fitted.select(
        *series.columns, "n_months", *[c.alias(n) for n, c in _fit_values().items()]
    )
    return fitted.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))


def trend_residuals(series: DataFrame, y: str = "hires", by=()) -> DataFrame:
    """Fitted value (not clipped) and residual for every past month."""
    by = _key(by)
    t = with_trend(series, y, by=by)
    return t.select(
        *by, "month_dt", "month_num", y, "fitted", (F.col(y) - F.col("fitted")).alias("residual")
    )


def project_hires(series: DataFrame, y: str = "hires", horizon: int = HORIZON, by=()) -> DataFrame:
    """Next ``horizon`` calendar months after each series' last month.

    predicted_hires = max(0, intercept + slope * month_num) and its running
    total cumulative_hires, both NULL when the fit is NULL; band_low and
    band_high are predicted_hires minus and plus the sample standard
    deviation of the series' residuals (NULL below two months).
    """
    by = _key(by)
    w = Window.partitionBy(*by)
    t = with_trend(series, y, by=by).withColumn("_residual", F.col(y) - F.col("fitted"))
    t = t.select(
        "*",
        F.stddev_samp("_residual").over(w).alias("_s"),
        F.max("month_num").over(w).alias("_last_num"),
    )
    last = t.where(F.col("month_num") == F.col("_last_num"))
    steps = last.select(
        *by, "month_dt", "_last_num", "slope", "intercept", "_s",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    num = (F.col("_last_num") + F.col("step")).cast("int")
    raw = F.col("intercept") + F.col("slope") * num
    pred = F.when(raw.isNotNull(), F.greatest(raw, F.lit(0.0)))
    proj = steps.select(
        *by,
        "step",
        F.add_months("month_dt", F.col("step")).alias("month_dt"),
        num.alias("month_num"),
        pred.alias("predicted_hires"),
        "_s",
    )
    run = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return proj.select(
        *by,
        "step",
        "month_dt",
        "month_num",
        "predicted_hires",
        F.sum("predicted_hires").over(run).alias("cumulative_hires"),
        (F.col("predicted_hires") - F.col("_s")).alias("band_low"),
        (F.col("predicted_hires") + F.col("_s")).alias("band_high"),
    )


def target_shortfall(
    projection: DataFrame, target: float = TARGET, months: int = TARGET_MONTHS, by=()
) -> DataFrame:
    """Projected hires over the first ``months`` steps against ``target``."""
    by = _key(by)
    first = projection.where(F.col("step") <= months)
    agg = first.groupBy(*by).agg(
        F.sum("predicted_hires").alias("projected"),
        F.count("predicted_hires").alias("_known"),
    )
    projected = F.when(F.col("_known") > 0, F.col("projected"))
    shortfall = F.lit(float(target)) - projected
    return agg.select(
        *by,
        F.lit(float(target)).alias("target"),
        projected.alias("projected"),
        shortfall.alias("shortfall"),
        (shortfall <= 0).alias("on_track"),
        F.lit(float(target) / months).alias("required_pace"),
    )


def forecast_band(projection: DataFrame, by=()) -> DataFrame:
    """Projection with a band of one residual sample standard deviation each side."""
    by = _key(by)
    return projection.select(
        *by, "month_dt", "month_num", "predicted_hires", "band_low", "band_high"
    )


def application_trend(series: DataFrame, by=()) -> DataFrame:
    """Fit of applications on month number, with the fitted value of every past month."""
    by = _key(by)
    t = with_trend(series, "applications", by=by)
    return t.select(
        *by,
        "month_dt",
        "month_num",
        "applications",
        F.col("fitted").alias("fitted_applications"),
        "slope",
        "intercept",
        "r2",
    )


def forecast_backtest(
    series: DataFrame, horizon: int = HORIZON, min_months: int = 3, alpha: float = 0.5
) -> DataFrame:
    """What the trend line and simple smoothing would have forecast from every past month.

    One row per origin month and later month up to ``horizon`` months ahead; a forecast
    knows only the months up to its origin, of which there are at least ``min_months``.
    """
    known = Window.orderBy("month_num").rowsBetween(Window.unboundedPreceding, 0)
    hires, month = F.col("hires").cast("double"), F.col("month_num").cast("double")
    seen = F.collect_list(hires).over(known)
    level = F.reduce(
        F.slice("seen", F.lit(2), F.size("seen")),
        F.element_at("seen", 1),
        lambda last, now: alpha * now + (1 - alpha) * last,
    )
    origins = (
        series.select(
            F.col("month_dt").alias("origin_month"),
            F.col("month_num").alias("origin_num"),
            seen.alias("seen"),
            F.regr_slope(hires, month).over(known).alias("slope"),
            F.regr_intercept(hires, month).over(known).alias("intercept"),
        )
        .where(F.size("seen") >= min_months)
        .withColumn("smooth_forecast", level)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month_num", F.col("origin_num") + F.col("step"))
    )
    later = series.select("month_num", "month_dt", F.col("hires").alias("actual_hires"))
    line = F.col("intercept") + F.col("slope") * F.col("month_num")
    return origins.join(later, "month_num").select(
        "origin_month",
        "step",
        "month_dt",
        "actual_hires",
        F.when(line.isNotNull(), F.greatest(line, F.lit(0.0))).alias("line_forecast"),
        "smooth_forecast",
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Per step ahead, the number of forecasts and each method's mean absolute error."""
    return backtest.groupBy("step").agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("line_forecast") - F.col("actual_hires"))).alias("line_error"),
        F.avg(F.abs(F.col("smooth_forecast") - F.col("actual_hires"))).alias("smooth_error"),
    )


class HireForecast:
    """Series, fit, residuals, projection, band and target of one forecast run."""

    def __init__(
        self,
        candidates: DataFrame,
        offers: DataFrame,
        by=(),
        horizon: int = HORIZON,
        target: float = TARGET,
        months: int = TARGET_MONTHS,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ):
        """keep stores the monthly series, so that all results start from its few rows."""
        self.by = _key(by)
        if self.by:
            labels = candidates.select("candidate_id", *self.by)
            hired = offers.join(labels, "candidate_id")
        else:
            hired = offers
        apps = monthly_applications(candidates, self.by)
        hires = monthly_hires(hired, self.by)
        series = monthly_hiring_series(apps, hires, self.by)
        self.series = keep(series) if keep else series
        self.fit = linear_trend(self.series, "hires", by=self.by)
        self.residuals = trend_residuals(self.series, by=self.by)
        self.projection = project_hires(self.series, horizon=horizon, by=self.by)
        self.band = forecast_band(self.projection, self.by)
        self.target = target_shortfall(self.projection, target, months, self.by)


# Reference SQL (DuckDB) over the raw tables.

MONTHLY_APPLICATIONS_SQL = f"""{CLEAN_LAYER_CTE}
SELECT date_trunc('month', application_date)::DATE AS month, count(*)::BIGINT AS applications
FROM clean_candidates WHERE application_date IS NOT NULL GROUP BY 1
"""

MONTHLY_HIRES_SQL = """
SELECT date_trunc('month', offer_date)::DATE AS month, count(*)::BIGINT AS hires
FROM offers WHERE accepted GROUP BY 1
"""

MONTHLY_HIRING_SERIES_SQL = f"""
WITH a AS ({MONTHLY_APPLICATIONS_SQL}), h AS ({MONTHLY_HIRES_SQL}),
s AS (SELECT a.month AS month_dt, a.applications, coalesce(h.hires, 0)::BIGINT AS hires
      FROM a LEFT JOIN h ON a.month = h.month)
SELECT month_dt, (row_number() OVER (ORDER BY month_dt) - 1)::INTEGER AS month_num,
       applications, hires, avg(hires) OVER () AS mean_hires
FROM s
"""

_FIT_SQL = """
SELECT count(*)::BIGINT AS n_months,
       CASE WHEN count(*) >= 2 THEN regr_slope({y}, month_num) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept({y}, month_num) END AS intercept,
       CASE WHEN count(*) >= 2 THEN
         CASE WHEN var_pop({y}) = 0 THEN 1.0
              ELSE covar_pop(month_num, {y}) * covar_pop(month_num, {y}) / (var_pop(month_num) * var_pop({y})) END
       END AS r2
FROM series
"""

HIRE_TREND_FIT_SQL = f"""
WITH series AS ({MONTHLY_HIRING_SERIES_SQL})
{_FIT_SQL.format(y="hires")}
"""

HIRE_TREND_RESIDUALS_SQL = f"""
WITH series AS ({MONTHLY_HIRING_SERIES_SQL}), fit AS ({_FIT_SQL.format(y="hires")})
SELECT month_dt, month_num, hires, intercept + slope * month_num AS fitted,
       hires - (intercept + slope * month_num) AS residual
FROM series, fit
"""

HIRE_PROJECTION_SQL = f"""
WITH series AS ({MONTHLY_HIRING_SERIES_SQL}), fit AS ({_FIT_SQL.format(y="hires")}),
last AS (SELECT max(month_dt) AS m, max(month_num) AS k FROM series),
steps AS (
  SELECT i, (last.m + to_months(i::INTEGER))::DATE AS month_dt, (last.k + i)::INTEGER AS month_num,
         CASE WHEN fit.slope IS NOT NULL THEN greatest(fit.intercept + fit.slope * (last.k + i), 0.0) END AS predicted_hires
  FROM last, fit, range(1, 7) t(i))
SELECT month_dt, month_num, predicted_hires,
       sum(predicted_hires) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hires
FROM steps
"""

TARGET_SHORTFALL_SQL = f"""
WITH p AS ({HIRE_PROJECTION_SQL}),
s AS (SELECT sum(predicted_hires) AS projected FROM (SELECT * FROM p ORDER BY month_num LIMIT 3))
SELECT 18.0::DOUBLE AS target, projected, 18.0 - projected AS shortfall,
       (18.0 - projected) <= 0 AS on_track, 6.0::DOUBLE AS required_pace
FROM s
"""

FORECAST_BAND_SQL = f"""
WITH p AS ({HIRE_PROJECTION_SQL}), r AS ({HIRE_TREND_RESIDUALS_SQL}),
s AS (SELECT stddev_samp(residual) AS s FROM r)
SELECT month_dt, month_num, predicted_hires, predicted_hires - s AS band_low, predicted_hires + s AS band_high
FROM p, s
"""

APPLICATION_TREND_SQL = f"""
WITH series AS ({MONTHLY_HIRING_SERIES_SQL}), fit AS ({_FIT_SQL.format(y="applications")})
SELECT month_dt, month_num, applications, intercept + slope * month_num AS fitted_applications,
       slope, intercept, r2
FROM series, fit
"""

HIRE_FORECAST_JOB_SQL = f"""
WITH p AS ({HIRE_PROJECTION_SQL}), b AS ({FORECAST_BAND_SQL})
SELECT p.month_dt, p.month_num, p.predicted_hires, p.cumulative_hires, b.band_low, b.band_high
FROM p JOIN b ON p.month_num = b.month_num
"""

HIRE_FORECAST_BY_DEPARTMENT_SQL = f"""{CLEAN_LAYER_CTE},
a AS (SELECT department, date_trunc('month', application_date)::DATE AS month, count(*) AS applications
      FROM clean_candidates WHERE application_date IS NOT NULL GROUP BY 1, 2),
h AS (SELECT c.department, date_trunc('month', o.offer_date)::DATE AS month, count(*) AS hires
      FROM offers o JOIN clean_candidates c ON o.candidate_id = c.candidate_id
      WHERE o.accepted GROUP BY 1, 2),
series AS (
  SELECT a.department, a.month AS month_dt,
         row_number() OVER (PARTITION BY a.department ORDER BY a.month) - 1 AS month_num,
         coalesce(h.hires, 0) AS hires
  FROM a LEFT JOIN h ON a.department IS NOT DISTINCT FROM h.department AND a.month = h.month),
fit AS (
  SELECT department, count(*) AS n, regr_slope(hires, month_num) AS slope,
         regr_intercept(hires, month_num) AS intercept, max(month_dt) AS m, max(month_num) AS k
  FROM series GROUP BY department),
steps AS (
  SELECT department, i, (m + to_months(i::INTEGER))::DATE AS month_dt, (k + i)::INTEGER AS month_num,
         CASE WHEN n >= 2 THEN greatest(intercept + slope * (k + i), 0.0) END AS predicted_hires
  FROM fit, range(1, 7) t(i))
SELECT department, month_dt, month_num, predicted_hires,
       sum(predicted_hires) OVER (PARTITION BY department ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hires
FROM steps
"""

FORECAST_BACKTEST_SQL = f"""
WITH series AS ({MONTHLY_HIRING_SERIES_SQL}),
o AS (SELECT o.month_dt AS origin_month, o.month_num AS origin_num, regr_slope(k.hires, k.month_num) AS slope,
             regr_intercept(k.hires, k.month_num) AS intercept,
             sum(k.hires * power(0.5, o.month_num - k.month_num + (k.month_num > 0)::INTEGER)) AS smooth_forecast
      FROM series o JOIN series k ON k.month_num <= o.month_num GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT origin_month, (s.month_num - origin_num)::INTEGER AS step, s.month_dt, s.hires AS actual_hires,
       greatest(0.0, intercept + slope * s.month_num) AS line_forecast, smooth_forecast
FROM o JOIN series s ON s.month_num BETWEEN origin_num + 1 AND origin_num + 6
"""
