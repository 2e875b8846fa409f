"""Headcount targets: which roles are filled, and will the open ones be in time?

Offers are tied to roles by a separate sheet of links. Hires are counted per role
and day before anything is ordered, so a role's history is as long as its calendar,
however many offers it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.expressions import days_between, month_start, null_safe_join, strip_white
from hirelens.functions.sql_text import plain_sql
from hirelens.operators.cleaning import CLEAN_CANDIDATES_SQL
from hirelens.operators.forecast import linear_trend, monthly_applications, project_hires

PLAN_MONTHS = 3


def _role_days(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers and hires per role and offer day; repeated links count once."""
    known = links.where("role_id is not null").select("offer_id", "role_id").distinct()
    return (
        offers.join(known, "offer_id")
        .groupBy("role_id", "offer_date")
        .agg(F.count("*").alias("offers"), F.count_if("accepted").alias("hires"))
    )


def role_fill_status(roles: DataFrame, links: DataFrame, offers: DataFrame) -> DataFrame:
    """Every role with its offers, hires, openings left and the day its target was met.

    A missing target is one person. A target below one is never met by a hire.
    """
    so_far = F.sum("hires").over(Window.partitionBy("role_id").orderBy(F.asc_nulls_last("offer_date")))
    hired = F.struct(so_far.alias("so_far"), F.col("offer_date").alias("day"))
    per_role = (
        _role_days(links, offers)
        .select("role_id", "offers", "hires", F.when(F.col("hires") > 0, hired).alias("hired"))
        .groupBy("role_id")
        .agg(
            F.sum("offers").alias("offers_made"),
            F.sum("hires").alias("hires"),
            F.array_sort(F.collect_list("hired")).alias("history"),
        )
    )
    target = F.coalesce("headcount_target", F.lit(1))
    met = F.filter("history", lambda x: x["so_far"] >= F.col("headcount_target"))
    filled = F.when(F.col("headcount_target") >= 1, F.get(met, F.lit(0))["day"])
    joined = roles.withColumn("headcount_target", target).join(per_role, "role_id", "left")
    counted = joined.withColumn("hires", F.coalesce("hires", F.lit(0)))
    return counted.select(
        "role_id",
        "department",
        "headcount_target",
        F.coalesce("offers_made", F.lit(0)).alias("offers_made"),
        "hires",
        F.greatest(F.col("headcount_target") - F.col("hires"), F.lit(0)).cast("long").alias("openings_left"),
        filled.alias("filled_date"),
        days_between(filled, "open_date").alias("days_to_fill"),
    )


def headcount_plan(
    roles: DataFrame,
    links: DataFrame,
    offers: DataFrame,
    candidates: DataFrame,
    months: int = PLAN_MONTHS,
    keep: Callable[[DataFrame, str], DataFrame] = lambda frame, name: frame,
) -> DataFrame:
    """Per department: openings left in open roles against the hires projected from its trend.

    Takes clean candidates, whose application months are the calendar of every
    department's series. ``keep`` receives the role status and the fitted trends
    with a name each, to store them, and returns the frame to go on with.
    """
    team = F.lower(strip_white("department")).alias("department")
    status = keep(role_fill_status(roles, links, offers), "role_fill_status")
    still_open = roles.where("closed_date is null").select("role_id").distinct().withColumn("is_open", F.lit(True))
    openings = (
        status.join(still_open, "role_id", "left")
        .groupBy(team)
        .agg(F.coalesce(F.sum(F.when(F.col("is_open"), F.col("openings_left"))), F.lit(0)).alias("open_headcount"))
    )
    calendar = monthly_applications(candidates).select(
        F.col("month").alias("month_dt"),
        (F.row_number().over(Window.orderBy("month")) - 1).cast("int").alias("month_num"),
    )
    # The few departments go to every month as one array.
    teams = openings.agg(F.collect_list(F.struct("department"))).scalar()
    grid = calendar.select("month_dt", "month_num", F.inline(teams))
    hires = (
        _role_days(links, offers)
        .join(roles.select("role_id", team), "role_id")
        .groupBy("department", month_start("offer_date").alias("month_dt"))
        .agg(F.sum("hires").alias("hires"))
    )
    series = null_safe_join(grid, hires, ["department", "month_dt"], "left").withColumn(
        "hires", F.coalesce("hires", F.lit(0))
    )
    keep(linear_trend(series, "hires", by=["department"]), "department_trend")
    projected = (
        project_hires(series, horizon=months, by=["department"])
        .groupBy("department")
        .agg(F.sum("predicted_hires").alias("projected_hires"))
    )
    shortfall = F.col("open_headcount") - F.col("projected_hires")
    return null_safe_join(openings, projected, ["department"], "left").select(
        "department",
        "open_headcount",
        "projected_hires",
        shortfall.alias("shortfall"),
        (shortfall <= 0).alias("on_track"),
        (F.col("open_headcount") / F.lit(float(months))).alias("required_pace"),
    )


# Reference SQL (DuckDB) over the raw tables.

ROLE_FILL_STATUS_SQL = """
WITH o AS (SELECT DISTINCT l.role_id, o.* FROM offers o JOIN offer_roles l USING (offer_id)),
h AS (SELECT role_id, offer_date, row_number() OVER (PARTITION BY role_id ORDER BY offer_date) AS n
      FROM o WHERE accepted),
c AS (SELECT role_id, count(*) AS offers_made, count(*) FILTER (WHERE accepted) AS hires FROM o GROUP BY 1)
SELECT r.role_id, r.department, coalesce(headcount_target, 1)::INTEGER AS headcount_target,
       coalesce(offers_made, 0)::BIGINT AS offers_made, coalesce(hires, 0)::BIGINT AS hires,
       greatest(0, coalesce(headcount_target, 1) - coalesce(hires, 0))::BIGINT AS openings_left,
       h.offer_date AS filled_date, (h.offer_date - open_date)::INTEGER AS days_to_fill
FROM job_roles r LEFT JOIN c ON c.role_id = r.role_id
LEFT JOIN h ON h.role_id = r.role_id AND h.n = coalesce(headcount_target, 1)
"""

HEADCOUNT_PLAN_SQL = f"""
WITH s AS ({ROLE_FILL_STATUS_SQL}),
r AS (SELECT role_id, closed_date, {plain_sql('department')} AS team FROM job_roles),
t AS (SELECT team, coalesce(sum(openings_left) FILTER (WHERE closed_date IS NULL), 0)::BIGINT AS open_headcount
      FROM r JOIN s USING (role_id) GROUP BY 1),
m AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS x
      FROM (SELECT DISTINCT date_trunc('month', application_date) AS month FROM ({CLEAN_CANDIDATES_SQL})
            WHERE application_date IS NOT NULL)),
h AS (SELECT team, date_trunc('month', offer_date) AS month, count(*) AS hires
      FROM offers JOIN offer_roles USING (offer_id) JOIN r USING (role_id) WHERE accepted GROUP BY 1, 2),
f AS (SELECT t.team, count(*) AS n, max(x) AS last, regr_slope(coalesce(hires, 0), x) AS a,
             regr_intercept(coalesce(hires, 0), x) AS b
      FROM t CROSS JOIN m LEFT JOIN h ON h.team IS NOT DISTINCT FROM t.team AND h.month = m.month GROUP BY 1),
p AS (SELECT team, CASE WHEN n >= 2 THEN greatest(0, b + a * (last + 1)) + greatest(0, b + a * (last + 2))
             + greatest(0, b + a * (last + 3)) END AS projected_hires FROM f)
SELECT t.team AS department, open_headcount, projected_hires, open_headcount - projected_hires AS shortfall,
       open_headcount - projected_hires <= 0 AS on_track, open_headcount / 3.0::DOUBLE AS required_pace
FROM t LEFT JOIN p ON p.team IS NOT DISTINCT FROM t.team
"""
