"""Tail probabilities of Student's t and chi-square distributions.

Spark SQL has no log-gamma or incomplete beta/gamma, so they are built here
from built-in expressions: a Lanczos log-gamma, and the continued fractions
and series as ``aggregate`` folds over an index sequence. They run in the JVM
on aggregated rows (one row per test or per group), so no Python worker is
needed on the executors.

The incomplete beta uses its continued fraction (modified Lentz), and the
incomplete gamma its power series below ``a + 1`` and continued fraction above
(DLMF 8.7, 8.9, 8.17). The plain-Python functions compute the same values on
the driver or in tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 100_000


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def upper_gamma(a: float, x: float) -> float:
    """Q(a, x), the regularised upper incomplete gamma function."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def t_two_sided(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def chi2_upper(x: float | None, dof: float | None) -> float | None:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return None
    return upper_gamma(dof / 2.0, x / 2.0)


# The same tail probabilities as Spark expressions, evaluated in the JVM.
#
# log-gamma uses the Lanczos approximation with g = 7 and these nine published
# coefficients (relative error about 1e-15 for arguments of at least 0.5):
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]
# Iteration bound of the continued fractions and series: enough for shape
# parameters up to about 1e9; converged steps pass their state through.
JVM_MAX_ITER = 100_000
MAX_SHAPE = 1e9


def log_gamma(z: Column) -> Column:
    """log(Gamma(z)) for z >= 0.5, as a Spark expression."""
    zm = z - F.lit(1.0)
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, coef in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(coef) / (zm + F.lit(float(i)))
    t = zm + F.lit(LANCZOS_G + 0.5)
    return (
        F.lit(0.5 * math.log(2.0 * math.pi))
        + (zm + F.lit(0.5)) * F.log(t)
        - t
        + F.log(series)
    )


# Above this shape parameter, log Gamma(a + b) - log Gamma(a) is computed
# directly from Stirling's series instead of as a difference of two large values.
_STIRLING_FROM = 1.0e4


def _stirling_tail(z: Column) -> Column:
    """Stirling correction of log Gamma(z): 1/(12z) - 1/(360z^3) + 1/(1260z^5)."""
    return F.lit(1.0) / (z * 12.0) - F.lit(1.0) / (F.pow(z, 3) * 360.0) + F.lit(1.0) / (F.pow(z, 5) * 1260.0)


def log_gamma_ratio(a: Column, b: Column) -> Column:
    """log Gamma(a + b) - log Gamma(a), accurate when ``a`` is large."""
    direct = log_gamma(a + b) - log_gamma(a)
    stirling = (
        b * F.log(a)
        + (a + b - F.lit(0.5)) * F.log1p(b / a)
        - b
        + _stirling_tail(a + b)
        - _stirling_tail(a)
    )
    return F.when(a >= F.lit(_STIRLING_FROM), stirling).otherwise(direct)


def _steps(*sizes: Column) -> Column:
    """Index sequence for a fold: the continued fractions and series converge in
    O(sqrt(shape)) steps, so 20 * sqrt + 200 steps, capped by JVM_MAX_ITER. Beyond
    MAX_SHAPE that many steps do not converge: no steps, and so NULL as the result."""
    bound = F.ceil(F.sqrt(F.greatest(*sizes, F.lit(1.0))) * 20.0).cast("int") + F.lit(200)
    steps = F.sequence(F.lit(1), F.least(bound, F.lit(JVM_MAX_ITER)))
    return F.when(F.greatest(*sizes, F.lit(1.0)) <= F.lit(MAX_SHAPE), steps)


def _guard(v: Column) -> Column:
    return F.when(F.abs(v) < F.lit(_TINY), F.lit(_TINY)).otherwise(v)


def _beta_cf_expr(a: Column, b: Column, x: Column) -> Column:
    """Continued fraction of the incomplete beta (modified Lentz), as a fold.

    Each fold element is one half-step (the even then the odd coefficient of
    iteration m), which keeps the per-element expression small.
    """
    qab, qap, qam = a + b, a + F.lit(1.0), a - F.lit(1.0)
    d0 = F.lit(1.0) / _guard(F.lit(1.0) - qab * x / qap)
    start = F.struct(F.lit(1.0).alias("c"), d0.alias("d"), d0.alias("h"), F.lit(False).alias("done"))

    def step(acc, k):
        first_half = (k % 2) == 1
        m = F.ceil(k / 2.0).cast("double")
        m2 = m * 2.0
        even = m * (b - m) * x / ((qam + m2) * (a + m2))
        odd = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        aa = F.when(first_half, even).otherwise(odd)
        d = F.lit(1.0) / _guard(F.lit(1.0) + aa * acc["d"])
        c = _guard(F.lit(1.0) + aa / acc["c"])
        nxt = F.struct(
            c.alias("c"),
            d.alias("d"),
            (acc["h"] * d * c).alias("h"),
            ((~first_half) & (F.abs(d * c - F.lit(1.0)) < F.lit(_EPS))).alias("done"),
        )
        return F.when(acc["done"], acc).otherwise(nxt)

    steps = _steps(a, b)
    folded = F.aggregate(F.sequence(F.lit(1), F.size(steps) * 2), start, step)
    return folded["h"]


def with_regularized_beta(
    df: DataFrame, a: Column, b: Column, x: Column, one_minus_x: Column, log_x: Column, out: str
) -> DataFrame:
    """Add column ``out`` = I_x(a, b).

    The shape parameters and x are materialised as columns before the fold, so
    the fold's body refers to plain columns instead of repeating their trees.
    """
    tmp = ["_ba", "_bb", "_bx", "_bomx", "_blx", "_bdirect", "_bsa", "_bsb", "_bsx", "_bcf"]
    d = df.select(
        "*",
        a.cast("double").alias("_ba"),
        b.cast("double").alias("_bb"),
        x.cast("double").alias("_bx"),
        one_minus_x.cast("double").alias("_bomx"),
        log_x.cast("double").alias("_blx"),
    )
    ca, cb, cx = F.col("_ba"), F.col("_bb"), F.col("_bx")
    d = d.withColumn("_bdirect", cx < (ca + F.lit(1.0)) / (ca + cb + F.lit(2.0)))
    direct = F.col("_bdirect")
    d = d.select(
        "*",
        F.when(direct, ca).otherwise(cb).alias("_bsa"),
        F.when(direct, cb).otherwise(ca).alias("_bsb"),
        F.when(direct, cx).otherwise(F.col("_bomx")).alias("_bsx"),
    )
    d = d.withColumn("_bcf", _beta_cf_expr(F.col("_bsa"), F.col("_bsb"), F.col("_bsx")))
    big, small = F.greatest(ca, cb), F.least(ca, cb)
    front = F.exp(
        log_gamma_ratio(big, small) - log_gamma(small) + ca * F.col("_blx") + cb * F.log(F.col("_bomx"))
    )
    cf = F.col("_bcf")
    value = F.when(direct, front * cf / ca).otherwise(F.lit(1.0) - front * cf / cb)
    value = F.when(cx <= 0, F.lit(0.0)).when(F.col("_bomx") <= 0, F.lit(1.0)).otherwise(value)
    return d.withColumn(out, value).drop(*tmp)


def with_upper_gamma(df: DataFrame, a: Column, x: Column, out: str) -> DataFrame:
    """Add column ``out`` = Q(a, x): series below a + 1, continued fraction above."""
    tmp = ["_ga", "_gx", "_gseries", "_gcf"]
    d = df.select("*", a.cast("double").alias("_ga"), x.cast("double").alias("_gx"))
    ca, cx = F.col("_ga"), F.col("_gx")
    seq = _steps(ca, cx)

    s0 = F.struct((F.lit(1.0) / ca).alias("term"), (F.lit(1.0) / ca).alias("total"), F.lit(False).alias("done"))

    def s_step(acc, n):
        term = acc["term"] * cx / (ca + n.cast("double"))
        total = acc["total"] + term
        nxt = F.struct(term.alias("term"), total.alias("total"),
                       (F.abs(term) < F.abs(total) * F.lit(_EPS)).alias("done"))
        return F.when(acc["done"], acc).otherwise(nxt)

    b0 = cx + F.lit(1.0) - ca
    c0 = F.struct(
        b0.alias("b"), F.lit(1.0 / _TINY).alias("c"), (F.lit(1.0) / b0).alias("d"),
        (F.lit(1.0) / b0).alias("h"), F.lit(False).alias("done"),
    )

    def c_step(acc, i):
        i = i.cast("double")
        an = -i * (i - ca)
        bb = acc["b"] + F.lit(2.0)
        dd = F.lit(1.0) / _guard(an * acc["d"] + bb)
        cc = _guard(bb + an / acc["c"])
        nxt = F.struct(bb.alias("b"), cc.alias("c"), dd.alias("d"), (acc["h"] * dd * cc).alias("h"),
                       (F.abs(dd * cc - F.lit(1.0)) < F.lit(_EPS)).alias("done"))
        return F.when(acc["done"], acc).otherwise(nxt)

    use_series = cx < ca + F.lit(1.0)
    d = d.withColumn("_gseries", F.when(use_series, F.aggregate(seq, s0, s_step)["total"]))
    d = d.withColumn("_gcf", F.when(~use_series, F.aggregate(seq, c0, c_step)["h"]))
    log_front = -cx + ca * F.log(cx) - log_gamma(ca)
    lower = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_gseries") * F.exp(log_front))
    upper = F.exp(log_front) * F.col("_gcf")
    value = F.when(cx <= 0, F.lit(1.0)).when(use_series, lower).otherwise(upper)
    return d.withColumn(out, value).drop(*tmp)


def with_t_two_sided(df: DataFrame, t: str, dof: str, out: str) -> DataFrame:
    """Add column ``out``: two-sided Student's t p-value; NULL when undefined."""
    tt = F.col(t).cast("double")
    nu = F.when(F.col(dof) > 0, F.col(dof).cast("double"))
    t2 = tt * tt
    d = with_regularized_beta(
        df, nu / 2.0, F.lit(0.5), nu / (nu + t2), t2 / (nu + t2), -F.log1p(t2 / nu), "_tp"
    )
    undefined = tt.isNull() | nu.isNull() | F.isnan(tt)
    return d.withColumn(out, F.when(~undefined, F.col("_tp"))).drop("_tp")


def with_chi2_upper(df: DataFrame, x: str, dof: str, out: str) -> DataFrame:
    """Add column ``out``: chi-square upper-tail p-value; NULL when undefined."""
    cx = F.col(x).cast("double")
    nu = F.when(F.col(dof) > 0, F.col(dof).cast("double"))
    d = with_upper_gamma(df, nu / 2.0, cx / 2.0, "_cp")
    undefined = cx.isNull() | nu.isNull() | F.isnan(cx)
    return d.withColumn(out, F.when(~undefined, F.col("_cp"))).drop("_cp")
