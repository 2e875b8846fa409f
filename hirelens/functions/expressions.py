"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Ratios of counts are rounded with exact integer arithmetic:
rounding a floating or truncated-decimal quotient can land on the wrong side
of a half (201/20000 at two places is 1.01, not 1.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls tab to carriage return, next-line, and
# every space, line and paragraph separator (general category Z).
_WHITE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_WHITE = rf"^{_WHITE}+|{_WHITE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), _EDGE_WHITE, "")


def plain(c: Column | str) -> Column:
    """Text for comparison: without surrounding white space and in lower case."""
    return F.lower(strip_white(c))


def rounded_ratio(num: Column | str, den: Column | str, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` are integral. NULL when ``den`` is 0 or NULL. The
    quotient is taken with integral division on 38-digit decimals, so large
    counts neither overflow nor round twice.
    """
    scale = 10**places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    # Work on |num| * sign(den) / |den| so the half is always rounded upwards.
    sign = F.signum(n) * F.signum(d)
    n_abs = F.abs(n) * F.lit(2 * factor * scale)
    d_abs = F.abs(d)
    q = F.call_function("div", n_abs + d_abs, d_abs * F.lit(2))
    return F.when(d != 0, (sign * q).cast("double") / F.lit(float(scale)))


def pct(num: Column | str, den: Column | str, places: int) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return rounded_ratio(num, den, places, factor=100)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(_col(c), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter, as a DATE."""
    return F.trunc(_col(c), "quarter")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))


def exact_median(c: Column | str) -> Column:
    """Continuous median: linear interpolation between the two middle values."""
    return F.percentile(_col(c), F.lit(0.5))


def exact_quantile(c: Column | str, q: float) -> Column:
    """Continuous q-quantile, interpolating at position 1 + q(n-1)."""
    return F.percentile(_col(c), F.lit(q))


def null_safe_join(left, right, keys: list[str], how: str = "inner"):
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group).

    Columns of ``right`` named in ``keys`` are dropped from the result.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
