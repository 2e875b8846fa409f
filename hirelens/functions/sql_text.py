"""SQL text for exact rounded ratios, used by the reference queries.

The reference queries run on DuckDB over the raw tables and state, in plain
SQL, what each Spark plan returns. Ratios there use the same integer
arithmetic as ``hirelens.functions.expressions`` so both sides round alike.
"""

from __future__ import annotations


def pct_sql(num: str, den: str, places: int) -> str:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return ratio_sql(num, den, places, 100)


def ratio_sql(num: str, den: str, places: int, factor: int = 1) -> str:
    """``factor * num / den`` rounded half away from zero to ``places``."""
    scale = 10**places
    n, d = f"({num})::HUGEINT", f"({den})::HUGEINT"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * factor * scale} + abs({d})) // (2 * abs({d})))::DOUBLE / {scale} END)"
    )


def plain_sql(column: str) -> str:
    """Text without surrounding Unicode white space, in lower case."""
    white = r"[\t\n\x0B\f\r\x{85}\pZ]+"
    return f"lower(regexp_replace({column}, '^{white}|{white}$', '', 'g'))"
