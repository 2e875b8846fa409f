"""The command line lists reports and runs one."""

from __future__ import annotations

import contextlib
import io

from hirelens.__main__ import main


def test_list_and_report(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    names = out.getvalue().split()
    assert "recruiter_performance" in names and "hiring_report_batch" in names
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["report", "monthly_acceptance", sf0001])
    assert "acceptance_rate_pct" in out.getvalue()
