"""Hiring-funnel analytics on Spark.

Load, clean and audit recruiting tables (candidates, stage events, offers,
recruiters, roles), report funnel conversion, time in stage, time to hire,
channel quality, offer acceptance and recruiter performance, run hypothesis
tests and forecast hires -- all as Spark DataFrame plans.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
