"""Declared schemas and column rules of the five hiring tables.

Every column is read as nullable: raw feeds break the declared NOT NULL and
length rules, and those breaks are reported as data by the quality checks
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECRUITERS = T.StructType(
    [
        T.StructField("recruiter_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)

JOB_ROLES = T.StructType(
    [
        T.StructField("role_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("headcount_target", T.IntegerType()),
        T.StructField("open_date", T.DateType()),
        T.StructField("closed_date", T.DateType()),
    ]
)

CANDIDATES = T.StructType(
    [
        T.StructField("candidate_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_channel", T.StringType()),
        T.StructField("application_date", T.DateType()),
        T.StructField("role_level", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

PIPELINE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("recruiter_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("offer_date", T.DateType()),
        T.StructField("offer_expiry", T.DateType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("salary_band", T.StringType()),
    ]
)

# A hand-kept sheet that says which role an offer was made for; not part of the warehouse load.
OFFER_ROLES = T.StructType(
    [T.StructField("offer_id", T.LongType()), T.StructField("role_id", T.LongType())]
)

# Raw tables in load order: parents before the tables that refer to them.
TABLES: dict[str, T.StructType] = {
    "recruiters": RECRUITERS,
    "job_roles": JOB_ROLES,
    "candidates": CANDIDATES,
    "pipeline_events": PIPELINE_EVENTS,
    "offers": OFFERS,
}

LOAD_ORDER = list(TABLES)

# Key column of each table.
PRIMARY_KEYS = {
    "recruiters": "recruiter_id",
    "job_roles": "role_id",
    "candidates": "candidate_id",
    "pipeline_events": "event_id",
    "offers": "offer_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("pipeline_events", "candidate_id", "candidates", "candidate_id"),
    ("offers", "candidate_id", "candidates", "candidate_id"),
    ("pipeline_events", "recruiter_id", "recruiters", "recruiter_id"),
]

# Declared NOT NULL columns beyond the keys, per table.
NOT_NULL = {
    "job_roles": ["title", "department", "level", "headcount_target", "open_date"],
    "recruiters": ["name", "join_date"],
    "candidates": ["name", "application_date"],
    "pipeline_events": ["stage_name", "event_date"],
    "offers": ["offer_date", "offer_expiry"],
}

# Declared VARCHAR limits in characters, per table and column.
MAX_LENGTH = {
    "job_roles": {"title": 100, "department": 50, "level": 20},
    "recruiters": {"name": 100, "team": 50, "region": 50},
    "candidates": {"name": 100, "source_channel": 50, "role_level": 20, "department": 50},
    "pipeline_events": {"stage_name": 50, "outcome": 20, "reject_reason": 100},
    "offers": {"salary_band": 20},
}

# Columns the clean layer adds.
CLEAN_CANDIDATES = T.StructType(CANDIDATES.fields + [T.StructField("has_events", T.BooleanType())])
CLEAN_OFFERS = T.StructType(OFFERS.fields + [T.StructField("date_inversion_flag", T.BooleanType())])

CLEAN_TABLES: dict[str, T.StructType] = {
    "recruiters": RECRUITERS,
    "job_roles": JOB_ROLES,
    "candidates": CLEAN_CANDIDATES,
    "pipeline_events": PIPELINE_EVENTS,
    "offers": CLEAN_OFFERS,
}

# The six funnel stages in order.
STAGES = [
    "Application Review",
    "Phone Screen",
    "Technical Assessment",
    "Hiring Manager Interview",
    "Final Round",
    "Offer Extended",
]
FINAL_STAGE = STAGES[-1]

# Label given to a missing rejection reason by the cleaning rules.
NOT_PROVIDED = "Not Provided"
