"""Cleaning rules that turn the raw hiring feeds into the clean layer.

* candidates: one row per candidate (earliest application wins), channel
  spellings standardised, and a ``has_events`` flag;
* pipeline_events: replayed copies collapsed, missing reasons labelled;
* offers: join dates before the offer date flagged, never corrected.

Deduplication is an aggregate, not a per-key window: a partial aggregate runs
before the shuffle, so a candidate id that carries a third of all rows is
reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import pct, strip_white
from hirelens.sources import schemas

# Tie-break order after application_date when a candidate has several rows.
DEDUP_TIE_BREAK = ["name", "source_channel", "role_level", "department"]

# Channel spellings, lower-cased and stripped, that mean LinkedIn besides any
# text containing "linkedin".
LINKEDIN_ALIASES = ["li", "linked in"]
LINKEDIN = "LinkedIn"
UNKNOWN_CHANNEL = "Unknown"


def _null_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]


def dedup_candidates(
    candidates: DataFrame,
    key: str = "candidate_id",
    order_by: str = "application_date",
    tie_break: list[str] | None = None,
    rows_col: str | None = None,
) -> DataFrame:
    """One whole row per ``key``: the earliest ``order_by`` (NULL loses).

    Ties go to the smallest ``tie_break`` values in order, strings by code
    point, NULL last. Implemented as ``min`` over a struct whose fields are
    (is-NULL, value) pairs, so NULL sorts last and no value is altered.
    ``rows_col``, if given, names an extra column with the input rows per key.
    """
    tie_break = DEDUP_TIE_BREAK if tie_break is None else tie_break
    order = [order_by, *tie_break]
    rest = [c for c in candidates.columns if c != key and c not in order]
    fields = [x for c in order for x in _null_last(c)] + [F.col(c) for c in rest]
    aggs = [F.min(F.struct(*fields)).alias("_best")]
    if rows_col:
        aggs.append(F.count("*").alias(rows_col))
    best = candidates.groupBy(key).agg(*aggs)
    extra = [rows_col] if rows_col else []
    return best.select(
        key, *[F.col(f"_best.{c}").alias(c) for c in candidates.columns if c != key], *extra
    )


def standard_channel(c: Column | str) -> Column:
    """Standard spelling of a hand-typed source channel.

    NULL becomes ``Unknown``. After stripping Unicode white space at both
    ends, text whose lower case contains ``linkedin`` or equals one of
    ``LINKEDIN_ALIASES`` becomes ``LinkedIn``; other text keeps its case.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_white(c)
    low = F.lower(s)
    return (
        F.when(c.isNull(), F.lit(UNKNOWN_CHANNEL))
        .when(low.contains("linkedin") | low.isin(*LINKEDIN_ALIASES), F.lit(LINKEDIN))
        .otherwise(s)
    )


def standardise_channels(candidates: DataFrame, col: str = "source_channel") -> DataFrame:
    """Replace ``col`` by its standard spelling; every row is kept."""
    return candidates.withColumn(col, standard_channel(col))


def event_candidate_ids(events: DataFrame) -> DataFrame:
    """Distinct non-NULL candidate ids that carry at least one stage event."""
    return events.select("candidate_id").where(F.col("candidate_id").isNotNull()).distinct()


def flag_has_events(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``has_events``: the candidate id appears in ``events``. Never NULL."""
    ids = event_candidate_ids(events).withColumn("_seen", F.lit(True))
    return candidates.join(ids, "candidate_id", "left").select(
        *candidates.columns, F.coalesce(F.col("_seen"), F.lit(False)).alias("has_events")
    )


def clean_candidates(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate, standardise the channel, then flag candidates with events."""
    return flag_has_events(standardise_channels(dedup_candidates(candidates)), events)


def orphan_candidates(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct candidate ids with no stage event at all."""
    ids = candidates.select("candidate_id").distinct()
    return ids.join(event_candidate_ids(events), "candidate_id", "left_anti")


def clean_stage_events(events: DataFrame, label: str = schemas.NOT_PROVIDED) -> DataFrame:
    """One row per event id; a NULL ``reject_reason`` becomes ``label`` on every row.

    Rows sharing an event id are replayed copies of one load, so a whole-row
    distinct collapses them. A whole-row distinct is a hash aggregate; filters
    on any column pass below it to the scan; and Catalyst removes it entirely
    under duplicate-insensitive reports (min/max spans, distinct candidate
    counts). Keying it on the id alone would narrow the shuffle for reports
    that count rows, but would block both of those.
    """
    return events.distinct().withColumn(
        "reject_reason", F.coalesce(F.col("reject_reason"), F.lit(label))
    )


def flag_offer_date_inversions(offers: DataFrame) -> DataFrame:
    """Add ``date_inversion_flag``: join date present and before the offer date."""
    return offers.withColumn(
        "date_inversion_flag",
        F.coalesce(F.col("join_date") < F.col("offer_date"), F.lit(False)),
    )


def missing_reason_rate(events: DataFrame) -> DataFrame:
    """How often failures lack a reason, over raw rows as stored.

    ``rate_as_written`` divides NULL reasons on all rows by failures (it can
    exceed 100); ``rate_documented`` divides NULL reasons on failures only.
    """
    failed = F.col("outcome") == "fail"
    no_reason = F.col("reject_reason").isNull()
    agg = events.agg(
        F.count_if(failed).alias("failures"),
        F.count_if(no_reason).alias("null_reasons_all"),
        F.count_if(failed & no_reason).alias("null_reasons_failed"),
    )
    return agg.select(
        "failures",
        "null_reasons_all",
        "null_reasons_failed",
        pct("null_reasons_all", "failures", 1).alias("rate_as_written"),
        pct("null_reasons_failed", "failures", 1).alias("rate_documented"),
    )


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean layer from the five raw tables; recruiters and roles pass through."""
    return {
        "recruiters": raw["recruiters"],
        "job_roles": raw["job_roles"],
        "candidates": clean_candidates(raw["candidates"], raw["pipeline_events"]),
        "pipeline_events": clean_stage_events(raw["pipeline_events"]),
        "offers": flag_offer_date_inversions(raw["offers"]),
    }


# Reference SQL (DuckDB) over the raw tables, used to test the plans above.

DEDUP_CANDIDATES_SQL = """
SELECT candidate_id, name, source_channel, application_date, role_level, department
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY candidate_id
    ORDER BY application_date NULLS LAST, name NULLS LAST, source_channel NULLS LAST,
             role_level NULLS LAST, department NULLS LAST) AS rn
  FROM candidates)
WHERE rn = 1
"""

# Channel standardisation as a DuckDB expression over a column named source_channel.
STANDARD_CHANNEL_SQL = r"""
CASE
  WHEN source_channel IS NULL THEN 'Unknown'
  WHEN contains(lower(regexp_replace(source_channel, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')), 'linkedin')
    OR lower(regexp_replace(source_channel, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) IN ('li', 'linked in')
    THEN 'LinkedIn'
  ELSE regexp_replace(source_channel, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')
END
"""

STANDARDISE_CHANNELS_SQL = f"""
SELECT candidate_id, name, {STANDARD_CHANNEL_SQL} AS source_channel, application_date, role_level, department
FROM candidates
"""

CLEAN_CANDIDATES_SQL = f"""
SELECT d.candidate_id, d.name, {STANDARD_CHANNEL_SQL.replace('source_channel', 'd.source_channel')} AS source_channel,
       d.application_date, d.role_level, d.department,
       d.candidate_id IN (SELECT candidate_id FROM pipeline_events WHERE candidate_id IS NOT NULL) AS has_events
FROM ({DEDUP_CANDIDATES_SQL}) d
"""

CLEAN_STAGE_EVENTS_SQL = """
SELECT DISTINCT event_id, candidate_id, stage_name, event_date, recruiter_id, outcome,
       coalesce(reject_reason, 'Not Provided') AS reject_reason, loaded_at
FROM pipeline_events
"""

FLAG_OFFER_DATE_INVERSIONS_SQL = """
SELECT *, coalesce(join_date < offer_date, false) AS date_inversion_flag FROM offers
"""

ORPHAN_CANDIDATES_SQL = """
SELECT DISTINCT candidate_id FROM candidates
WHERE candidate_id NOT IN (SELECT candidate_id FROM pipeline_events WHERE candidate_id IS NOT NULL)
"""

# pct(a, b, d) in DuckDB with exact integer arithmetic, for non-negative a and positive b.
MISSING_REASON_RATE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE outcome = 'fail') AS failures,
         count(*) FILTER (WHERE reject_reason IS NULL) AS null_reasons_all,
         count(*) FILTER (WHERE outcome = 'fail' AND reject_reason IS NULL) AS null_reasons_failed
  FROM pipeline_events)
SELECT failures::BIGINT AS failures, null_reasons_all::BIGINT AS null_reasons_all,
       null_reasons_failed::BIGINT AS null_reasons_failed,
       CASE WHEN failures > 0 THEN ((2000 * null_reasons_all::HUGEINT + failures) // (2 * failures))::DOUBLE / 10 END AS rate_as_written,
       CASE WHEN failures > 0 THEN ((2000 * null_reasons_failed::HUGEINT + failures) // (2 * failures))::DOUBLE / 10 END AS rate_documented
FROM c
"""
