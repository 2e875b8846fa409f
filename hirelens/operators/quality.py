"""Data-quality audits and constraint checks, reported as data.

The raw feeds break the declared keys, foreign keys, NOT NULL and length
rules; instead of failing a load, each check returns the breaking values or
counts so they can be tracked and quarantined. Every check is one aggregate
per table (count_if terms, unpivoted), or a group-by on the key column with a
partial aggregate before the shuffle, so a key repeated millions of times is
reduced map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.expressions import null_safe_join
from hirelens.operators import cleaning
from hirelens.operators.cleaning import (
    CLEAN_CANDIDATES_SQL,
    CLEAN_STAGE_EVENTS_SQL,
    DEDUP_CANDIDATES_SQL,
)
from hirelens.sources import schemas


def _metrics(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (metric, value) rows."""
    return row.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot(
        [], names, "metric", "value"
    )


def cleaning_audit(candidates: DataFrame, events: DataFrame, offers: DataFrame) -> DataFrame:
    """Effect of each cleaning rule as named counts, over the raw tables."""
    dedup = cleaning.dedup_candidates(candidates, rows_col="_rows")
    flagged = cleaning.flag_has_events(
        dedup.withColumn("_std", cleaning.standard_channel("source_channel")), events
    )
    # One row per (raw channel, standard channel): a few dozen rows.
    per_channel = flagged.groupBy("source_channel", "_std").agg(
        F.sum("_rows").alias("_raw_rows"),
        F.count("candidate_id").alias("_ids"),
        F.count_if(~F.col("has_events")).alias("_orphans"),
    )
    cand = per_channel.agg(
        (F.sum("_raw_rows") - F.sum("_ids")).alias("duplicates_removed"),
        F.sum("_ids").alias("candidates_remaining"),
        F.count_distinct("source_channel").alias("channels_before"),
    )
    after = per_channel.groupBy("_std").agg(
        F.sum("_ids").alias("_n"), F.sum("_orphans").alias("_o")
    ).agg(
        F.count("*").alias("channels_after"),
        F.sum(F.when(F.col("_std") == cleaning.LINKEDIN, F.col("_n")).otherwise(0)).alias(
            "linkedin_rows"
        ),
        F.sum("_o").alias("orphans"),
    )
    labelled = events.select("event_id", "reject_reason").distinct().agg(
        F.count_if(F.col("reject_reason").isNull()).alias("reasons_labelled")
    )
    inverted = cleaning.flag_offer_date_inversions(offers).agg(
        F.count_if(F.col("date_inversion_flag")).alias("date_inversions")
    )
    parts = [
        _metrics(cand, ["duplicates_removed", "candidates_remaining", "channels_before"]),
        _metrics(after, ["channels_after", "linkedin_rows", "orphans"]),
        _metrics(labelled, ["reasons_labelled"]),
        _metrics(inverted, ["date_inversions"]),
    ]
    return reduce(DataFrame.unionByName, parts).na.fill(0, ["value"])


def validation_summary(candidates: DataFrame, events: DataFrame, offers: DataFrame) -> DataFrame:
    """Row counts and key defects of the clean tables (clean inputs)."""
    per_channel = candidates.groupBy("source_channel").agg(
        F.count("*").alias("_n"), F.count_if(~F.col("has_events")).alias("_o")
    )
    cand = per_channel.agg(
        F.sum("_n").alias("candidates"),
        F.sum("_o").alias("orphaned_candidates"),
        F.count("source_channel").alias("distinct_channels"),
    )
    ev = events.agg(F.count("*").alias("pipeline_events"))
    off = offers.agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("date_inversion_flag")).alias("date_inversions"),
    )
    parts = [
        _metrics(cand, ["candidates"]),
        _metrics(ev, ["pipeline_events"]),
        _metrics(off, ["offers", "date_inversions"]),
        _metrics(cand, ["orphaned_candidates", "distinct_channels"]),
    ]
    return reduce(DataFrame.unionByName, parts).na.fill(0, ["value"])


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row.

    rows counts the rows carrying the value; distinct_rows the distinct whole
    rows among them (1 means exact copies). Repeated keys are found with a
    key-only count; only their rows go through the whole-row distinct, so the
    wide shuffle covers the offending rows, not the table.
    """
    counts = (
        df.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )
    repeated = df.join(counts.where(F.col(key).isNotNull()).select(key), key, "left_semi")
    offending = repeated.unionByName(df.where(F.col(key).isNull()))
    distinct = offending.distinct().groupBy(key).agg(F.count("*").alias("distinct_rows"))
    return null_safe_join(counts, distinct, [key]).select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("long").alias("key_value"),
        "rows",
        "distinct_rows",
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_primary_key`` over every table's declared key."""
    parts = [
        check_primary_key(tables[t], t, k) for t, k in schemas.PRIMARY_KEYS.items() if t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(
    child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str
) -> DataFrame:
    """Non-NULL child values with no parent row, with the child rows carrying each."""
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key_value"))
        .agg(F.count("*").alias("rows"))
    )
    keys = parent.select(F.col(parent_col).alias("key_value")).where(
        F.col("key_value").isNotNull()
    ).distinct()
    missing = counts.join(keys, "key_value", "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.col("key_value").cast("long").alias("key_value"),
        "rows",
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_foreign_key`` over every declared reference."""
    parts = [
        check_foreign_key(tables[c], c, cc, tables[p], pc)
        for c, cc, p, pc in schemas.FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def column_rules() -> list[tuple[str, str, str, int | None]]:
    """Every declared rule: (table, column, 'not_null' or 'max_length', limit)."""
    rules = []
    for table in schemas.TABLES:
        for c in schemas.NOT_NULL.get(table, []):
            rules.append((table, c, "not_null", None))
        for c, n in schemas.MAX_LENGTH.get(table, {}).items():
            rules.append((table, c, "max_length", n))
    return rules


def _breaks(rule: str, column: str, limit: int | None) -> Column:
    if rule == "not_null":
        return F.col(column).isNull()
    return F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))


def check_column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every NOT NULL and length rule, one row per rule (0 when none)."""
    parts = []
    for table in schemas.TABLES:
        rules = [r for r in column_rules() if r[0] == table]
        names = [f"_r{i}" for i in range(len(rules))]
        row = tables[table].agg(
            *[F.count_if(_breaks(r, c, n)).alias(nm) for (_, c, r, n), nm in zip(rules, names, strict=True)]
        )
        cells = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(r).alias("rule"),
                    F.lit(n).cast("int").alias("max_length"),
                    F.col(nm).cast("long").alias("violations"),
                )
                for (_, c, r, n), nm in zip(rules, names, strict=True)
            ]
        )
        parts.append(row.select(F.explode(cells).alias("_rule")).select("_rule.*"))
    return reduce(DataFrame.unionByName, parts)


def _with_known_flag(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: True when ``col`` matches a parent key, NULL otherwise.

    A row whose ``col`` is NULL never matches. It is joined on a hash of its
    values instead, so that such rows do not all meet in one partition.
    """
    key = F.coalesce(F.col(col), F.xxhash64(*df.columns))
    match = (key == F.col(keys.columns[0])) & F.col(col).isNotNull()
    return df.join(keys, match, "left").select(*df.columns, F.col(flag))


def rule_tags(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with ``rules``: its broken rule names, sorted, comma-joined ('' if none).

    Foreign keys are checked with left joins to the distinct parent keys; the
    referenced ids are reduced to distinct values before the join.
    """
    out = {}
    cand_ids = (
        tables["candidates"].select(F.col("candidate_id").alias("_cid"))
        .where(F.col("_cid").isNotNull())
        .distinct()
        .withColumn("_cand_known", F.lit(True))
    )
    rec_ids = (
        tables["recruiters"].select(F.col("recruiter_id").alias("_rid"))
        .where(F.col("_rid").isNotNull())
        .distinct()
        .withColumn("_rec_known", F.lit(True))
    )
    for table, df in tables.items():
        cols = df.columns
        tags = [
            F.when(_breaks(r, c, n), F.lit(f"{'not_null' if r == 'not_null' else 'length'}:{c}"))
            for t, c, r, n in column_rules()
            if t == table
        ]
        if table in ("pipeline_events", "offers"):
            df = _with_known_flag(df, "candidate_id", cand_ids, "_cand_known")
            tags.append(
                F.when(
                    F.col("candidate_id").isNotNull() & F.col("_cand_known").isNull(),
                    F.lit("fk:candidate_id"),
                )
            )
        if table == "pipeline_events":
            df = _with_known_flag(df, "recruiter_id", rec_ids, "_rec_known")
            tags.append(
                F.when(
                    F.col("recruiter_id").isNotNull() & F.col("_rec_known").isNull(),
                    F.lit("fk:recruiter_id"),
                )
            )
        names = F.array_sort(F.array_distinct(F.array_compact(F.array(*tags))))
        out[table] = df.select(*cols, F.array_join(names, ",").alias("rules"))
    return out


# Reference SQL (DuckDB) over the raw tables.

CLEANING_AUDIT_SQL = f"""
WITH clean_candidates AS ({CLEAN_CANDIDATES_SQL}),
dedup AS ({DEDUP_CANDIDATES_SQL})
SELECT * FROM (
  SELECT 'duplicates_removed' AS metric, ((SELECT count(*) FROM candidates) - (SELECT count(DISTINCT candidate_id) FROM candidates))::BIGINT AS value
  UNION ALL SELECT 'candidates_remaining', (SELECT count(DISTINCT candidate_id) FROM candidates)::BIGINT
  UNION ALL SELECT 'channels_before', (SELECT count(DISTINCT source_channel) FROM dedup)::BIGINT
  UNION ALL SELECT 'channels_after', (SELECT count(DISTINCT source_channel) FROM clean_candidates)::BIGINT
  UNION ALL SELECT 'linkedin_rows', (SELECT count(*) FROM clean_candidates WHERE source_channel = 'LinkedIn')::BIGINT
  UNION ALL SELECT 'orphans', (SELECT count(*) FROM clean_candidates WHERE NOT has_events)::BIGINT
  UNION ALL SELECT 'reasons_labelled', (SELECT count(*) FROM (SELECT DISTINCT * FROM pipeline_events) WHERE reject_reason IS NULL)::BIGINT
  UNION ALL SELECT 'date_inversions', (SELECT count(*) FROM offers WHERE join_date < offer_date)::BIGINT)
"""

VALIDATION_SUMMARY_SQL = f"""
WITH clean_candidates AS ({CLEAN_CANDIDATES_SQL}),
clean_events AS ({CLEAN_STAGE_EVENTS_SQL})
SELECT * FROM (
  SELECT 'candidates' AS metric, (SELECT count(*) FROM clean_candidates)::BIGINT AS value
  UNION ALL SELECT 'pipeline_events', (SELECT count(*) FROM clean_events)::BIGINT
  UNION ALL SELECT 'offers', (SELECT count(*) FROM offers)::BIGINT
  UNION ALL SELECT 'date_inversions', (SELECT count(*) FROM offers WHERE join_date < offer_date)::BIGINT
  UNION ALL SELECT 'orphaned_candidates', (SELECT count(*) FROM clean_candidates WHERE NOT has_events)::BIGINT
  UNION ALL SELECT 'distinct_channels', (SELECT count(DISTINCT source_channel) FROM clean_candidates)::BIGINT)
"""

_PK_SQL = """
SELECT '{t}' AS table_name, {k}::BIGINT AS key_value, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.{k} IS NOT DISTINCT FROM g.{k}))::BIGINT AS distinct_rows
FROM {t} g GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    _PK_SQL.format(t=t, k=k) for t, k in schemas.PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS child_table, '{cc}' AS child_column, {cc}::BIGINT AS key_value, count(*)::BIGINT AS rows
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY {cc}"""
    for c, cc, p, pc in schemas.FOREIGN_KEYS
)

CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, {"NULL" if n is None else n}::INTEGER AS max_length,
       count(*) FILTER (WHERE {f"{c} IS NULL" if r == "not_null" else f"length({c}) > {n}"})::BIGINT AS violations
FROM {t}"""
    for t, c, r, n in column_rules()
)
