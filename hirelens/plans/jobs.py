"""End-to-end jobs: raw feeds to raw layer, clean layer, warehouse, reports.

Each job reads folders and writes folders it is given; nothing is removed.
Layers are written as ``<dir>/<table>.parquet`` so any layer can be read back
as input to the next job (or to the same job: cleaning its own output gives
the same tables). Reading a written layer back also cuts the lineage, so a
lost executor recomputes from the last written layer, not from the raw feeds.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.expressions import days_between
from hirelens.operators import cleaning, forecast, funnel, headcount, quality, stats
from hirelens.operators.cleaning import CLEAN_CANDIDATES_SQL, CLEAN_STAGE_EVENTS_SQL
from hirelens.operators.sequences import distinct_by, with_neighbours
from hirelens.sources import schemas
from hirelens.sources.batched_table import IDS_PER_BUCKET, BatchedTable
from hirelens.sources.readers import (
    conform_schema,
    read_csv_text,
    read_parquet_table,
    table_path,
    with_cast_failures,
)
from hirelens.sources.sinks import (
    CatalogTarget,
    JdbcTarget,
    csv_sink,
    read_csv_typed,
    replace_tables,
    write_parquet,
)

REPORTS = [
    "stage_conversion",
    "time_in_stage",
    "source_channel_roi",
    "monthly_acceptance",
    "time_to_hire_by_department",
    "recruiter_performance",
    "acceptance_by_level_quarter",
    "rejection_reasons",
]


def layer_path(layer_dir: str, table: str) -> str:
    return table_path(layer_dir, table, "parquet")


def ingest_raw_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    fmt: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Read the five feeds under their declared schemas and write them unchanged.

    Rows and cast failures are observed during the write itself, so each feed
    is scanned once. CSV feeds known to hold no quoted line breaks can be read
    with ``multi_line`` off, which lets Spark split large files.
    Returns table_name, rows_read, rows_written, cast_failures.
    """
    out = []
    for table in schemas.TABLES:
        src = table_path(source_dir, table, fmt)
        obs = Observation(f"ingest_{table}")
        feed = read_csv_text(spark, src, multi_line) if fmt == "csv" else spark.read.parquet(src)
        observed = with_cast_failures(feed, table).observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("_cast_failures"), F.lit(0)).alias("failures"),
        ).drop("_cast_failures")
        dest = layer_path(target_dir, table)
        write_parquet(observed, dest)
        metrics = obs.get
        written = spark.read.parquet(dest).count()
        out.append((table, int(metrics["rows"]), int(written), int(metrics["failures"])))
    return spark.createDataFrame(
        out, "table_name string, rows_read bigint, rows_written bigint, cast_failures bigint"
    )


def read_layer(spark: SparkSession, layer_dir: str, clean: bool = False) -> dict[str, DataFrame]:
    """The five tables of a written layer under their declared (raw or clean) schemas."""
    out = {}
    for table in schemas.TABLES:
        df = spark.read.parquet(layer_path(layer_dir, table))
        if clean:
            schema = schemas.CLEAN_TABLES[table]
            out[table] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        else:
            out[table] = conform_schema(df, table)
    return out


def clean_hiring_tables(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Write the clean layer from a raw layer and return its validation summary.

    Extra columns of the input (such as a previous run's flags) are ignored,
    so running the job on its own output writes the same tables.
    """
    raw = read_layer(spark, raw_dir)
    for table, df in cleaning.clean_tables(raw).items():
        write_parquet(df, layer_path(clean_dir, table))
    clean = read_layer(spark, clean_dir, clean=True)
    return quality.validation_summary(clean["candidates"], clean["pipeline_events"], clean["offers"])


def replace_warehouse_tables(
    spark: SparkSession, clean_dir: str, target: CatalogTarget | JdbcTarget
) -> DataFrame:
    """Load the five clean tables into the target, replacing them in dependency order."""
    return replace_tables(spark, read_layer(spark, clean_dir, clean=True), target)


def run_reports(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight funnel reports over clean tables."""
    c, e, o, r = clean["candidates"], clean["pipeline_events"], clean["offers"], clean["recruiters"]
    return {
        "stage_conversion": funnel.stage_conversion(e, r),
        "time_in_stage": funnel.time_in_stage(e),
        "source_channel_roi": funnel.source_channel_roi(c, o),
        "monthly_acceptance": funnel.monthly_acceptance(o),
        "time_to_hire_by_department": funnel.time_to_hire_by_department(c, o),
        "recruiter_performance": funnel.recruiter_performance(e, r),
        "acceptance_by_level_quarter": funnel.acceptance_by_level_quarter(o, c),
        "rejection_reasons": funnel.rejection_reasons(e, r),
    }


def hiring_report_batch(spark: SparkSession, clean_dir: str, report_dir: str) -> DataFrame:
    """Write each report as a table (and recruiter_performance also as CSV); rows per report."""
    clean = read_layer(spark, clean_dir, clean=True)
    out = []
    for name, df in run_reports(clean).items():
        dest = os.path.join(report_dir, name)
        # Reports are small aggregates; a sorted write keeps their reading order.
        write_parquet(df.orderBy(*funnel.report_order(name)), dest)
        written = spark.read.parquet(dest)
        if name == "recruiter_performance":
            csv_sink(written, os.path.join(report_dir, f"{name}_csv"))
        out.append((name, written.count()))
    return spark.createDataFrame(out, "report_name string, rows bigint")


def hiring_stats_job(clean: dict[str, DataFrame]) -> DataFrame:
    """The three hypothesis tests as one verdict row each."""
    c, e, o, r = clean["candidates"], clean["pipeline_events"], clean["offers"], clean["recruiters"]
    tt = stats.linkedin_tth_ttest(funnel.hire_durations(c, o))
    chi = stats.recruiter_reason_chi_square(e, r)
    pr = stats.speed_acceptance_correlation(e, r, o)

    def verdict(df: DataFrame, name: str, statistic: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("test_name"),
            F.col(statistic).cast("double").alias("statistic"),
            F.col("dof").cast("double").alias("dof"),
            F.col("p_value").cast("double").alias("p_value"),
            F.col("significant").cast("boolean").alias("significant"),
        )

    return reduce(
        DataFrame.unionByName,
        [
            verdict(tt, "ttest_linkedin_tth", "t_stat"),
            verdict(chi, "chi2_recruiter_reason", "chi2"),
            verdict(pr, "pearson_speed_acceptance", "r"),
        ],
    )


def hire_forecast_job(
    clean: dict[str, DataFrame], side_dir: str | None = None, target: float = forecast.TARGET
) -> DataFrame:
    """Six projected months with cumulative hires and a band.

    The monthly series, the fit (slope, intercept, r2) and the target assessment
    are side outputs, written as tables under ``side_dir`` when it is given; the
    last two and the result are then computed from the stored series.
    """

    def keep(series: DataFrame) -> DataFrame:
        path = os.path.join(side_dir, "monthly_hiring_series")
        write_parquet(series, path)
        return series.sparkSession.read.schema(series.schema).parquet(path)

    fc = forecast.HireForecast(
        clean["candidates"], clean["offers"], target=target, keep=keep if side_dir else None
    )
    if side_dir:
        write_parquet(fc.fit, os.path.join(side_dir, "hire_trend_fit"))
        write_parquet(fc.target, os.path.join(side_dir, "target_shortfall"))
    return fc.projection.select(
        "month_dt", "month_num", "predicted_hires", "cumulative_hires", "band_low", "band_high"
    )


def headcount_plan_job(
    roles: DataFrame, links: DataFrame, offers: DataFrame, candidates: DataFrame, side_dir: str
) -> DataFrame:
    """The headcount plan per department; role status and fitted trends are tables under ``side_dir``."""

    def keep(frame: DataFrame, name: str) -> DataFrame:
        path = os.path.join(side_dir, name)
        write_parquet(frame, path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    return headcount.headcount_plan(roles, links, offers, candidates, keep=keep)


def forecast_backtest(series: DataFrame, side_dir: str) -> DataFrame:
    """Forecasts from every past month; they and each method's errors are tables under ``side_dir``."""
    spark, tests = series.sparkSession, forecast.forecast_backtest(series)
    path = os.path.join(side_dir, "forecasts")
    write_parquet(tests, path)
    back = spark.read.schema(tests.schema).parquet(path)
    write_parquet(forecast.forecast_errors(back), os.path.join(side_dir, "errors"))
    return back


def export_clean_csv(spark: SparkSession, clean: dict[str, DataFrame], csv_dir: str) -> DataFrame:
    """Write the clean tables as headed CSV folders; return candidates read back typed."""
    for table, df in clean.items():
        csv_sink(df, os.path.join(csv_dir, table))
    return read_csv_typed(spark, os.path.join(csv_dir, "candidates"), schemas.CLEAN_CANDIDATES)


VALID_MARK = "none"


def quarantine_invalid_rows(
    spark: SparkSession, raw: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Split every raw table into valid and quarantined rows in one write per table.

    Rows are written partitioned by their broken rule names; valid rows land
    in ``<out>/<table>/quarantine_rules=none`` with their columns unchanged.
    Returns one row per quarantined row: table_name, row_key, rules.
    """
    tagged = quality.rule_tags(raw)
    parts = []
    for table, df in tagged.items():
        dest = os.path.join(out_dir, table)
        marked = df.withColumn(
            "quarantine_rules",
            F.when(F.col("rules") == "", F.lit(VALID_MARK)).otherwise(F.col("rules")),
        ).drop("rules")
        write_parquet(marked, dest, partition_by=["quarantine_rules"])
        schema = T.StructType(
            schemas.TABLES[table].fields + [T.StructField("quarantine_rules", T.StringType())]
        )
        back = spark.read.schema(schema).parquet(dest)
        key = schemas.TABLES[table].fields[0].name
        parts.append(
            back.where(F.col("quarantine_rules") != VALID_MARK).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("row_key"),
                F.col("quarantine_rules").alias("rules"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def valid_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The valid output of ``quarantine_invalid_rows`` for one table."""
    return spark.read.schema(schemas.TABLES[table]).parquet(
        os.path.join(out_dir, table, f"quarantine_rules={VALID_MARK}")
    )


def merge_candidate_batches(
    spark: SparkSession, batches: list[DataFrame], state_root: str, ids_per_bucket: int = IDS_PER_BUCKET
) -> DataFrame:
    """Upsert batches of raw candidate rows into the table under ``state_root``; the clean table after the last.

    The table holds each candidate's winning raw row, so later batches are
    compared under the same rule as one deduplication over all rows: the
    result is independent of how rows are split into batches and of their
    order, and merging a batch twice changes nothing. A later call goes on
    with the table that it finds.
    """
    table = BatchedTable(spark, state_root, schemas.CANDIDATES, "candidate_id", ids_per_bucket)
    for batch in batches:
        table.merge(conform_schema(batch, "candidates"), cleaning.dedup_candidates)
    return cleaning.standardise_channels(table.read())


def keep_stage_gaps(
    spark: SparkSession, batches: list[DataFrame], state_root: str, ids_per_bucket: int = IDS_PER_BUCKET
) -> DataFrame:
    """Merge batches of stage events into the table of days between events under ``state_root``, and return it.

    Each event has its candidate's next one, by date and then id, and the days until it. An event
    that arrives late corrects the row before it, since all events of its candidate are linked
    anew. Batches may overlap, repeat and come in any order; events without a candidate are left out.
    """
    table = BatchedTable(spark, state_root, STAGE_GAPS, "candidate_id", ids_per_bucket)
    for batch in batches:
        known = batch.where(F.col("candidate_id").isNotNull()).select(STAGE_GAPS.names[:5])
        blank = {field.name: F.lit(None).cast(field.dataType) for field in STAGE_GAPS.fields[5:]}
        table.merge(known.withColumns(blank), _linked_events)
    return table.read()


STAGE_GAPS = (
    T.StructType()
    .add("event_id", "long")
    .add("candidate_id", "long")
    .add("stage_name", "string")
    .add("recruiter_id", "long")
    .add("event_date", "date")
    .add("next_event_id", "long")
    .add("next_event_date", "date")
    .add("days_in_stage", "integer")
)


def _linked_events(events: DataFrame) -> DataFrame:
    each = distinct_by(events.select(STAGE_GAPS.names[:5]), "candidate_id", ranges=True)
    linked = with_neighbours(
        each, "candidate_id", ["event_date", "event_id"], ["event_id", "event_date"], sample_from=events
    )
    return linked.withColumn("days_in_stage", days_between("next_event_date", "event_date"))


# Reference SQL (DuckDB) over the raw tables for the jobs' returned rows.

STAGE_GAPS_SQL = f"""
SELECT event_id, candidate_id, stage_name, recruiter_id, event_date,
       lead(event_id) OVER following AS next_event_id, lead(event_date) OVER following AS next_event_date,
       (lead(event_date) OVER following - event_date)::INTEGER AS days_in_stage
FROM ({CLEAN_STAGE_EVENTS_SQL}) WHERE candidate_id IS NOT NULL
WINDOW following AS (PARTITION BY candidate_id ORDER BY event_date, event_id)
"""

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written, "
    f"0::BIGINT AS cast_failures FROM {t}"
    for t in schemas.TABLES
)

REPLACE_WAREHOUSE_TABLES_SQL = f"""
SELECT 'recruiters' AS table_name, 1 AS load_order, (SELECT count(*) FROM recruiters)::BIGINT AS rows_loaded
UNION ALL SELECT 'job_roles', 2, (SELECT count(*) FROM job_roles)::BIGINT
UNION ALL SELECT 'candidates', 3, (SELECT count(*) FROM ({CLEAN_CANDIDATES_SQL}))::BIGINT
UNION ALL SELECT 'pipeline_events', 4, (SELECT count(*) FROM ({CLEAN_STAGE_EVENTS_SQL}))::BIGINT
UNION ALL SELECT 'offers', 5, (SELECT count(*) FROM offers)::BIGINT
"""

HIRING_REPORT_BATCH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
    for name, sql in [
        ("stage_conversion", funnel.STAGE_CONVERSION_SQL),
        ("time_in_stage", funnel.TIME_IN_STAGE_SQL),
        ("source_channel_roi", funnel.SOURCE_CHANNEL_ROI_SQL),
        ("monthly_acceptance", funnel.MONTHLY_ACCEPTANCE_SQL),
        ("time_to_hire_by_department", funnel.TIME_TO_HIRE_BY_DEPARTMENT_SQL),
        ("recruiter_performance", funnel.RECRUITER_PERFORMANCE_SQL),
        ("acceptance_by_level_quarter", funnel.ACCEPTANCE_BY_LEVEL_QUARTER_SQL),
        ("rejection_reasons", funnel.REJECTION_REASONS_SQL),
    ]
)

EXPORT_CLEAN_CSV_SQL = CLEAN_CANDIDATES_SQL


def _rule_sql(table: str) -> str:
    terms = []
    for t, c, rule, n in quality.column_rules():
        if t != table:
            continue
        if rule == "not_null":
            terms.append(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END")
        else:
            terms.append(f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END")
    if table in ("pipeline_events", "offers"):
        terms.append(
            "CASE WHEN candidate_id IS NOT NULL AND candidate_id NOT IN "
            "(SELECT candidate_id FROM candidates WHERE candidate_id IS NOT NULL) THEN 'fk:candidate_id' END"
        )
    if table == "pipeline_events":
        terms.append(
            "CASE WHEN recruiter_id IS NOT NULL AND recruiter_id NOT IN "
            "(SELECT recruiter_id FROM recruiters WHERE recruiter_id IS NOT NULL) THEN 'fk:recruiter_id' END"
        )
    key = schemas.TABLES[table].fields[0].name
    return (
        f"SELECT '{table}' AS table_name, {key}::BIGINT AS row_key, rules FROM ("
        f"SELECT {key}, array_to_string(list_sort(list_filter([{', '.join(terms)}], lambda x: x IS NOT NULL)), ',') "
        f"AS rules FROM {table}) WHERE rules <> ''"
    )


QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(_rule_sql(t) for t in schemas.TABLES)
