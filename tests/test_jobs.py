"""Pipeline jobs: round trips, idempotence and the laws each job promises."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from hirelens.operators import cleaning
from hirelens.plans import jobs
from hirelens.sources import schemas
from hirelens.sources.readers import csv_scan_typed, read_raw_tables
from hirelens.sources.sinks import CatalogTarget, csv_sink

D = dt.date


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_export_reads_back_exactly(spark, scratch_dir):
    # Made-up candidate rows with awkward text: blanks, tabs, commas, quotes, non-ASCII.
    rows = [
        (1, " Ann ", "", D(2024, 1, 1), "Mid", "Sales", True),
        (2, None, None, None, None, None, False),
        (3, 'Bo "B" Ek, Jr.', "\tLinkedIn\t", D(2024, 2, 29), "Lead", "Café", True),
        (4, "Zoë ", " ", D(2023, 12, 31), "", "x,y", False),
    ]
    df = spark.createDataFrame(rows, schemas.CLEAN_CANDIDATES)
    out = jobs.export_clean_csv(spark, {"candidates": df}, scratch_dir)
    assert _rows(out) == _rows(df)
    text = "".join(
        open(os.path.join(scratch_dir, "candidates", f)).read()
        for f in os.listdir(os.path.join(scratch_dir, "candidates"))
        if f.endswith(".csv")
    )
    assert "True" in text and "False" in text and "true" not in text


def test_typed_csv_scan_counts_cast_failures(spark, scratch_dir):
    # Made-up offers feed with one unparseable date and one unparseable boolean.
    path = os.path.join(scratch_dir, "offers.csv")
    with open(path, "w") as f:
        f.write("offer_id,candidate_id,offer_date,offer_expiry,accepted,join_date,salary_band\n")
        f.write("1,10,2024-01-05,2024-01-12,True,2024-02-01,Band 1\n")
        f.write("2,11,2024-13-45,2024-01-12,False,,Band 2\n")
        f.write("3,12,2024-01-07,2024-01-14,maybe,,\n")
    df, failures = csv_scan_typed(spark, path, "offers")
    assert df.agg(failures).first()[0] == 2
    got = {r.offer_id: r for r in df.collect()}
    assert got[2].offer_date is None and got[3].accepted is None and got[1].accepted is True


def test_clean_job_is_idempotent_on_its_output(spark, sf0001, scratch_dir):
    first = os.path.join(scratch_dir, "clean1")
    second = os.path.join(scratch_dir, "clean2")
    s1 = jobs.clean_hiring_tables(spark, sf0001, first)
    s2 = jobs.clean_hiring_tables(spark, first, second)
    assert _rows(s1) == _rows(s2)
    a, b = jobs.read_layer(spark, first, clean=True), jobs.read_layer(spark, second, clean=True)
    for t in schemas.TABLES:
        assert _rows(a[t]) == _rows(b[t]), t


def test_clean_summary_ignores_partitioning(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    split = {t: df.repartition(7) for t, df in raw.items()}
    out = os.path.join(scratch_dir, "split")
    for t, df in split.items():
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    s1 = jobs.clean_hiring_tables(spark, sf0001, os.path.join(scratch_dir, "c1"))
    s2 = jobs.clean_hiring_tables(spark, out, os.path.join(scratch_dir, "c2"))
    assert _rows(s1) == _rows(s2)


def test_quarantine_splits_every_row_once(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    # Plant a broken row in events: unknown candidate and recruiter, NULL stage.
    bad = spark.createDataFrame(
        [(999_999, 888_888, None, D(2024, 1, 1), 77_777, "pass", None, dt.datetime(2024, 1, 1))],
        schemas.PIPELINE_EVENTS,
    )
    raw["pipeline_events"] = raw["pipeline_events"].unionByName(bad)
    q = jobs.quarantine_invalid_rows(spark, raw, scratch_dir)
    planted = q.where(F.col("row_key") == 999_999).first()
    assert planted.rules == "fk:candidate_id,fk:recruiter_id,not_null:stage_name"
    for t, df in raw.items():
        valid = jobs.valid_rows(spark, scratch_dir, t)
        key = schemas.TABLES[t].fields[0].name
        quarantined = Counter(r.row_key for r in q.where(F.col("table_name") == t).collect())
        kept = Counter(r[0] for r in valid.select(key).collect())
        assert kept + quarantined == Counter(r[0] for r in df.select(key).collect())
        assert _rows(valid) <= _rows(df)


def test_warehouse_replace_twice(spark, sf0001, scratch_dir):
    clean_dir = os.path.join(scratch_dir, "clean")
    jobs.clean_hiring_tables(spark, sf0001, clean_dir)
    target = CatalogTarget("hiring_test", os.path.join(scratch_dir, "wh"))
    r1 = jobs.replace_warehouse_tables(spark, clean_dir, target)
    r2 = jobs.replace_warehouse_tables(spark, clean_dir, target)
    assert _rows(r1) == _rows(r2)
    assert [r.table_name for r in r1.orderBy("load_order").collect()] == schemas.LOAD_ORDER
    clean = jobs.read_layer(spark, clean_dir, clean=True)
    for t in schemas.TABLES:
        assert _rows(spark.table(f"hiring_test.{t}")) == _rows(clean[t])


def test_candidate_batches_merge_to_one_dedup(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)["candidates"]
    whole = cleaning.standardise_channels(cleaning.dedup_candidates(raw))
    parts = raw.randomSplit([1.0, 2.0, 1.0], seed=3)
    a = jobs.merge_candidate_batches(spark, parts, os.path.join(scratch_dir, "a"))
    b = jobs.merge_candidate_batches(
        spark, [parts[2], parts[1], parts[1], parts[0]], os.path.join(scratch_dir, "b")
    )
    assert _rows(a) == _rows(whole) == _rows(b)


def test_ingest_parquet_reports_rows(spark, sf0001, scratch_dir):
    out = jobs.ingest_raw_tables(spark, sf0001, scratch_dir)
    raw = read_raw_tables(spark, sf0001)
    for r in out.collect():
        assert r.rows_read == r.rows_written == raw[r.table_name].count()
        assert r.cast_failures == 0


def test_ingest_csv_supplies_missing_headcount(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    feeds = os.path.join(scratch_dir, "feeds")
    for t, df in raw.items():
        if t == "job_roles":
            df = df.drop("headcount_target")
        csv_sink(df, os.path.join(feeds, f"{t}.csv"))
    out = jobs.ingest_raw_tables(spark, feeds, os.path.join(scratch_dir, "raw"), fmt="csv")
    assert {r.table_name: r.cast_failures for r in out.collect()} == {t: 0 for t in schemas.TABLES}
    roles = jobs.read_layer(spark, os.path.join(scratch_dir, "raw"))["job_roles"]
    assert roles.where(F.col("headcount_target") != 1).count() == 0
    events = jobs.read_layer(spark, os.path.join(scratch_dir, "raw"))["pipeline_events"]
    assert _rows(events) == _rows(raw["pipeline_events"])


def test_plain_csv_feeds_are_split(spark, sf0001, scratch_dir):
    feeds, raw = os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "raw")
    for t, df in read_raw_tables(spark, sf0001).items():
        csv_sink(df.coalesce(1), os.path.join(feeds, f"{t}.csv"))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "65536")
    try:
        out = jobs.ingest_raw_tables(spark, feeds, raw, fmt="csv", multi_line=False)
    finally:
        spark.conf.set(size, before)
    assert all(row.rows_read == row.rows_written > 0 for row in out.collect())
    parts = os.listdir(os.path.join(raw, "pipeline_events.parquet"))
    assert sum(name.startswith("part-") for name in parts) > 1


def test_csv_null_tokens(spark, scratch_dir):
    # Made-up recruiters feed where a pandas export wrote NA for missing values.
    path = os.path.join(scratch_dir, "recruiters.csv")
    with open(path, "w") as f:
        f.write("recruiter_id,name,team,join_date,region\n1,Ann,NA,2020-01-01,North\n2,Bo,Core,NA,NA\n")
    df, failures = csv_scan_typed(spark, path, "recruiters", null_tokens=("NA",))
    rows = {r.recruiter_id: r for r in df.collect()}
    assert rows[1].team is None and rows[2].join_date is None and rows[2].region is None
    assert df.agg(failures).first()[0] == 0


def test_report_batch_writes_sorted_reports(spark, sf0001, scratch_dir):
    clean_dir = os.path.join(scratch_dir, "clean")
    jobs.clean_hiring_tables(spark, sf0001, clean_dir)
    out = jobs.hiring_report_batch(spark, clean_dir, os.path.join(scratch_dir, "reports"))
    assert sorted(r.report_name for r in out.collect()) == sorted(jobs.REPORTS)
    perf = spark.read.parquet(os.path.join(scratch_dir, "reports", "recruiter_performance")).collect()
    medians = [r.median_tth_days for r in perf]
    assert medians == sorted(medians, reverse=True)
    csv = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "reports", "recruiter_performance_csv"))
    assert csv.count() == len(perf)
