"""Tables kept in batches: late rows, repeated batches, untouched buckets, and merges that failed half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirelens.operators.cleaning import dedup_candidates
from hirelens.plans import jobs
from hirelens.sources.batched_table import BatchedTable
from hirelens.sources.readers import read_table
from tests.compare import assert_matches
from tests.conftest import data_root
from tests.test_plans import plan_text

EVENT = "event_id long, candidate_id long, stage_name string, recruiter_id long, event_date date"


def event(number, candidate, day):
    return number, candidate, "Phone Screen", 1, dt.date(2024, 1, day)


def test_a_late_event_corrects_the_row_before_it(spark, scratch_dir):
    def merged(*rows):
        batch = spark.createDataFrame(rows, EVENT)
        found = jobs.keep_stage_gaps(spark, [batch], scratch_dir, ids_per_bucket=10).collect()
        return {row.event_id: (row.next_event_id, row.days_in_stage) for row in found}

    assert merged(event(1, 5, 1), event(2, 5, 9), event(3, 70, 2), event(4, None, 3)) == {
        1: (2, 8), 2: (None, None), 3: (None, None)
    }
    late = {1: (7, 3), 7: (2, 5), 2: (None, None), 3: (None, None)}
    assert merged(event(7, 5, 4), event(7, 5, 4)) == late
    assert merged(event(7, 5, 4)) == late


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_equal_those_of_all_events_at_once(spark, scratch_dir, folder):
    source = os.path.join(data_root(), folder)
    parts = read_table(spark, source, "pipeline_events").randomSplit([1.0, 2.0], seed=5)
    got = jobs.keep_stage_gaps(spark, [parts[1], parts[0], parts[1]], scratch_dir, ids_per_bucket=200)
    assert_matches(got, jobs.STAGE_GAPS_SQL, source)


def test_reading_old_rows_for_a_merge_shuffles_none(spark, scratch_dir):
    events = spark.createDataFrame([event(1, 5, 1), event(2, 70, 2)], EVENT)
    jobs.keep_stage_gaps(spark, [events], scratch_dir, ids_per_bucket=10)
    table = BatchedTable(spark, scratch_dir, jobs.STAGE_GAPS, "candidate_id", ids_per_bucket=10)
    assert {row.event_id for row in table.read().collect()} == {1, 2}
    assert "Exchange" not in plan_text(table.read())


def test_merges_leave_other_buckets_alone_and_survive_failures(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (25, None), (None, None)], "candidate_id long, application_date date")
    table = BatchedTable(spark, scratch_dir, rows.schema, "candidate_id", ids_per_bucket=10)

    def merge(batch):
        table.merge(batch, lambda both: dedup_candidates(both, tie_break=[]))

    merge(rows)
    first = set(spark.read.parquet(table.rows_dir).select("_version", "_bucket").distinct().collect())
    assert {row._bucket for row in first} == {-1, 0, 2}
    merge(spark.createDataFrame([(3, None)], rows.schema))
    now = set(spark.read.parquet(table.rows_dir).select("_version", "_bucket").distinct().collect())
    assert {row._bucket for row in now - first} == {0}

    # A merge that wrote rows and then failed: its version is in no list.
    lost = rows.withColumns({"_version": F.lit("lost"), "_bucket": F.lit(0)})
    lost.write.mode("append").partitionBy("_version", "_bucket").parquet(table.rows_dir)
    merge(spark.createDataFrame([(4, None)], rows.schema))
    assert {row.candidate_id for row in table.read().collect()} == {None, 1, 3, 4, 25}
    assert table.read().count() == 5
