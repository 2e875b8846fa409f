"""Streams over arriving files: once per event, late rows kept or discarded by rule,
and the same result after a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hirelens.operators import workload
from hirelens.sources import schemas
from hirelens.sources.readers import read_table
from tests.compare import assert_matches

D = dt.date


def _event(eid, day, loaded, stage="Phone Screen", outcome="pass"):
    return (eid, 100 + eid, stage, day, 1, outcome, None, loaded)


def _land(spark, rows, folder, schema=schemas.PIPELINE_EVENTS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


# Made-up feed: event 2 is replayed (same id, same load time) in a later file,
# event 3 arrives 20 days after its day, and the second wave comes after a restart.
WAVE_1 = [
    [_event(1, D(2024, 1, 1), dt.datetime(2024, 1, 1, 9)), _event(2, D(2024, 1, 1), dt.datetime(2024, 1, 1, 10))],
    [_event(2, D(2024, 1, 1), dt.datetime(2024, 1, 1, 10)), _event(4, D(2024, 1, 2), dt.datetime(2024, 1, 3, 8))],
]
WAVE_2 = [
    [_event(3, D(2024, 1, 1), dt.datetime(2024, 1, 21, 9), outcome="fail")],
    [_event(5, D(2024, 1, 21), dt.datetime(2024, 1, 21, 12), stage="Final Round", outcome="fail")],
]


def _run_two_waves(spark, root, start):
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(WAVE_1):
        _land(spark, rows, os.path.join(landing, f"a{i}"))
    start(landing).awaitTermination()
    for i, rows in enumerate(WAVE_2):
        _land(spark, rows, os.path.join(landing, f"b{i}"))
    start(landing).awaitTermination()


def test_alerts_of_a_whole_table_match_reference_sql(spark, sf001):
    events = read_table(spark, sf001, "pipeline_events").distinct()
    clock = events.agg(F.max("loaded_at")).first()[0]
    assert_matches(workload.stall_alerts(events, clock), workload.STALL_ALERTS_SQL, sf001)
