"""Inputs that once lost, split or stopped: late files, quoted line breaks, bad text, huge counts.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.distributions import MAX_SHAPE
from hirelens.operators import funnel, insights, quality, stats
from hirelens.sources import readers, schemas, sinks

D = dt.date


def test_csv_keeps_quoted_line_breaks_and_counts_bad_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "recruiters.csv")
    with open(path, "w") as file:
        file.write('recruiter_id,name,team,join_date,region\n1,"Ann\nLee",A,2024-01-02,N\nx,Bo,B,2024-13-40,S\n')
    typed, failures = readers.csv_scan_typed(spark, path, "recruiters")
    assert typed.agg(F.count("*"), failures).first()[:] == (2, 2)
    assert typed.where("recruiter_id = 1").first()["name"] == "Ann\nLee"


def test_bad_text_in_parquet_becomes_null_and_is_counted(spark):
    feed = spark.createDataFrame(
        [("1", "Ann", "A", "2024-01-02", "N"), ("2", "Bo", "B", "soon", ""), ("3", "Cy", "C", "", None)],
        "recruiter_id string, name string, team string, join_date string, region string",
    )
    rows = readers.with_cast_failures(feed, "recruiters").orderBy("recruiter_id").collect()
    assert [(r.recruiter_id, r.join_date, r._cast_failures) for r in rows] == [
        (1, D(2024, 1, 2), 0), (2, None, 1), (3, None, 0),
    ]


def test_expected_counts_of_ten_billion(spark):
    big = 10_000_000_000
    cells = spark.createDataFrame([("a", "x", big), ("a", "y", big), ("b", "x", big)], "r string, c string, n long")
    got = {(x.r, x.c): x.expected for x in stats.expected_counts(cells, "r", "c").collect()}
    assert got["a", "x"] == 4 * big / 3 and got["b", "x"] == 2 * big / 3


def test_acceptance_change_of_ten_billion(spark, monkeypatch):
    big = 10_000_000_000
    quarters = spark.createDataFrame(
        [(D(2024, 1, 1), big, big // 2, 50.0), (D(2024, 4, 1), big, big, 100.0)],
        "quarter date, offers long, accepted long, acceptance_pct double",
    )
    monkeypatch.setattr(funnel, "_acceptance", lambda *_: quarters)
    offers = spark.createDataFrame([(D(2024, 1, 1),)], "offer_date date")
    rows = funnel.acceptance_change_by_quarter(offers).orderBy("quarter").collect()
    assert [r.change_pct for r in rows] == [None, 100.0]


def test_band_numbers_of_any_length(spark):
    bands = spark.createDataFrame([("Band 99999999999",), ("b007",), ("Band 0",)], "b string")
    got = [r[0] for r in bands.select(insights.standard_band("b")).collect()]
    assert got == ["Band 99999999999", "Band 7", "Band 0"]


def test_tail_probability_is_null_beyond_its_range(spark):
    from hirelens.functions.distributions import _steps

    row = spark.range(1).select(
        F.size(_steps(F.lit(10.0))).alias("near"), _steps(F.lit(2 * MAX_SHAPE)).isNull().alias("far")
    ).first()
    assert row.near > 200 and row.far


def test_channel_time_to_offer_by_hand(spark):
    candidates = spark.createDataFrame(
        [(1, "A", " linkedin ", D(2024, 1, 1), "Mid", "X"), (2, "B", "LI", D(2024, 2, 1), "Mid", "X"),
         (3, "C", None, D(2024, 1, 5), "Mid", "X"), (4, "D", "LI", None, "Mid", "X")],
        schemas.CANDIDATES,
    )
    offers = spark.createDataFrame(
        [(1, 1, D(2024, 1, 11)), (2, 1, D(2024, 3, 1)), (3, 2, D(2024, 2, 22)), (4, 4, D(2024, 2, 2))],
        "offer_id long, candidate_id long, offer_date date",
    )
    got = [tuple(r) for r in insights.channel_time_to_offer(candidates, offers).collect()]
    assert got == [("LinkedIn", D(2024, 1, 1), 2, 15.5)]


def test_stage_reason_mix_by_hand(spark):
    events = spark.createDataFrame(
        [("S", D(2024, 1, 2), "fail", "Skills"), ("S", D(2024, 3, 2), "fail", "Skills"),
         ("S", D(2024, 3, 2), "fail", "Pay"), ("S", D(2024, 3, 2), "fail", "Not Provided"),
         ("S", D(2024, 4, 2), "fail", "Pay"), ("S", D(2024, 4, 2), "pass", "Pay")],
        "stage_name string, event_date date, outcome string, reject_reason string",
    )
    got = {tuple(r) for r in insights.stage_reason_mix(events).collect()}
    assert got == {
        ("S", D(2024, 1, 1), "Skills", 2, 66.7), ("S", D(2024, 1, 1), "Pay", 1, 33.3),
        ("S", D(2024, 4, 1), "Pay", 1, 100.0),
    }


def test_rule_tags_read_events_once_and_keep_rows_without_keys(spark, scratch_dir):
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    day, loaded = D(2024, 1, 10), dt.datetime(2024, 1, 10, 9)
    keys = [(1, 7, 5), (2, None, 5), (3, 8, None), (4, None, None), (4, None, None), (5, 7, 6)]
    events = [
        (event, candidate, "Phone Screen", day, recruiter, "pass", None, loaded)
        for event, candidate, recruiter in keys
    ]
    path = os.path.join(scratch_dir, "events")
    spark.createDataFrame(events, schemas.PIPELINE_EVENTS).write.parquet(path)
    tables["pipeline_events"] = spark.read.parquet(path)
    tables["candidates"] = spark.createDataFrame(
        [(7, "A", "Web", day, "Mid", "Ops")] * 2 + [(None, "B", "Web", day, "Mid", "Ops")],
        schemas.CANDIDATES,
    )
    tables["recruiters"] = spark.createDataFrame([(5, "R", "T", day, "North")], schemas.RECRUITERS)
    tagged = quality.rule_tags(tables)["pipeline_events"]
    foreign = sorted(
        (row.event_id, [rule for rule in row.rules.split(",") if rule.startswith("fk:")])
        for row in tagged.collect()
    )
    assert foreign == [
        (1, []), (2, []), (3, ["fk:candidate_id"]), (4, []), (4, []), (5, ["fk:recruiter_id"]),
    ]
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [event_id") == 1


def test_control_characters_are_text_and_line_breaks_keep_their_row(spark, scratch_dir):
    rows = [(1, "\u0001"), (2, ""), (3, None), (4, "two\nlines, quoted")]
    path = scratch_dir + "/feed"
    sinks.csv_sink(spark.createDataFrame(rows, "event_id long, note string"), path)
    back = sinks.read_csv_typed(spark, path, T.StructType.fromDDL("event_id long, note string"))
    assert sorted(map(tuple, back.collect())) == rows
    inferred = readers.csv_scan_inferred(spark, path)
    assert inferred.schema["event_id"].dataType == T.IntegerType()
    assert sorted(map(tuple, inferred.collect())) == rows


def test_a_table_with_new_columns_is_never_missing(spark, scratch_dir, monkeypatch):
    """Every statement of the second load is followed by a look at the table."""
    target = sinks.CatalogTarget("columns_change", scratch_dir)
    first = spark.createDataFrame([(1, "a")], "offer_id long, note string")
    second = spark.createDataFrame([(2, 5), (3, 6)], "offer_id long, amount int")
    sinks.replace_tables(spark, {"offers": first}, target)
    seen, run = [], spark.sql

    def watched(statement):
        out = run(statement)
        seen.append(len(spark.table("columns_change.offers").collect()))
        return out

    monkeypatch.setattr(spark, "sql", watched)
    loaded = sinks.replace_tables(spark, {"offers": second}, target).collect()
    assert seen[0] == 1 and seen[-1] == 2 and [row.rows_loaded for row in loaded] == [2]
    assert spark.table("columns_change.offers").columns == ["offer_id", "amount"]


def test_database_tables_are_swapped_children_first():
    assert sinks.swap_statements(["recruiters", "offers"]) == [
        "DROP TABLE IF EXISTS offers CASCADE",
        "DROP TABLE IF EXISTS recruiters CASCADE",
        "ALTER TABLE recruiters_loading RENAME TO recruiters",
        "ALTER TABLE offers_loading RENAME TO offers",
    ]
