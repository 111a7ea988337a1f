"""Reports on what was known when, on recovered weather and on forecasts, against plain readings of the same rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.build import StarBuild
from tambo.plans.forecast import yield_forecast
from tambo.plans.history import animal_history
from tambo.plans.layout import WEATHER_MEASURES


@pytest.fixture(scope="module")
def build(spark, sample_dir):
    return StarBuild.for_source(spark, sample_dir)


def test_versions_of_an_animal(spark):
    both, day = ["Hoja1", "CODIGOS ANIMALES"], [datetime(2024, 1, d, 12) for d in range(1, 9)]
    books = spark.createDataFrame(
        [(f"w{n}", day[n], both) for n in range(6)] + [("same time", day[1], both), ("no lookup", day[7], ["Hoja1"])],
        "source_file string, exported_at timestamp, sheet_names array<string>")
    listed = [  # made up for the test
        ("w0", "7", " A1 ", None), ("w1", "7.0", "A1", "Lacha"), ("same time", "7", "A1", "Assaf"), ("w2", "7", "A1", " "),
        ("w3", "7", "a1", "ASSAF\t"), ("w5", "7", "A1", None), ("w5", "7", "A1", None), ("no lookup", "7", "Z", "z"),
        ("w0", "8", " ", "lacha"), ("w0", "n/d", "B", "lacha"), ("w0", None, "B", None), ("w4", "9", "C", None), ("w4", "9", "B", "x"),
    ]
    codes = spark.createDataFrame(listed, "source_file string, sheep_id string, animal_code string, breed string")
    found = sorted(map(tuple, animal_history(codes, books).collect()), key=lambda r: (r[0], r[3]))
    assert found == [
        (7, "A1", None, day[0], day[1]), (7, "A1", "assaf", day[1], day[3]), (7, "a1", "assaf", day[3], day[5]),
        (7, "A1", "assaf", day[5], None), (9, "B", "x", day[4], None),
    ]
    assert animal_history(codes.limit(0), books).collect() == []


def test_days_are_restated_as_workbooks_arrive(spark, sample_dir, build):
    exported = {r.source_file: r.exported_at for r in build.source.workbooks.collect()}
    days = defaultdict(list)
    for r in build.clean.select("control_date", "source_file", "sheep_id", "total_milk_liters").collect():
        days[r.control_date].append(r)
    expected = {}
    for day, rows in days.items():
        before = None
        for revision, last in enumerate(sorted({(exported[r.source_file], r.source_file) for r in rows}), 1):
            there = [r for r in rows if (exported[r.source_file], r.source_file) <= last]
            mean = (sum(r.total_milk_liters for r in there) / len(there)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            expected[day, revision] = (last[1], last[0], len(there), len({r.sheep_id for r in there}), mean,
                                       None if before is None else mean - before)
            before = mean
    found = {(r.control_date, r.revision): tuple(r)[2:] for r in jobs.daily_restatements(spark, sample_dir).collect()}
    assert found == expected
    assert max(revision for _, revision in found) > 1


def test_daily_weather_is_what_most_reports_say(spark, sample_dir, build):
    reports = defaultdict(list)
    for r in build.clean.collect():
        reports[r.control_date].append(tuple(r[m] for m in WEATHER_MEASURES))
        reports[r.control_date - timedelta(1)].append(tuple(r[f"{m}_previous_day"] for m in WEATHER_MEASURES))
    expected = {}
    for day, rows in reports.items():
        record = tuple(min(Counter(values).items(), key=lambda x: (-x[1], x[0]))[0] for values in zip(*rows, strict=True))
        expected[day] = (*record, len(rows), sum(r != record for r in rows))
    assert {r[0]: tuple(r)[1:] for r in jobs.station_weather(spark, sample_dir).collect()} == expected


def test_forecasts_use_earlier_controls_only(spark, build):
    late = F.col("control_date_key") > 20240804
    found = {r[:2]: r for r in yield_forecast(build.fact).collect()}
    changed = build.fact.withColumn("total_milk_liters", F.when(late, F.lit(99)).otherwise(F.col("total_milk_liters")).cast("decimal(10,4)"))
    again = {r[:2]: r.expected_milk_liters for r in yield_forecast(changed).collect()}
    assert again.keys() == found.keys() and found
    assert all(again[k] == pytest.approx(r.expected_milk_liters) for k, r in found.items())
    assert all(r.expected_milk_liters >= 0 for r in found.values())

    rows = [tuple(r) for r in build.fact.select(
        "source_file", "source_row_number", "control_date_key", "lactation_stage_key", "total_milk_liters").collect()]
    stages = defaultdict(list)
    for r in rows:
        if r[:2] not in found:
            stages[r[3]].append(float(r[4]))
    guess = {stage: sum(litres) / len(litres) for stage, litres in stages.items()}
    asked = [r for r in rows if r[:2] in found]
    missed = sum(abs(float(r[4]) - found[r[:2]].expected_milk_liters) for r in asked)
    assert missed < 0.95 * sum(abs(float(r[4]) - guess[r[3]]) for r in asked)


def test_forecasts_without_earlier_controls_are_null(spark, build):
    newest = build.fact.agg(F.max("control_date_key")).first()[0]
    last = build.fact.where(F.col("control_date_key") == newest)
    assert {r.expected_milk_liters for r in yield_forecast(last).collect()} == {None}
    assert yield_forecast(build.fact.limit(0)).collect() == []
