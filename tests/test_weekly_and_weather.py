from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.build import StarBuild


def rounded(value, places):
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def build(spark, sample_dir):
    return StarBuild.for_source(spark, sample_dir)


def test_stage_and_heat_counts_add_up(spark, sample_dir, build):
    rows = jobs.stage_weather_summary(spark, sample_dir).collect()
    quartiles = {r.thi_quartile: r.observation_count for r in jobs.thi_quartiles(spark, sample_dir).collect()}
    stages = {r.lactation_stage_key: r.n for r in build.fact.groupBy("lactation_stage_key").agg(F.count("*").alias("n")).collect()}
    for quartile, count in quartiles.items():
        assert sum(r.observation_count for r in rows if r.thi_quartile == quartile) == count
    for stage, count in stages.items():
        assert sum(r.observation_count for r in rows if r.lactation_stage_key == stage) == count


def test_pen_weeks_equal_a_plain_reading(spark, sample_dir, build):
    dates = build.dims["dim_date"].withColumnRenamed("date_key", "control_date_key")
    rows = build.fact.join(dates, "control_date_key").join(build.dims["dim_management"], "management_key")
    weeks = {}
    for r in rows.select("pen_id", "full_date", "total_milk_liters", "sheep_key").collect():
        monday = r.full_date.toordinal() - r.full_date.weekday()
        weeks.setdefault((r.pen_id, monday), []).append((r.total_milk_liters, r.sheep_key))
    means = {k: rounded(sum(x for x, _ in v) / len(v), 4) for k, v in weeks.items()}
    found = jobs.pen_trend(spark, sample_dir).collect()
    assert len(found) == len(weeks)
    for r in found:
        key = r.pen_id, r.week_start.toordinal()
        before = means.get((key[0], key[1] - 7))
        change = None if before is None else means[key] - before
        assert (r.observation_count, r.sheep_count) == (len(weeks[key]), len({s for _, s in weeks[key]}))
        assert (r.avg_milk_liters, r.previous_week_avg_milk_liters, r.change_milk_liters) == (means[key], before, change)
        assert r.change_pct == (rounded(100 * change / before, 2) if before else None)
