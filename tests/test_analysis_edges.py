import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tambo.functions.calendar import calendar_columns
from tambo.plans import analyses
from tambo.plans.layout import FACT_COLUMNS, MEASURE_CELLS
from tambo.plans.marts import mart_frames

FACT_TYPES = {
    "milk_control_key": "bigint", "source_file": "string", "source_row_number": "int", "sheep_key": "int",
    "control_date_key": "int", "lambing_date_key": "int", "lactation_stage_key": "smallint",
    "management_key": "int", "current_weather_condition_key": "int", "previous_weather_condition_key": "int",
    "current_lunar_key": "int", "previous_lunar_key": "int", "data_quality_key": "smallint", "days_in_milk": "int",
    **{m: "decimal(10,4)" for m in MEASURE_CELLS},
}
SCHEMA = ", ".join(f"{c} {FACT_TYPES[c]}" for c in FACT_COLUMNS)


def _fact(spark, rows):
    """Fact rows from (sheep_key, yyyymmdd, source_row_number, total) tuples."""
    full = []
    for i, (sheep, day, srn, total) in enumerate(rows):
        values = {c: None for c in FACT_COLUMNS}
        values.update(milk_control_key=i + 1, source_file="f.xlsx", source_row_number=srn, sheep_key=sheep,
                      control_date_key=day, lambing_date_key=day, lactation_stage_key=1, management_key=1,
                      data_quality_key=1, days_in_milk=10, thi=Decimal("50"),
                      total_milk_liters=Decimal(str(total)), morning_milking_liters=Decimal(str(total)),
                      afternoon_milking_liters=Decimal("0"))
        full.append(tuple(values[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


def _calendar(spark, start, end):
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS d")
    return days.select(*calendar_columns("d"))


def test_empty_fact_still_has_one_total_row(spark):
    out = analyses.time_rollup(_fact(spark, []), _calendar(spark, "2016-01-01", "2016-01-02")).collect()
    assert [(r.aggregation_level, r.observation_count, r.avg_milk_liters) for r in out] == [("TOTAL", 0, None)]


def test_trend_needs_five_controls_and_breaks_same_day_ties_by_row(spark):
    rows = [(1, 20160101 + i, 10 + i, 1.0 + i) for i in range(4)]
    rows += [(2, 20160101, 31, 2.0), (2, 20160101, 30, 1.0), (2, 20160102, 32, 3.0),
             (2, 20160103, 33, 4.0), (2, 20160104, 34, 5.0), (2, 20160105, 35, 6.0)]
    dim = spark.createDataFrame([(1, "A1"), (2, "B2")], "sheep_key int, animal_code string")
    out = analyses.animal_trend_full(_fact(spark, rows), dim).orderBy("source_row_number").collect()
    assert {r.animal_code for r in out} == {"B2"}
    assert [r.source_row_number for r in out] == [30, 31, 32, 33, 34, 35]
    assert [r.previous_control_milk_liters for r in out][:2] == [None, Decimal("1.0000")]
    assert out[-1].moving_avg_5_controls == Decimal("4.0000")  # mean of 2, 3, 4, 5, 6


def test_zero_total_gives_null_shares(spark):
    fact = _fact(spark, [(1, 20160101, 2, 0), (1, 20160102, 3, 2.5)])
    view = mart_frames(spark, {"fact_milk_control": fact}, prefix="_edge_")["mart_fact"]
    shares = [(r.morning_milk_share, r.afternoon_milk_share) for r in view.orderBy("source_row_number").collect()]
    assert shares[0] == (None, None) and shares[1][0] == Decimal("1")


def test_calendar_pairs_calendar_year_with_iso_week(spark):
    cal = _calendar(spark, "2014-09-15", "2016-06-29")
    assert cal.count() == 654
    assert cal.where(F.col("full_date") == dt.date(2016, 2, 29)).count() == 1
    r = cal.where(F.col("date_key") == 20160103).first()
    assert (r.year, r.week_of_year, r.day_of_week, r.day_name, r.is_weekend) == (2016, 53, 7, "Sunday", True)


def test_few_days_appear_under_both_extremes(spark):
    daily = analyses.daily_summary(_fact(spark, [(1, 20160101, 2, 1.0), (2, 20160102, 3, 2.0), (3, 20160103, 4, 3.0)]))
    out = analyses.daily_extremes(daily).collect()
    assert len(out) == 6
    assert [r.control_date.day for r in out if r.result_type == "HIGHEST"] == [3, 2, 1]


def test_percentage_against_a_zero_overall_mean_is_null(spark):
    fact = _fact(spark, [(1, 20160101, 2, 0), (2, 20160101, 3, 0)])
    dims = spark.createDataFrame([(1, 1, "Group space 1", 3, "space=1|pen=3")],
                                 "management_key int, group_space_code smallint, group_space_label string, "
                                 "pen_id smallint, management_natural_key string")
    out = analyses.management_ranking(fact, dims).first()
    assert out.pct_vs_overall_average is None and out.production_rank == 1
