"""Jobs compared with values worked out in plain Python from the same rows, and checks with a fault put in."""

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans import checks
from tambo.plans.build import StarBuild
from tambo.plans.layout import MEASURE_CELLS


@pytest.fixture(scope="module")
def build(spark, sample_dir):
    return StarBuild.for_source(spark, sample_dir)


@pytest.fixture(scope="module")
def clean(build):
    return build.clean.collect()


def rounded(value, places=4):
    return Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_profile_of_the_source(spark, sample_dir, clean):
    litres = [r.total_milk_liters for r in clean]
    assert tuple(jobs.source_profile(spark, sample_dir).first()) == (
        len(clean), len({r.sheep_id for r in clean}), min(r.control_date for r in clean), max(r.control_date for r in clean),
        rounded(sum(litres) / len(litres)), sum(r.has_missing_group_space for r in clean))


def test_numbers_changed_by_four_places(spark, sample_dir, build):
    found = {r.column_name: (r.rounded_values, r.overflow_values) for r in jobs.fixed_point(spark, sample_dir).collect()}
    counts = {name: [0, 0] for name in MEASURE_CELLS}
    for row in build.distinct_raw.select(*MEASURE_CELLS).collect():
        for name in MEASURE_CELLS:
            try:
                number = Decimal((row[name] or "").strip().replace(",", "."))
            except InvalidOperation:
                continue
            if number.is_finite():
                counts[name][0] += number != rounded(number)
                counts[name][1] += abs(rounded(number)) >= 10**6
    assert {name: pair[1] for name, pair in found.items()} == {name: pair[1] for name, pair in counts.items()}
    assert {name: pair[0] for name, pair in found.items()} == {name: pair[0] for name, pair in counts.items()}


def test_small_dimensions_and_their_natural_keys(spark, sample_dir, clean):
    days = ("", "_previous_day")
    pens = sorted({(r.group_space, r.pen_id) for r in clean})
    weather = sorted({(r[f"wind_speed_category{d}"], r[f"precipitation_category{d}"]) for r in clean for d in days})
    lunar = sorted({(r[f"lunar_phase{d}"], r[f"lunar_phase_index{d}"]) for r in clean for d in days})
    found = sorted(map(tuple, jobs.dim_management(spark, sample_dir).collect()))
    assert found == [(n, space, "Unknown" if space == -1 else f"Group space {space}", pen, f"space={space}|pen={pen}")
                     for n, (space, pen) in enumerate(pens, 1)]
    found = sorted(map(tuple, jobs.dim_weather(spark, sample_dir).collect()))
    assert found == [(n, w, p, f"wind={w}|precipitation={p}") for n, (w, p) in enumerate(weather, 1)]
    found = sorted(map(tuple, jobs.dim_lunar(spark, sample_dir).collect()))
    assert found == [(n, phase, index, f"phase={phase}|index={index}") for n, (phase, index) in enumerate(lunar, 1)]
    keys = Counter(r.kind for r in jobs.natural_keys(spark, sample_dir).collect())
    assert keys == {"management": len(pens), "weather": len(weather), "lunar": len(lunar)}


def test_late_rows_of_each_workbook(spark, sample_dir, build, clean):
    starts = {r.source_file: r.period_start for r in build.source.workbooks.collect()}
    days = defaultdict(list)
    for r in clean:
        days[r.source_file].append((starts[r.source_file] - r.control_date).days)
    wanted = {f: (len(d), sum(x > 0 for x in d), max((x for x in d if x > 0), default=None)) for f, d in days.items()}
    assert {r.source_file: tuple(r)[1:] for r in jobs.late_arrivals(spark, sample_dir).collect()} == wanted


def test_findings_per_stage_pen_and_quality(spark, sample_dir, build, clean):
    bands = build.stage_bands.orderBy("stage_order").collect()
    found = {r.stage_label: r for r in jobs.stage_findings(spark, sample_dir).collect()}
    for band in bands:
        rows = [r for r in clean if band.min_days_in_milk <= r.days_in_milk <= (band.max_days_in_milk or 10**6)]
        if rows:
            litres, r = [r.total_milk_liters for r in rows], found.pop(band.stage_label)
            assert (r.observations, r.sheep_count) == (len(rows), len({x.sheep_id for x in rows}))
            assert float(r.avg_milk_liters) == pytest.approx(float(sum(litres) / len(litres)), abs=1e-4)
            assert float(r.median_milk_liters) == pytest.approx(float(statistics.median(litres)), abs=1e-4)
            if len(rows) > 1:
                assert float(r.stddev_milk_liters) == pytest.approx(statistics.stdev(map(float, litres)), abs=1e-4)
    assert not found
    pens = Counter((r.group_space, r.pen_id) for r in clean)
    found = jobs.management_min_support(spark, sample_dir).collect()
    assert sorted(r.observations for r in found) == sorted(n for n in pens.values() if n >= 100)
    means = [r.avg_milk_liters for r in found]
    assert means == sorted(means, reverse=True)
    missing = sum(r.has_missing_group_space for r in clean)
    found = {r.quality_code: r.observations for r in jobs.quality_findings(spark, sample_dir).collect()}
    assert {k: n for k, n in found.items() if n} == {
        k: n for k, n in {"COMPLETE": len(clean) - missing, "MISSING_GROUP_SPACE": missing}.items() if n}


def test_counts_against_expected_ones(spark, sample_dir, clean):
    found = {r.measure: r for r in jobs.expected_counts(spark, sample_dir, {"observations": len(clean), "sheep": 1}).collect()}
    assert found["observations"].passed and not found["sheep"].passed
    assert found["dim_sheep"].passed and found["dim_sheep"].expected is None
    assert found["dim_sheep"].actual == found["sheep"].actual == len({r.sheep_id for r in clean})


def test_repeated_keys_are_counted(build):
    tables = build.star_tables()
    tables["dim_lunar"] = tables["dim_lunar"].unionByName(tables["dim_lunar"].where("lunar_key = 1"))
    pairs = build.lookup.select("sheep_id", F.lit("ONE").alias("animal_code")).limit(2)
    found = {r.check_name: r.duplicate_keys for r in checks.unique_keys(
        build.source.milk_controls, build.lookup, tables, pairs).collect()}
    assert len(found) == 3 + 16
    assert found["dim_lunar.lunar_key"] == found["dim_lunar.lunar_phase+lunar_phase_index"] == found["lookup_code"] == 1
    assert found["lookup_sheep_id"] == build.lookup.where("code_count > 1").count()


def test_views_show_the_star(spark, sample_dir, build):
    tables = build.star_tables()
    counts = {r.view_name: (r.row_count, r.column_count) for r in jobs.publish_marts(spark, sample_dir).collect()}
    views = {"mart_sheep": ("dim_sheep", 3), "mart_control_date": ("dim_date", 14), "mart_lambing_date": ("dim_date", 14),
             "mart_stage": ("dim_lactation_stage", 6), "mart_management": ("dim_management", 7),
             "mart_current_weather": ("dim_weather_condition", 5), "mart_previous_weather": ("dim_weather_condition", 5),
             "mart_current_lunar": ("dim_lunar", 4), "mart_previous_lunar": ("dim_lunar", 4),
             "mart_quality": ("dim_data_quality", 4), "mart_fact": ("fact_milk_control", len(tables["fact_milk_control"].columns) + 7)}
    assert counts == {view: (tables[table].count(), columns) for view, (table, columns) in views.items()}
    for view in views:
        assert len(getattr(jobs, view)(spark, sample_dir).columns) == views[view][1]
    day = jobs.mart_lambing_date(spark, sample_dir).where(F.col("lambing_date") == dt.date(2023, 3, 10)).first()
    assert (day.lambing_date_key, day.lambing_year_month, day.lambing_year_month_sort, day.lambing_day_name) == (
        20230310, "2023-03", 202303, "Friday")
    pen = jobs.mart_management(spark, sample_dir).where("group_space_code <> -1").first()
    assert pen.management_label == f"Group space {pen.group_space_code} | Pen {pen.pen_id}"
    weather = jobs.mart_current_weather(spark, sample_dir).first()
    assert weather.current_weather_category_label == (
        f"Wind category {weather.current_wind_speed_category} | Precipitation category {weather.current_precipitation_category}")
