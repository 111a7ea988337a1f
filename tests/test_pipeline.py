import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans import analyses
from tambo.plans.build import StarBuild


@pytest.fixture(scope="module")
def build(spark, sample_dir):
    b = StarBuild.for_source(spark, sample_dir)
    b.fact
    return b


@pytest.fixture(scope="module")
def star_duckdb(build):
    con = duckdb.connect()
    fact = f"{build.warehouse_dir}/tables/fact_milk_control/part={build.part}"
    con.execute(f"CREATE VIEW fact_milk_control AS SELECT * FROM read_parquet('{fact}/*.parquet')")
    con.execute(f"CREATE VIEW dim_lactation_stage AS SELECT * FROM read_parquet('{build.path}/stage_bands.parquet')")
    con.execute(f"CREATE VIEW dim_data_quality AS SELECT * FROM read_parquet('{build.path}/quality_codes.parquet')")
    for name in ("dim_date", "dim_management", "dim_sheep"):
        con.register(name, build.dims[name].toPandas())
    return con


def _same(rows_a, rows_b, rel=1e-9):
    assert len(rows_a) == len(rows_b)
    for a, b in zip(rows_a, rows_b):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
            else:
                assert x == y, (a, b)


def test_fact_keeps_every_clean_row(build):
    assert build.fact.count() == build.clean.count() > 0


def test_star_invariants(spark, sample_dir, build):
    assert jobs.stage_mismatches(spark, sample_dir).first()["stage_mismatches"] == 0
    assert jobs.grain_check(spark, sample_dir).first()["passed"]
    assert jobs.orphan_rows(spark, sample_dir).first()["orphan_rows"] == 0
    bad = jobs.table_constraints(spark, sample_dir).where("violations > 0").collect()
    assert bad == []
    keys = [r.milk_control_key for r in build.fact.select("milk_control_key").orderBy("milk_control_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_rejected_and_clean_rows_partition_the_source(spark, sample_dir, build):
    distinct = build.distinct_raw.count()
    rejected = jobs.quarantine_report(spark, sample_dir).count()
    assert rejected + build.clean.count() == distinct


def test_stage_summary_matches_reference_sql(spark, sample_dir, star_duckdb):
    mine = [tuple(r) for r in jobs.stage_summary(spark, sample_dir).collect()]
    ref = star_duckdb.execute(analyses.STAGE_SUMMARY_SQL).fetchall()
    _same(mine, ref)


def test_global_kpis_match_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.global_kpis(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.GLOBAL_KPIS_SQL).fetchall())


def test_thi_quartiles_match_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.thi_quartiles(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.THI_QUARTILES_SQL).fetchall(), rel=1e-7)


def test_daily_summary_matches_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.daily_summary(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.DAILY_SUMMARY_SQL).fetchall())


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_management_ranking_matches_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.management_ranking(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.MANAGEMENT_RANKING_SQL).fetchall())


def test_time_rollup_matches_reference_sql(spark, sample_dir, star_duckdb):
    _same(_sorted(jobs.time_rollup(spark, sample_dir).collect()),
          _sorted(star_duckdb.execute(analyses.TIME_ROLLUP_SQL).fetchall()))


def test_observations_per_animal_match_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.observations_per_animal(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.OBSERVATIONS_PER_ANIMAL_SQL).fetchall())


def test_quality_distribution_matches_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.quality_distribution(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.QUALITY_DISTRIBUTION_SQL).fetchall())


def test_animal_trend_matches_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.animal_trend(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.ANIMAL_TREND_SQL).fetchall())
    _same(_sorted(jobs.animal_trend_full(spark, sample_dir).collect()),
          _sorted(star_duckdb.execute(analyses.ANIMAL_TREND_FULL_SQL).fetchall()))


def test_correlations_match_reference_sql(spark, sample_dir, star_duckdb):
    _same([tuple(r) for r in jobs.weather_correlations(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.WEATHER_CORRELATIONS_SQL).fetchall(), rel=1e-7)
    _same([tuple(r) for r in jobs.previous_weather_correlations(spark, sample_dir).collect()],
          star_duckdb.execute(analyses.PREVIOUS_WEATHER_CORRELATIONS_SQL).fetchall(), rel=1e-7)


def test_time_rollup_levels_sum_to_total(spark, sample_dir):
    df = jobs.time_rollup(spark, sample_dir)
    totals = {r.aggregation_level: r.n for r in df.groupBy("aggregation_level").agg(F.sum("observation_count").alias("n")).collect()}
    assert totals["DAY"] == totals["WEEK"] == totals["MONTH"] == totals["TOTAL"]


def test_odd_rows_flow_through(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd sample")
    b = StarBuild.for_source(spark, odd)
    assert b.fact.count() == b.clean.count()
    assert jobs.stage_mismatches(spark, odd).first()["stage_mismatches"] == 0
    report = {r.rule: r.violations for r in jobs.validate_only(spark, odd).collect()}
    assert len(report) == 12
