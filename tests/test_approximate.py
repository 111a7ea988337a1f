import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.build import StarBuild


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    return StarBuild.for_source(spark, sample_dir).fact


def test_quantiles_are_data_values_within_one_percent_rank(spark, sample_dir, fact):
    per_stage = {}
    for r in fact.select("lactation_stage_key", "total_milk_liters").collect():
        per_stage.setdefault(r.lactation_stage_key, []).append(r.total_milk_liters)
    for row in jobs.approx_stage_quantiles(spark, sample_dir).collect():
        values = sorted(per_stage[row.lactation_stage_key])
        n = len(values)
        assert row.observation_count == n
        for p, got in ((0.25, row.q25_milk_liters), (0.5, row.q50_milk_liters), (0.75, row.q75_milk_liters)):
            assert got in values
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_distinct_animal_estimates_are_close(spark, sample_dir, fact):
    exact = {
        r.control_date_key: r.n
        for r in fact.groupBy("control_date_key").agg(F.count_distinct("sheep_key").alias("n")).collect()
    }
    rows = jobs.approx_daily_animals(spark, sample_dir).collect()
    errors = []
    for r in rows:
        key = r.control_date.year * 10000 + r.control_date.month * 100 + r.control_date.day
        errors.append(abs(r.approx_sheep_count - exact[key]) / exact[key])
    assert len(rows) == len(exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_curve_fit_matches_least_squares(spark, sample_dir, fact):
    rows = fact.where("total_milk_liters > 0 AND days_in_milk > 0").select("days_in_milk", "total_milk_liters").collect()
    t = np.array([float(r.days_in_milk) for r in rows])
    y = np.log([float(r.total_milk_liters) for r in rows])
    design = np.column_stack([np.ones_like(t), np.log(t), -t])
    (ln_a, b, c), *_ = np.linalg.lstsq(design, y, rcond=None)
    got = jobs.lactation_curve_fit(spark, sample_dir).first()
    assert got.rows_used == len(rows)
    assert got.a == pytest.approx(math.exp(ln_a), rel=1e-6)
    assert got.b == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert got.c == pytest.approx(c, rel=1e-6, abs=1e-9)
