from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tambo.functions.numeric import guarded_corr, rounded_ratio
from tambo.functions.stage import stage_key
from tambo.plans.cleaning import balance_difference, range_violation
from tambo.plans.layout import EXPECTED_HEADERS
from tambo.plans.star import stage_of
from tambo.sources.headers import header_mismatches


def test_balance_tolerance_in_exact_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("0.50"), Decimal("0.50"), Decimal("1.01")), (Decimal("0.50"), Decimal("0.50"), Decimal("1.0101"))],
        "morning_milking_liters decimal(10,4), afternoon_milking_liters decimal(10,4), total_milk_liters decimal(10,4)",
    )
    out = df.select((F.abs(balance_difference()) > F.lit(Decimal("0.01"))).alias("fails")).collect()
    assert [r.fails for r in out] == [False, True]


def test_inclusive_ranges(spark):
    df = spark.createDataFrame([(0.0, 360.0), (100.0, 361.0), (100.01, 0.0)], "h double, d double")
    out = df.select(range_violation("h", 0, 100).alias("h"), range_violation("d", 0, 360).alias("d")).collect()
    assert [(r.h, r.d) for r in out] == [(False, False), (False, True), (True, False)]


def test_stage_function_and_band_join_agree(spark, sample_dir):
    bands = spark.read.parquet(f"{sample_dir}/stage_bands.parquet")
    df = spark.createDataFrame([(0,), (30,), (31,), (365,), (366,), (None,)], "d int")
    out = df.select(stage_key("d").alias("f"), stage_of(bands, F.col("d")).alias("j")).collect()
    assert [r.f for r in out] == [1, 1, 2, 7, 8, None]
    assert [r.j for r in out] == [1, 1, 2, 7, 8, None]


def test_stage_function_rejects_negative_days(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([(-1,)], "d int").select(stage_key("d")).collect()


def test_rounded_ratio_is_half_up_and_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 3), (0, 0)], "n long, d long")
    out = df.select(rounded_ratio(F.col("n"), F.col("d"), 2, "decimal(10,2)").alias("q")).collect()
    assert [r.q for r in out] == [Decimal("0.13"), Decimal("-0.13"), Decimal("1.67"), None]


def test_correlation_is_null_for_constant_side(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 1.0, 3.0), (2, 1.0, 1.0), (2, 2.0, 2.0)], "g int, x double, y double")
    out = {r.g: r.c for r in df.groupBy("g").agg(guarded_corr("x", "y").alias("c")).collect()}
    assert out[1] is None and out[2] == pytest.approx(1.0)


def test_header_contract_folding(spark):
    rows = [("ok", "Hoja1", i + 1, h) for i, h in enumerate(EXPECTED_HEADERS)]
    variant = list(EXPECTED_HEADERS)
    variant[0] = "No de Oveja"
    variant[5] = variant[5].strip()
    rows += [("fold", "Hoja1", i + 1, h) for i, h in enumerate(variant)]
    degree = [h.replace("º", "°") if i == 11 else h for i, h in enumerate(EXPECTED_HEADERS)]
    rows += [("degree", "Hoja1", i + 1, h) for i, h in enumerate(degree)]
    rows += [("short", "Hoja1", i + 1, h) for i, h in enumerate(EXPECTED_HEADERS[:56])]
    df = spark.createDataFrame(rows, "source_file string, sheet_name string, position int, header_text string")
    out = sorted((r.source_file, r.position) for r in header_mismatches(df).collect())
    assert out == [("degree", 12), ("short", 57)]


def test_stage_function_for_sql_users(spark):
    from tambo.functions.stage import register_stage_function

    register_stage_function(spark, "stage_of_days")
    got = spark.sql("SELECT stage_of_days(d) AS k FROM VALUES (0), (30), (31), (365), (366), (NULL) AS t(d)").collect()
    assert [r.k for r in got] == [1, 1, 2, 7, 8, None]


def test_enforce_fails_with_bounded_examples(spark):
    from tambo.plans.checks import ValidationError, enforce

    report = spark.range(50).withColumn("bad", F.col("id") % 2 == 0)
    enforce(report, F.lit(False), "nothing fails")
    with pytest.raises(ValidationError) as err:
        enforce(report, F.col("bad"), "even ids", limit=3)
    assert str(err.value).count("'id'") == 3
