"""Physical-plan properties that matter at scale."""

import re

from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans import cleaning
from tambo.plans.layout import OBSERVATION_CELLS

PLANNED_JOBS = [
    "stage_summary", "time_rollup", "thi_quartiles", "management_ranking", "animal_trend_full",
    "global_kpis", "daily_summary", "weather_correlations", "observations_per_animal",
    "validate_only", "quarantine_report", "header_contract", "clean_lookup", "duplicate_rows",
    "unique_keys", "table_constraints", "mart_fact", "coerce_numeric", "source_row_number",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_job_plans(spark, sample_dir):
    for name in PLANNED_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sample_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_flagship_reads_only_the_columns_it_needs(spark, sample_dir):
    jobs.stage_summary(spark, sample_dir).collect()
    plan = _plan(jobs.stage_summary(spark, sample_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact_schema = [s for s in schemas if "total_milk_liters" in s]
    assert fact_schema, plan
    assert all(len(re.findall(r"(?:^|,)(\w+):", s)) <= 3 for s in fact_schema), fact_schema


def test_dense_keys_do_not_sort_rows_in_one_task(spark, sample_dir):
    # Only small per-bucket count tables may be windowed without a partition.
    plan = jobs.build_fact(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" not in plan


def test_cleaning_sorts_only_rows_that_repeat(spark):
    keys = [("a", 2), ("a", 2), ("a", 3), ("b", 2), (None, 4), (None, 4)]
    raw = spark.createDataFrame(keys, "source_file string, sheet_row int").select("*", *[F.lit("7").alias(c) for c in OBSERVATION_CELLS])
    repeated = cleaning.repeated_keys(raw).persist()
    assert repeated.count() == 2
    distinct = cleaning.distinct_rows(raw, repeated)
    found = distinct.select("source_file", "sheet_row").collect()
    assert sorted(map(tuple, found), key=str) == sorted(set(keys), key=str)
    files = spark.createDataFrame([("a", True, True)], "source_file string, has_sheets boolean, header_ok boolean")
    lookup = spark.createDataFrame([(7, "E7", 1)], "sheep_id bigint, animal_code string, code_count int")
    status = cleaning.observation_status(distinct, F.broadcast(files), lookup)
    plan = _plan(status)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Window [") == plan.count("Sort [")
    assert {r.animal_code for r in status.collect()} == {"E7"}
    repeated.unpersist()
