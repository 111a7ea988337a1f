import os
import shutil

from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.analyses import animal_trend


def test_a_workbook_that_arrives_later_is_built(spark, sample_dir, scratch_dir):
    export = f"{scratch_dir}/export"
    os.mkdir(export)
    for name in ("animal_codes", "sheet_headers", "workbooks", "stage_bands", "quality_codes"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", f"{export}/{name}.parquet")
    rows = spark.read.parquet(f"{sample_dir}/milk_controls.parquet")
    files = sorted(r.source_file for r in jobs.clean_controls(spark, sample_dir).select("source_file").distinct().collect())
    rows.where(F.col("source_file") == files[0]).write.parquet(f"{export}/milk_controls.parquet")
    before = {r.source_file for r in jobs.clean_controls(spark, export).select("source_file").distinct().collect()}
    rows.where(F.col("source_file") == files[1]).write.mode("append").parquet(f"{export}/milk_controls.parquet")
    after = {r.source_file for r in jobs.clean_controls(spark, export).select("source_file").distinct().collect()}
    assert before == {files[0]}
    assert after == set(files[:2])


def test_first_trend_rows_count_every_animal_of_a_shared_code(spark):
    # Thirty animals share one code; the earliest controls belong to the highest keys.
    fact = spark.range(30 * 5).select(
        (F.col("id") % 30).cast("int").alias("sheep_key"), F.lit("f").alias("source_file"),
        (F.lit(1000) - F.col("id") % 30 * 10 + F.floor(F.col("id") / 30)).cast("int").alias("source_row_number"),
        F.lit(20230101).alias("control_date_key"), F.lit(10).alias("days_in_milk"),
        F.lit(1).cast("decimal(10,4)").alias("total_milk_liters"),
    )
    sheep = spark.range(30).select(F.col("id").cast("int").alias("sheep_key"), F.lit("A").alias("animal_code"))
    found = [r.source_row_number for r in animal_trend(fact, sheep, limit=10).collect()]
    assert found == [*range(710, 715), *range(720, 725)]
