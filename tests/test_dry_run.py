import os
import shutil

from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.build import StarBuild
from tambo.session import work_root


def files(spark):
    root = work_root(spark)
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_a_dry_run_writes_nothing_and_reports_the_same(spark, sample_dir, scratch_dir):
    export = f"{scratch_dir}/export"
    os.mkdir(export)
    for name in ("animal_codes", "sheet_headers", "workbooks", "stage_bands", "quality_codes"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", f"{export}/{name}.parquet")
    rows = spark.read.parquet(f"{sample_dir}/milk_controls.parquet")
    blank = F.when(F.col("sheet_row") % 50 == 7, " \t").otherwise(F.col("lunar_phase"))  # made up for this test
    rows.withColumn("lunar_phase", blank).write.parquet(f"{export}/milk_controls.parquet")
    before = files(spark)
    dry = {r.rule: r.violations for r in jobs.validate_only(spark, export).collect()}
    assert files(spark) == before
    build = StarBuild.for_source(spark, export)
    assert build.fact.count() == build.clean.count() > 0
    assert {r.rule: r.violations for r in jobs.validate_only(spark, export).collect()} == dry
    assert dry["constraints"] >= build.accepted.where("sheet_row % 50 = 7").count() > 0
    missing = {r.column_name: r.missing for r in jobs.required_values(spark, export).collect()}
    assert missing["lunar_phase"] == build.accepted.where("lunar_phase IS NULL AND sheet_row % 50 <> 7").count()
    rules = {r.rule for r in jobs.quarantine_report(spark, export).where("sheet_row % 50 = 7").select("rule").distinct().collect()}
    assert "constraints" in rules


def test_all_cells_are_renamed(spark, sample_dir):
    found = jobs.positional_rename(spark, sample_dir)
    raw = spark.read.parquet(f"{sample_dir}/milk_controls.parquet")
    assert len(found.columns) == 59 and len(set(found.columns)) == 59
    assert found.columns[38] == "max_temp_time_previous_day_source"
    passing = StarBuild.for_source(spark, sample_dir).files.where("header_ok").select("source_file")
    wanted = raw.join(passing, "source_file", "left_semi").select(*raw.columns).toDF(*found.columns)
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
