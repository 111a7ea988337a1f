"""One memoised build of the star from one export directory.

Every analysis, check and view needs the same clean table and fact. A build
parses the raw cells once and writes the per-row rule verdicts (the typed
clean table), the cleaned lookup, the dimensions and the fact as Parquet
tables, then reads them back. They lie where the warehouse of the same export
keeps its tables, so a refresh publishes them as they are.
Writing cuts the lineage: later jobs plan against a plain Parquet scan (with
column pruning and filter pushdown) instead of the whole cleaning plan, and
a lost executor costs a re-read rather than a re-parse of the raw cells.
"""

from __future__ import annotations

import uuid
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.operators.keys import buckets_in_memory
from tambo.plans import cleaning, star
from tambo.session import join_by_hash, warehouse_dir
from tambo.sources.tables import MilkSource, input_fingerprint
from tambo.sources.workbooks import file_status

_BUILDS: dict[tuple[str, str], tuple[tuple[int, int], "StarBuild"]] = {}
_LOCK = Lock()


class StarBuild:
    """Clean table, dimensions and fact derived from one export directory."""

    def __init__(self, spark: SparkSession, path: str):
        join_by_hash(spark)
        self.spark = spark
        self.path = path
        self.source = MilkSource(spark, path)
        self.warehouse_dir = warehouse_dir(spark, path)
        self.part = f"p{uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as a Parquet table of this build and return the table."""
        path = f"{self.warehouse_dir}/tables/{name}/part={self.part}"
        df.write.mode("errorifexists").parquet(path)
        self.written[name] = self.part
        return self.spark.read.schema(df.schema).parquet(path)

    @classmethod
    def for_source(cls, spark: SparkSession, path: str) -> "StarBuild":
        """The build of the files that lie under ``path`` now; it is made anew when any of them changes."""
        key = (spark.sparkContext.applicationId, path.rstrip("/"))
        inputs = input_fingerprint(spark, path)
        with _LOCK:
            if key not in _BUILDS or _BUILDS[key][0] != inputs:
                _BUILDS[key] = inputs, cls(spark, path)
            return _BUILDS[key][1]

    @cached_property
    def files(self) -> DataFrame:
        return self.materialize(file_status(self.source.workbooks, self.source.sheet_headers), "files")

    @cached_property
    def lookup(self) -> DataFrame:
        return self.materialize(cleaning.clean_lookup(self.source.animal_codes, self.source.workbooks), "lookup")

    @cached_property
    def distinct_raw(self) -> DataFrame:
        """One row per (source_file, sheet_row) with every raw cell."""
        return cleaning.distinct_rows(self.source.milk_controls)

    @cached_property
    def status(self) -> DataFrame:
        raw = cleaning.parsed_cells(self.source.milk_controls)
        distinct = cleaning.distinct_rows(raw, self.materialize(cleaning.repeated_keys(raw), "repeated_keys"))
        return self.materialize(cleaning.observation_status(distinct, self.files, self.lookup), "status")

    @cached_property
    def accepted(self) -> DataFrame:
        return cleaning.accepted(self.status)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_rows(self.status)

    @cached_property
    def clean_with_codes(self) -> DataFrame:
        return cleaning.with_column_types(self.status.where(~cleaning.any_rule_broken())).withColumn(
            "group_space", F.coalesce("group_space", F.lit(-1))
        )

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        clean = self.clean_with_codes
        dims = {
            "dim_sheep": self.materialize(star.dim_sheep(clean), "dim_sheep"),
            "dim_date": self.materialize(star.dim_date(clean), "dim_date"),
        }
        members = self.materialize(star.category_members(clean), "category_members")
        dims["dim_management"] = star.management_from_members(members)
        dims["dim_weather_condition"] = star.weather_from_members(members)
        dims["dim_lunar"] = star.lunar_from_members(members)
        return dims

    @property
    def stage_bands(self) -> DataFrame:
        return self.source.stage_bands

    @property
    def quality_codes(self) -> DataFrame:
        return self.source.quality_codes

    @cached_property
    def resolved(self) -> DataFrame:
        return star.resolved_keys(self.clean, self.dims, self.stage_bands, self.quality_codes)

    @cached_property
    def fact(self) -> DataFrame:
        return self.materialize(star.fact_rows(self.resolved, self.clean), "fact_milk_control")

    def star_tables(self) -> dict[str, DataFrame]:
        """All eight star tables as built (catalogs taken from the source)."""
        tables = dict(self.dims)
        tables["dim_lactation_stage"] = self.stage_bands
        tables["dim_data_quality"] = self.quality_codes
        tables["fact_milk_control"] = self.fact
        return tables

    @classmethod
    def finished(cls, spark: SparkSession, path: str) -> "StarBuild | None":
        """The build of the files under ``path`` if its fact is written already."""
        inputs, build = _BUILDS.get((spark.sparkContext.applicationId, path.rstrip("/")), (None, None))
        done = build and "fact_milk_control" in build.written and inputs == input_fingerprint(spark, path)
        return build if done else None


class DryBuild(StarBuild):
    """The same tables held in memory; use it as a context manager, which lets go of them at the end."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.held: list[DataFrame] = []

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        self.held.append(df.persist())
        df.count()  # like a written table, one that is held fully has a known size for the joins to come
        return df

    def __enter__(self) -> "DryBuild":
        self.buckets = buckets_in_memory()
        self.buckets.__enter__()
        return self

    def __exit__(self, *error: object) -> None:
        self.buckets.__exit__(*error)
        for df in self.held:
            df.unpersist()
