"""Raw tables of a milk-recording export, read with declared schemas.

A herd recorder exports one workbook per four-week period. Each export lands
as rows of five tables (observation cells, lookup cells, header cells, a
workbook list) plus two fixed catalogs. Types are declared here and applied
on read; nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.plans.layout import OBSERVATION_CELLS

SOURCE_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "milk_controls": (("source_file", "string"), ("sheet_row", "int"))
    + tuple((c, "string") for c in OBSERVATION_CELLS),
    "animal_codes": (
        ("source_file", "string"),
        ("sheep_id", "string"),
        ("animal_code", "string"),
        ("breed", "string"),
        ("remarks", "string"),
    ),
    "sheet_headers": (
        ("source_file", "string"),
        ("sheet_name", "string"),
        ("position", "int"),
        ("header_text", "string"),
    ),
    "workbooks": (
        ("source_file", "string"),
        ("exported_at", "timestamp"),
        ("period_start", "date"),
        ("period_end", "date"),
        ("sheet_names", "array<string>"),
        ("file_bytes", "bigint"),
    ),
    "stage_bands": (
        ("lactation_stage_key", "smallint"),
        ("stage_code", "string"),
        ("stage_label", "string"),
        ("min_days_in_milk", "int"),
        ("max_days_in_milk", "int"),
        ("stage_order", "smallint"),
    ),
    "quality_codes": (
        ("data_quality_key", "smallint"),
        ("quality_code", "string"),
        ("quality_label", "string"),
        ("has_missing_group_space", "boolean"),
    ),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from ``path/name.parquet`` with its declared column types."""
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SOURCE_SCHEMAS[name]])


def input_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of input files and a hash of their paths, sizes and times; no content is read."""
    files = spark.read.format("binaryFile").load([f"{path.rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS])
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return found[0], found[1] or 0


@dataclass
class MilkSource:
    """The export tables found under one directory."""

    spark: SparkSession
    path: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    @property
    def milk_controls(self) -> DataFrame:
        return self.table("milk_controls")

    @property
    def animal_codes(self) -> DataFrame:
        return self.table("animal_codes")

    @property
    def sheet_headers(self) -> DataFrame:
        return self.table("sheet_headers")

    @property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks")

    @property
    def stage_bands(self) -> DataFrame:
        return self.table("stage_bands")

    @property
    def quality_codes(self) -> DataFrame:
        return self.table("quality_codes")
