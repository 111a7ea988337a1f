"""Loading and withdrawing workbooks in the published star, without building it anew.

Beside the star, a version holds what the next load needs: every observation row with its verdicts
(``status``), the looked-up animal codes (``lookup``) and the loaded exports (``loaded_workbooks``).
Observation rows and fact rows lie in parts that hold the same workbooks and have the same name.

A change of workbooks touches few parts: those that held earlier exports of them, and those with
animals whose code came, went or changed, as these rows have to be judged again. Touched parts are
written anew; all others stay. Rows and dimension members keep their keys, and new ones get keys that
were never used. When rows leave the fact, dimension members that no row needs leave with them. All of
it is published by one append, so a load stopped at any point leaves the last version, and running it
again loses and doubles nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tambo.plans import checks, cleaning, star
from tambo.plans.layout import FACT_COLUMNS, FACT_ROLES, REBUILT_TABLES, STAR_TABLES
from tambo.plans.rules import FACT
from tambo.plans.warehouse import LAST_KEYS, LAST_KEYS_SCHEMA, AuditFailed, Warehouse
from tambo.sources.tables import MilkSource
from tambo.sources.workbooks import file_status

LOADED = "loaded_workbooks"
MEMBERS = {  # what tells members of a dimension apart, and their key
    "dim_sheep": ("sheep_id", "sheep_key"),
    "dim_management": ("management_natural_key", "management_key"),
    "dim_weather_condition": ("weather_natural_key", "weather_condition_key"),
    "dim_lunar": ("lunar_natural_key", "lunar_key"),
}


def pending_workbooks(warehouse: Warehouse, source: MilkSource, limit: int) -> list[str]:
    """The next ``limit`` exports that the star lacks, in export order; a workbook exported again is one of them."""
    exports = source.workbooks.select("source_file", "exported_at")
    if LOADED in warehouse.contents():
        exports = exports.join(warehouse.table(LOADED), ["source_file", "exported_at"], "left_anti")
    return [r.source_file for r in exports.orderBy("exported_at", "source_file").limit(limit).collect()]


def load_workbooks(warehouse: Warehouse, source: MilkSource, files: list[str]) -> int:
    """Add or replace the observations of ``files``, audit the change and publish it; returns the version."""
    return Change(warehouse, source, files, files).publish()


def withdraw(warehouse: Warehouse, source: MilkSource, source_file: str) -> int:
    """Take a workbook's observations and lookup rows out of the star; returns the version."""
    return Change(warehouse, source, [source_file], []).publish()


def observations(warehouse: Warehouse) -> DataFrame:
    """The observations of the published fact with their animal and date."""
    t = warehouse.star()
    dates = t["dim_date"].select(F.col("date_key").alias("control_date_key"), F.col("full_date").alias("control_date"))
    rows = t[FACT].join(t["dim_sheep"], "sheep_key").join(dates, "control_date_key")
    return rows.select("source_file", F.col("source_row_number").alias("sheet_row"), "milk_control_key", "sheep_id",
                       "control_date", "lactation_stage_key", "data_quality_key", "total_milk_liters")


class Change:
    """One change of the star: the rows of ``gone`` workbooks leave, those of ``new`` ones come."""

    def __init__(self, warehouse: Warehouse, source: MilkSource, gone: list[str], new: list[str]):
        self.warehouse, self.source, self.spark = warehouse, source, warehouse.spark
        self.contents = warehouse.contents()
        self.gone, self.new = (self.spark.createDataFrame([(f,) for f in files], "source_file string")
                               for files in (gone, new))
        self.name = uuid.uuid4().hex
        self.parts: dict[str, str] = {}
        self.schemas: dict[str, StructType] = {}

    def published(self, table: str) -> DataFrame:
        return self.warehouse.read_parts(table, self.contents[table][0])

    def stored(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` written as the table's next and only part."""
        self.parts[table] = self.warehouse.write_part(table, rows)
        return self.warehouse.read_parts(table, [self.parts[table]])

    def with_parts(self, table: str, parts: list[str]) -> DataFrame:
        """Rows of some parts of a table, with the part's name."""
        reader = self.spark.read
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        return reader.parquet(f"{self.warehouse.root}/tables/{table}").where(F.col("part").isin(parts))

    def write_by_part(self, table: str, rows: DataFrame) -> dict[str, int]:
        """Write rows under the part that each names; returns the parts with their row counts."""
        path = f"{self.warehouse.root}/tables/{table}"
        rows.write.mode("append").partitionBy("part").parquet(path)
        self.schemas[table] = rows.schema
        written = self.spark.read.schema(rows.schema).parquet(path).where(F.col("part").endswith(self.name))
        return {r.part: r.n for r in written.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}

    def publish(self) -> int:
        changes = {}
        loaded = self.source.workbooks.select("source_file", "exported_at").join(self.new, "source_file", "left_semi")
        if LOADED in self.contents:
            loaded = self.published(LOADED).join(self.gone, "source_file", "left_anti").unionByName(loaded)
        loaded = self.stored(LOADED, loaded)
        codes = self.source.animal_codes.join(loaded, "source_file", "left_semi")
        lookup = self.stored("lookup", cleaning.clean_lookup(codes, self.source.workbooks))

        touched = self.touched_parts(lookup)
        status = self.write_by_part("status", self.judged_rows(lookup, touched))
        facts = self.write_star(list(status), touched)
        for table, new, old in (("status", status, touched), (FACT, facts, touched)):
            parts, count = self.contents.get(table, ([], 0))
            left = [p for p in parts if p not in old]
            replaced = self.with_parts(table, [p for p in parts if p in old]).count() if len(left) < len(parts) else 0
            changes[table] = left + list(new), count - replaced + sum(new.values())
        for table in (LOADED, "lookup", LAST_KEYS, *MEMBERS, "dim_date"):
            changes[table] = [self.parts[table]], self.warehouse.read_parts(table, [self.parts[table]]).count()
        return self.warehouse.publish(changes)

    def touched_parts(self, lookup: DataFrame) -> list[str]:
        """Parts with rows of the changed workbooks or of animals whose code isn't what it was."""
        if not self.contents.get("status", ([], 0))[0]:
            return []
        rows = self.with_parts("status", self.contents["status"][0]).select("part", "source_file", "sheep_id")
        verdict = F.struct("animal_code", "code_count")
        before = self.published("lookup").select("sheep_id", verdict.alias("before"))
        both = lookup.select("sheep_id", verdict.alias("now")).join(before, "sheep_id", "full")
        changed = both.where(~F.col("now").eqNullSafe(F.col("before"))).select("sheep_id")
        found = rows.join(self.gone, "source_file", "left_semi").select("part").unionByName(
            rows.join(changed, "sheep_id", "left_semi").select("part"))
        return [r.part for r in found.distinct().collect()]

    def judged_rows(self, lookup: DataFrame, touched: list[str]) -> DataFrame:
        """The new workbooks' rows in a part of their own, and touched parts without the workbooks that left."""
        raw = self.source.milk_controls.join(self.new, "source_file", "left_semi")
        distinct = cleaning.distinct_rows(cleaning.parsed_cells(raw))
        files = file_status(self.source.workbooks, self.source.sheet_headers)
        fresh = cleaning.observation_status(distinct, files, lookup)
        fresh = fresh.withColumn("part", F.lit(f"p{uuid.uuid4().hex}-{self.name}"))
        if not touched:
            return fresh
        rest = self.with_parts("status", touched).join(self.gone, "source_file", "left_anti")
        name = F.concat(F.substring_index("part", "-", 1), F.lit(f"-{self.name}"))
        return fresh.unionByName(cleaning.judged_again(rest, lookup).withColumn("part", name))

    def write_star(self, parts: list[str], touched: list[str]) -> dict[str, int]:
        """Write the fact rows of the new status parts and the dimensions they need, and audit both."""
        status = self.with_parts("status", parts)
        clean = cleaning.with_column_types(status.where(~cleaning.any_rule_broken())).withColumn(
            "group_space", F.coalesce("group_space", F.lit(-1)))
        before = self.with_parts(FACT, [p for p in self.contents[FACT][0] if p in touched])
        last = {r.table_name: r.last_key for r in self.published(LAST_KEYS).collect()}
        dims = self.grown_dimensions(clean, last)
        catalogs = {t: self.published(t) for t in ("dim_lactation_stage", "dim_data_quality")}
        rows = star.fact_rows(star.resolved_keys(clean, dims, *catalogs.values()), clean, ("part",))
        known = before.select("source_file", "source_row_number", F.col("milk_control_key").alias("_known"))
        rows = rows.join(known, ["source_file", "source_row_number"], "left")
        key = F.coalesce("_known", F.col("milk_control_key") + last[FACT])
        facts = self.write_by_part(FACT, rows.withColumn("milk_control_key", key).select(*FACT_COLUMNS, "part"))
        last[FACT] += sum(facts.values())
        self.stored(LAST_KEYS, self.spark.createDataFrame(list(last.items()), LAST_KEYS_SCHEMA).coalesce(1))

        written = self.with_parts(FACT, list(facts)).drop("part")
        if before.join(written, ["source_file", "source_row_number"], "left_anti").limit(1).count():
            others = [p for p in self.contents[FACT][0] if p not in touched]
            dims = self.needed_dimensions(self.with_parts(FACT, [*others, *facts]), dims)
        self.audit({**catalogs, **dims, FACT: written})
        return facts

    def grown_dimensions(self, clean: DataFrame, last: dict[str, int]) -> dict[str, DataFrame]:
        """The dimensions with the members of ``clean`` added; animals have their present code. Advances ``last``."""
        before = {t: self.published(t) for t in REBUILT_TABLES if t != FACT}
        members = self.stored("category_members", star.category_members(clean))
        found = {
            "dim_sheep": star.dim_sheep(clean),
            "dim_management": star.management_from_members(members),
            "dim_weather_condition": star.weather_from_members(members),
            "dim_lunar": star.lunar_from_members(members),
        }
        grown = {}
        for table, (name, key) in MEMBERS.items():
            known = before[table].select(name, F.col(key).alias("_known"))
            rows = found[table].join(known, name, "left")
            rows = rows.withColumn(key, F.coalesce("_known", F.col(key) + last[table]).cast("int")).drop("_known")
            gone = before[table].join(found[table], name, "left_anti")
            grown[table] = self.stored(table, gone.unionByName(rows))
            last[table] = max(last[table], grown[table].agg(F.max(key)).first()[0] or 0)
        days = before["dim_date"].select(F.col("full_date").alias("control_date"), F.col("full_date").alias("lambing_date"))
        grown["dim_date"] = self.stored("dim_date", star.dim_date(clean.select("control_date", "lambing_date").unionByName(days)))
        return grown

    def needed_dimensions(self, fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """``dims`` without the members that no row of ``fact`` refers to; all keys are gathered in one pass."""
        roles = [F.struct(F.lit(t).alias("dimension"), F.col(c).cast("bigint").alias("key"))
                 for c, t, _ in FACT_ROLES if t in dims]
        used = self.stored("used_keys", fact.select(F.inline(F.array(*roles))).distinct())
        needed = {}
        for table, (_, key) in MEMBERS.items():
            keys = used.where(F.col("dimension") == table).select(F.col("key").alias("_used"))
            needed[table] = self.stored(table, dims[table].join(keys, F.col(key) == F.col("_used"), "left_semi"))
        dates = used.where(F.col("dimension") == "dim_date").agg(F.min("key").alias("first"), F.max("key").alias("last"))
        within = F.col("date_key").between(F.col("first"), F.col("last"))
        needed["dim_date"] = self.stored("dim_date", dims["dim_date"].join(dates, within, "left_semi"))
        return needed

    def audit(self, tables: dict[str, DataFrame]) -> None:
        """Check the written fact rows and the dimensions before anyone can see them."""
        broken = checks.table_constraints({t: tables[t] for t in STAR_TABLES}).where("violations > 0").limit(10).collect()
        problems = [f"{r.table_name} {r.rule}: {r.violations} rows" for r in broken]
        orphans = checks.orphan_rows(tables[FACT], tables).first().orphan_rows
        problems += [f"{orphans} fact rows with unmatched keys"] * bool(orphans)
        problems += ["fact grain broken"] * (not checks.grain_check(tables[FACT]).first().passed)
        copies = [checks.duplicate_key_count(tables[t], [name], t) for t, (name, _) in MEMBERS.items()]
        repeated = reduce(DataFrame.unionByName, copies).where("duplicate_keys > 0").collect()
        problems += [f"{r.check_name} has repeated members" for r in repeated]
        if problems:
            raise AuditFailed("; ".join(problems))
