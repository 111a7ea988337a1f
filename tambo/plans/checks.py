"""Validation reports over the source and the built star.

Every validator returns a report DataFrame rather than raising; an enforcing
step (:func:`enforce`) fails a run with a bounded list of examples. Row rules
reuse the verdicts computed once in the observation-status table, so a report
is one aggregation over persisted data, never a new pass over raw text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.plans.cleaning import (
    DATE_RULES,
    ROW_RULES,
    balance_difference,
    content_hash,
    date_rule_columns,
    is_missing,
    range_violation,
)
from tambo.plans.layout import (
    FACT_ROLES,
    OBSERVATION_CELLS,
    RANGE_RULES,
    REQUIRED_CELLS,
    STAR_TABLES,
)

EXAMPLE_LIMIT = 10


class ValidationError(RuntimeError):
    """A validation report found violations."""


def enforce(report: DataFrame, failed: Column, describe: str, limit: int = EXAMPLE_LIMIT) -> None:
    """Raise with at most ``limit`` example rows when any row of ``report`` is ``failed``."""
    examples = report.where(failed).limit(limit).collect()
    if examples:
        shown = "; ".join(str(r.asDict()) for r in examples)
        raise ValidationError(f"{describe}: {shown}")


def _unpivot_counts(df: DataFrame, counts: Mapping[str, Column], name: str, value: str) -> DataFrame:
    """One aggregation producing one count per key, returned as (name, value) rows."""
    agg = df.agg(*[F.count_if(c).cast("bigint").alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = F.array(*[F.struct(F.lit(k).alias(name), F.col(f"c{i}").alias(value)) for i, k in enumerate(counts)])
    return agg.select(F.inline(pairs))


def required_values(accepted: DataFrame) -> DataFrame:
    """Per required column: rows of usable files whose parsed value is missing or invalid."""
    return _unpivot_counts(accepted, {c: is_missing(c) for c in REQUIRED_CELLS}, "column_name", "missing")


def range_checks(accepted: DataFrame) -> DataFrame:
    """Per bounded column: values outside its inclusive bounds."""
    return _unpivot_counts(
        accepted, {c: range_violation(c, lo, hi) for c, lo, hi in RANGE_RULES}, "column_name", "violations"
    )


def balance_check(accepted: DataFrame) -> DataFrame:
    """Observations whose total differs from morning plus afternoon by more than 0.01."""
    diff = balance_difference()
    return accepted.where(F.abs(diff) > F.lit("0.01").cast("decimal(10,4)")).select(
        "source_file", "sheet_row", diff.alias("difference")
    )


def date_consistency(accepted: DataFrame) -> DataFrame:
    """One row per observation and broken date rule."""
    rules = date_rule_columns()
    broken = F.filter(
        F.array(*[F.when(rules[r], F.lit(r)) for r in DATE_RULES]), lambda x: x.isNotNull()
    )
    return accepted.select("source_file", "sheet_row", F.explode(broken).alias("rule"))


def lookup_coverage(accepted: DataFrame) -> DataFrame:
    """Observed tags of usable files without exactly one code, with their row counts."""
    missing = F.col("broken_lookup_missing")
    conflict = F.col("broken_lookup_conflict")
    per = (
        accepted.where(missing | conflict)
        .groupBy("sheep_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("observations"), F.max(missing).alias("_missing"))
    )
    return per.select(
        "sheep_id",
        F.when(F.col("_missing"), "missing").otherwise("conflict").alias("problem"),
        "observations",
    ).orderBy("sheep_id")


def duplicate_groups(status: DataFrame, raw: DataFrame, cells: tuple[str, ...] = OBSERVATION_CELLS) -> DataFrame:
    """Groups of observations equal in every raw cell (null equal to null), ignoring their sheet row.

    ``status`` holds one row per (source_file, sheet_row) with the 64-bit
    ``content_hash`` computed during cleaning. Only rows whose hash repeats are
    candidates; their raw cells are read back and compared exactly, so the
    full-width grouping touches just the candidate copies, and a hash
    collision can never merge different rows.
    """
    repeated = status.groupBy("content_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    keys = status.join(repeated.select("content_hash"), "content_hash", "left_semi").select("source_file", "sheet_row")
    candidates = raw.join(keys, ["source_file", "sheet_row"], "left_semi").dropDuplicates(["source_file", "sheet_row"])
    groups = candidates.groupBy(*cells).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min(F.struct("source_file", "sheet_row")).alias("_first"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.sheet_row").cast("int").alias("first_row"),
        "copies",
        (F.col("copies") - 1).alias("surplus"),
    )


def validate_only(status: DataFrame, duplicates: DataFrame, stage_of_days: Column) -> DataFrame:
    """Violations per rule over all distinct rows, without writing anything.

    ``duplicates`` are the duplicate groups among rows of usable files (their
    surplus copies break the rule); ``stage_of_days`` maps days in milk to a
    stage key through the catalog.
    """
    usable = ~F.col("broken_file_sheets") & ~F.col("broken_header_mismatch")
    counts = {
        "file_sheets": F.col("broken_file_sheets"),
        "header_mismatch": F.col("broken_header_mismatch"),
    }
    for r in ROW_RULES[2:]:
        counts[r] = usable & F.col(f"broken_{r}")
    counts["stage_unmatched"] = usable & F.col("days_in_milk").isNotNull() & stage_of_days.isNull()
    report = _unpivot_counts(status, counts, "rule", "violations")
    dup = duplicates.agg(F.coalesce(F.sum("surplus"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("duplicate_rows").alias("rule"), "violations"
    )
    order = ["file_sheets", "header_mismatch", "invalid_cells", "required_values", "duplicate_rows",
             "lookup_missing", "lookup_conflict", "balance", "date_consistency", "range", "constraints",
             "stage_unmatched"]
    pos = F.array_position(F.array(*[F.lit(r) for r in order]), F.col("rule"))
    return (
        report.unionByName(dup)
        .select("rule", "violations", (F.col("violations") == 0).alias("passed"))
        .orderBy(pos)
    )


def source_profile(clean: DataFrame) -> DataFrame:
    from tambo.functions.numeric import exact_mean

    agg = clean.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("sheep_id").alias("_sheep"),
        F.min("control_date").alias("first_control_date"),
        F.max("control_date").alias("last_control_date"),
        F.sum("total_milk_liters").alias("_sum"),
        F.count_if("has_missing_group_space").alias("_missing"),
    )
    return agg.select(
        F.col("_n").cast("bigint").alias("observations"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        "first_control_date",
        "last_control_date",
        exact_mean("_sum", "_n", 4, 4, "decimal(14,4)").alias("avg_milk_liters"),
        F.col("_missing").cast("bigint").alias("missing_group_space"),
    )


def late_arrivals(clean: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per workbook with clean rows: rows whose control date precedes the workbook's period."""
    periods = workbooks.select("source_file", "period_start")
    rows = clean.select("source_file", "control_date").join(periods, "source_file", "inner")
    late = F.col("control_date") < F.col("period_start")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.datediff("period_start", "control_date"))).cast("int").alias("max_days_late"),
    )


def expected_counts(actual: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """Actual counts (one single-row DataFrame per measure) against optional expected values."""
    expected = dict(expected or {})
    parts = None
    for name, df in actual.items():
        exp = expected.get(name)
        row = df.select(
            F.lit(name).alias("measure"),
            F.col("actual").cast("bigint").alias("actual"),
            F.lit(exp).cast("bigint").alias("expected"),
        )
        parts = row if parts is None else parts.unionByName(row)
    return parts.withColumn("passed", F.col("expected").isNull() | (F.col("expected") == F.col("actual")))


def duplicate_key_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Key values (nulls excluded) that occur more than once."""
    non_null = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    dup = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys")).select(
        F.lit(name).alias("check_name"), "duplicate_keys"
    )


STAR_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "dim_sheep": (("sheep_key",), ("sheep_id",), ("animal_code",)),
    "dim_date": (("date_key",), ("full_date",)),
    "dim_lactation_stage": (("lactation_stage_key",), ("stage_code",)),
    "dim_management": (("management_key",), ("group_space_code", "pen_id"), ("management_natural_key",)),
    "dim_weather_condition": (
        ("weather_condition_key",),
        ("wind_speed_category", "precipitation_category"),
        ("weather_natural_key",),
    ),
    "dim_lunar": (("lunar_key",), ("lunar_phase", "lunar_phase_index"), ("lunar_natural_key",)),
    "dim_data_quality": (("data_quality_key",), ("quality_code",)),
    "fact_milk_control": (("milk_control_key",), ("source_file", "source_row_number")),
}


def unique_keys(raw: DataFrame, lookup: DataFrame, tables: Mapping[str, DataFrame],
                lookup_pairs: DataFrame) -> DataFrame:
    """Duplicate counts for source identity, lookup tags and codes, and every star key.

    A source row identity is duplicated when its rows differ in content; the
    contents are compared through a 64-bit hash per row, so the check is a
    fixed-width aggregation rather than a shuffle of whole rows.
    """
    source_row = (
        raw.select("source_file", "sheet_row", content_hash().alias("_h"))
        .groupBy("source_file", "sheet_row")
        .agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
        .select(F.lit("source_row").alias("check_name"), "duplicate_keys")
    )
    lookup_tags = lookup.where(F.col("code_count") > 1).agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys")
    ).select(F.lit("lookup_sheep_id").alias("check_name"), "duplicate_keys")
    shared_codes = (
        lookup_pairs.groupBy("animal_code")
        .agg(F.count(F.lit(1)).alias("_tags"))
        .where(F.col("_tags") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
        .select(F.lit("lookup_code").alias("check_name"), "duplicate_keys")
    )
    parts = [source_row, lookup_tags, shared_codes]
    for table in STAR_TABLES:
        for keys in STAR_KEYS[table][:2]:  # primary and natural key; the rest are other names of the latter
            parts.append(duplicate_key_count(tables[table], list(keys), f"{table}.{'+'.join(keys)}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicate_keys") == 0)


# Star-table constraints ---------------------------------------------------------------------


def _non_blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != F.lit(""))


def table_rules(table: str, columns: list[str]) -> dict[str, Column]:
    """Named predicates that every row of ``table`` must satisfy."""
    rules: dict[str, Column] = {}
    for c in columns:
        if c != "max_days_in_milk":
            rules[f"not_null:{c}"] = F.col(c).isNotNull()
    if table == "dim_sheep":
        rules["sheep_id_positive"] = F.col("sheep_id") > 0
        rules["animal_code_non_blank"] = _non_blank("animal_code")
        rules["animal_code_max_20"] = F.length("animal_code") <= 20
    elif table == "dim_date":
        rules["year_range"] = F.col("year").between(1900, 2100)
        rules["quarter_range"] = F.col("quarter").between(1, 4)
        rules["month_range"] = F.col("month").between(1, 12)
        rules["week_range"] = F.col("week_of_year").between(1, 53)
        rules["day_of_month_range"] = F.col("day_of_month").between(1, 31)
        rules["day_of_year_range"] = F.col("day_of_year").between(1, 366)
        rules["day_of_week_range"] = F.col("day_of_week").between(1, 7)
        rules["date_key_matches"] = F.col("date_key") == (
            F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")
        )
        rules["month_name_non_blank"] = _non_blank("month_name")
        rules["day_name_non_blank"] = _non_blank("day_name")
    elif table == "dim_lactation_stage":
        rules["min_days_non_negative"] = F.col("min_days_in_milk") >= 0
        rules["max_not_below_min"] = F.col("max_days_in_milk").isNull() | (
            F.col("max_days_in_milk") >= F.col("min_days_in_milk")
        )
        rules["stage_order_positive"] = F.col("stage_order") > 0
        rules["stage_code_non_blank"] = _non_blank("stage_code")
        rules["stage_label_non_blank"] = _non_blank("stage_label")
    elif table == "dim_management":
        rules["group_space_at_least_minus_one"] = F.col("group_space_code") >= -1
        rules["pen_id_positive"] = F.col("pen_id") > 0
        rules["group_space_label_non_blank"] = _non_blank("group_space_label")
        rules["natural_key_non_blank"] = _non_blank("management_natural_key")
    elif table == "dim_weather_condition":
        rules["wind_category_non_negative"] = F.col("wind_speed_category") >= 0
        rules["precipitation_category_non_negative"] = F.col("precipitation_category") >= 0
        rules["natural_key_non_blank"] = _non_blank("weather_natural_key")
    elif table == "dim_lunar":
        rules["lunar_index_range"] = F.col("lunar_phase_index").between(-31, 31)
        rules["lunar_phase_non_blank"] = _non_blank("lunar_phase")
        rules["natural_key_non_blank"] = _non_blank("lunar_natural_key")
    elif table == "dim_data_quality":
        rules["quality_code_non_blank"] = _non_blank("quality_code")
        rules["quality_label_non_blank"] = _non_blank("quality_label")
    elif table == "fact_milk_control":
        rules["source_row_at_least_2"] = F.col("source_row_number") >= 2
        rules["litre_balance"] = F.abs(balance_difference()) <= F.lit("0.01").cast("decimal(10,4)")
        for c, lo, hi in RANGE_RULES:
            if c in columns:
                rules[f"range:{c}"] = ~range_violation(c, lo, hi)
    return rules


def table_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, rule): rows failing the rule (a null verdict counts as failing)."""
    parts = []
    for table in STAR_TABLES:
        df = tables[table]
        rules = table_rules(table, df.columns)
        counts = {name: ~F.coalesce(pred, F.lit(False)) for name, pred in rules.items()}
        parts.append(_unpivot_counts(df, counts, "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fact audits ----------------------------------------------------------------------------------


def _role_matches(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The fact with one boolean per foreign-key role telling whether its key is found."""
    out = fact
    for column, table, key in FACT_ROLES:
        keys = tables[table].select(F.col(key).alias(f"_m_{column}")).distinct().withColumn(
            f"_ok_{column}", F.lit(True)
        )
        out = out.join(keys, out[column] == keys[f"_m_{column}"], "left").drop(f"_m_{column}")
    return out


def orphans_by_key(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    matched = _role_matches(fact, tables)
    counts = {column: F.col(f"_ok_{column}").isNull() for column, _, _ in FACT_ROLES}
    return _unpivot_counts(matched, counts, "role", "orphan_rows")


def orphan_rows(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    matched = _role_matches(fact, tables)
    any_missing = None
    for column, _, _ in FACT_ROLES:
        miss = F.col(f"_ok_{column}").isNull()
        any_missing = miss if any_missing is None else any_missing | miss
    return matched.agg(F.count_if(any_missing).cast("bigint").alias("orphan_rows"))


def grain_check(fact: DataFrame) -> DataFrame:
    agg = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.count_distinct("milk_control_key").cast("bigint").alias("unique_fact_keys"),
        F.count_distinct("source_file", "source_row_number").cast("bigint").alias("unique_source_rows"),
    )
    return agg.withColumn(
        "passed",
        (F.col("fact_rows") == F.col("unique_fact_keys")) & (F.col("fact_rows") == F.col("unique_source_rows")),
    )
