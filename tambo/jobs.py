"""Runnable jobs: each takes a SparkSession and an export directory.

An export directory holds the raw tables of a herd's milk recording
(``milk_controls``, ``animal_codes``, ``sheet_headers``, ``workbooks``) and the
two fixed catalogs (``stage_bands``, ``quality_codes``) as Parquet. Every job
returns a DataFrame; nothing is collected. Jobs over the same directory in
one session share one memoised build of the clean table and the star.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.calendar import date_key as date_key_of
from tambo.functions.stage import stage_key
from tambo.plans import analyses, cells, checks, cleaning, effects, forecast, history, star, station, yields
from tambo.plans.build import DryBuild, StarBuild
from tambo.plans.catalog import data_dictionary
from tambo.plans.incremental import LOADED, load_workbooks, observations, pending_workbooks, withdraw
from tambo.plans.layout import OBSERVATION_CELLS, STAR_TABLES, cell_name
from tambo.plans.marts import MART_VIEWS, mart_frames
from tambo.plans.warehouse import Warehouse
from tambo.plans.warehouse import reconcile_load as reconcile_load_report
from tambo.session import source_digest, warehouse_dir
from tambo.sources.headers import header_mismatches
from tambo.sources.workbooks import ingest_report


def _build(spark: SparkSession, source_dir: str) -> StarBuild:
    return StarBuild.for_source(spark, source_dir)


# Analyses -------------------------------------------------------------------------------


def stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yield statistics per lactation stage, ranked by mean yield."""
    b = _build(spark, source_dir)
    return analyses.stage_summary(b.fact, b.stage_bands)


def stage_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stage: rows, animals, mean, median and deviation of yield, in stage order."""
    return analyses.stage_findings(stage_summary(spark, source_dir))


def stage_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose stored stage differs from the fixed-bound stage function."""
    return analyses.stage_mismatches(_build(spark, source_dir).fact)


def animal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 200 rows of the per-animal trend (animals with five or more controls)."""
    b = _build(spark, source_dir)
    return analyses.animal_trend(b.fact, b.dims["dim_sheep"])


def animal_trend_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-animal trend over every qualifying animal and control."""
    b = _build(spark, source_dir)
    return analyses.animal_trend_full(b.fact, b.dims["dim_sheep"])


def time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yield by control day, ISO week, month and overall."""
    b = _build(spark, source_dir)
    return analyses.time_rollup(b.fact, b.dims["dim_date"])


def thi_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four equal-count THI groups with yield statistics and correlation."""
    return analyses.thi_quartiles(_build(spark, source_dir).fact)


def stage_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yield per lactation stage and THI quartile, to tell the effect of stage from that of heat."""
    b = _build(spark, source_dir)
    return analyses.stage_weather_summary(b.fact, b.stage_bands)


def pen_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean yield per pen with its change from the week before."""
    b = _build(spark, source_dir)
    return analyses.pen_trend(b.fact, b.dims["dim_management"], b.dims["dim_date"])


def management_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Management groups ranked by mean yield against the overall mean."""
    b = _build(spark, source_dir)
    return analyses.management_ranking(b.fact, b.dims["dim_management"])


def management_min_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Management groups with at least 100 observations, by rounded mean yield."""
    return analyses.management_min_support(management_ranking(spark, source_dir))


def quality_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of fact rows per data-quality code."""
    b = _build(spark, source_dir)
    return analyses.quality_distribution(b.fact, b.quality_codes)


def quality_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share per data-quality code."""
    return analyses.quality_findings(quality_distribution(spark, source_dir))


def global_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline yield figures over the whole fact."""
    return analyses.global_kpis(_build(spark, source_dir).fact)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per control day: rows, animals and mean yield."""
    return analyses.daily_summary(_build(spark, source_dir).fact)


def daily_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five highest and five lowest control days by mean yield."""
    return analyses.daily_extremes(daily_summary(spark, source_dir))


def weather_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of yield with same-day weather."""
    return analyses.correlations(_build(spark, source_dir).fact, analyses.SAME_DAY_CORRELATIONS)


def previous_weather_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of yield with the previous day's weather."""
    return analyses.correlations(_build(spark, source_dir).fact, analyses.PREVIOUS_DAY_CORRELATIONS)


def observations_per_animal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of the number of controls per animal."""
    return analyses.observations_per_animal(_build(spark, source_dir).fact)


def lactation_yields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated litres per animal and lactation, by which animals are kept or culled."""
    b = _build(spark, source_dir)
    return yields.lactation_yields(b.fact, b.dims["dim_sheep"])


def management_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group spaces and pens compared at equal lactation stage."""
    b = _build(spark, source_dir)
    return yields.management_adjusted(b.fact, b.dims["dim_management"])


def yield_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Controls far from what the animal's earlier controls foretell, to check animal or record."""
    b = _build(spark, source_dir)
    return yields.yield_alerts(b.fact, b.dims["dim_sheep"])


def yield_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How stage, pen and heat each change yield with the others held fixed, repeated controls allowed for."""
    return effects.yield_effects(_build(spark, source_dir).fact)


def yield_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected litres of the last 28 days' controls from earlier ones, to plan deliveries and judge the forecasts."""
    return forecast.yield_forecast(_build(spark, source_dir).fact)


def daily_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each control day's figures after every workbook that changed them, to explain why an old report differs."""
    b = _build(spark, source_dir)
    return history.daily_restatements(b.fact, b.source.workbooks)


def animal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of an animal's code and breed, to read old figures with the attributes valid then."""
    source = _build(spark, source_dir).source
    return history.animal_history(source.animal_codes, source.workbooks)


def station_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weather record per day, so that rain and radiation can be summed over time."""
    return station.station_weather(_build(spark, source_dir).clean)


# Sources and cleaning ----------------------------------------------------------------------


def ingest_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook: both sheets present, observation and lookup rows, and a status."""
    src = _build(spark, source_dir).source
    return ingest_report(src.workbooks, src.milk_controls, src.animal_codes)


def header_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation-sheet header cells that differ from the 57 expected headers."""
    return header_mismatches(_build(spark, source_dir).source.sheet_headers)


def positional_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation rows of files whose headers pass, with all 57 cells under canonical names, texts as given."""
    b = _build(spark, source_dir)
    ok = b.files.where("header_ok").select("source_file")
    rows = b.source.milk_controls.join(ok, "source_file", "left_semi")
    return rows.select("source_file", "sheet_row", *[F.col(c).alias(cell_name(c)) for c in OBSERVATION_CELLS])


def source_row_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage of every observation: file, sheet row and a dense row number over all files."""
    return cells.source_row_numbers(_build(spark, source_dir).distinct_raw)


def dedupe_appends(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source file and sheet row; repeated appends removed."""
    return _build(spark, source_dir).distinct_raw.select("source_file", "sheet_row", "sheep_id", "total_milk_liters")


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each measure cell parsed to a four-place fixed-point number, with a validity flag."""
    return cells.coerce_numeric(_build(spark, source_dir).distinct_raw)


def coerce_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each integer cell parsed, accepting near-whole numbers such as '45.0'."""
    return cells.coerce_integer(_build(spark, source_dir).distinct_raw)


def coerce_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each date cell parsed, time of day dropped, invalid and missing dates flagged."""
    return cells.coerce_date(_build(spark, source_dir).distinct_raw)


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lunar-phase texts with their normalised form and occurrences."""
    return cells.normalize_text(_build(spark, source_dir).source.milk_controls)


def fixed_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per measure column: values changed by four-place storage and values too large."""
    return cells.fixed_point(_build(spark, source_dir).distinct_raw)


def clean_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One code per animal tag, with the number of distinct codes seen."""
    return _build(spark, source_dir).lookup


def clean_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, validated observations, one per accepted workbook row."""
    return _build(spark, source_dir).clean


def flag_and_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing group space flagged and filled with -1."""
    return _build(spark, source_dir).clean.select("source_file", "sheet_row", "group_space", "has_missing_group_space")


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer date keys of every control and lambing date in use."""
    clean = _build(spark, source_dir).clean
    dates = clean.select(F.explode(F.array("control_date", "lambing_date")).alias("full_date")).distinct()
    return dates.select("full_date", date_key_of("full_date").alias("date_key"))


def natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text natural keys of the management, weather and lunar dimensions."""
    b = _build(spark, source_dir)
    dims = b.dims
    return (
        dims["dim_management"].select(F.lit("management").alias("kind"),
                                      F.col("management_natural_key").alias("natural_key"))
        .unionByName(dims["dim_weather_condition"].select(F.lit("weather").alias("kind"),
                                                          F.col("weather_natural_key").alias("natural_key")))
        .unionByName(dims["dim_lunar"].select(F.lit("lunar").alias("kind"),
                                              F.col("lunar_natural_key").alias("natural_key")))
    )


def quality_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observation's data-quality code and key from its missing-group-space flag."""
    b = _build(spark, source_dir)
    flag = F.col("has_missing_group_space")
    return b.clean.select(
        "source_file",
        "sheet_row",
        star.quality_code_of(flag).alias("quality_code"),
        star.quality_key_of(b.quality_codes, flag).alias("data_quality_key"),
    )


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected source row with the first rule it broke."""
    return cleaning.quarantine(_build(spark, source_dir).status)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the clean source."""
    return checks.source_profile(_build(spark, source_dir).clean)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook: observations delivered after their own period."""
    b = _build(spark, source_dir)
    return checks.late_arrivals(b.clean, b.source.workbooks)


# Validation --------------------------------------------------------------------------------


def required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or invalid values per required column."""
    return checks.required_values(_build(spark, source_dir).accepted)


def range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside inclusive bounds per bounded column."""
    return checks.range_checks(_build(spark, source_dir).accepted)


def balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations whose total differs from morning plus afternoon."""
    return checks.balance_check(_build(spark, source_dir).accepted)


def date_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations with inconsistent dates, one row per broken rule."""
    return checks.date_consistency(_build(spark, source_dir).accepted)


def lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed animal tags without exactly one code."""
    return checks.lookup_coverage(_build(spark, source_dir).accepted)


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of observations equal in every cell except their sheet row."""
    b = _build(spark, source_dir)
    return checks.duplicate_groups(b.status, b.source.milk_controls)


def unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key counts for source rows, lookup tags and codes, and star keys."""
    b = _build(spark, source_dir)
    pairs = cleaning.lookup_pairs(b.source.animal_codes, b.source.workbooks)
    return checks.unique_keys(b.source.milk_controls, b.lookup, b.star_tables(), pairs)


def expected_counts(spark: SparkSession, source_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Actual counts of rows, animals, flagged rows and dimension rows against expected values."""
    b = _build(spark, source_dir)
    count = F.count(F.lit(1))
    dims = b.dims
    actual = {
        "observations": b.clean.agg(count.alias("actual")),
        "sheep": b.clean.agg(F.count_distinct("sheep_id").alias("actual")),
        "missing_group_space": b.clean.agg(F.count_if("has_missing_group_space").alias("actual")),
        "dim_sheep": dims["dim_sheep"].agg(count.alias("actual")),
        "dim_date": dims["dim_date"].agg(count.alias("actual")),
        "dim_management": dims["dim_management"].agg(count.alias("actual")),
        "dim_weather": dims["dim_weather_condition"].agg(count.alias("actual")),
        "dim_lunar": dims["dim_lunar"].agg(count.alias("actual")),
    }
    return checks.expected_counts(actual, expected)


def table_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations per star table and rule, before publishing."""
    return checks.table_constraints(_build(spark, source_dir).star_tables())


def validate_only(spark: SparkSession, source_dir: str, enforce: bool = False) -> DataFrame:
    """Dry run: clean, validate and build the whole star without writing any table; violations per rule.

    With ``enforce`` it raises ``ValidationError`` with up to ten rejected rows, or the broken rules. It
    always raises if the rows that pass make a star that breaks its own rules. If these
    files have been built before, that build is judged.
    """
    finished = StarBuild.finished(spark, source_dir)
    with nullcontext(finished) if finished else DryBuild(spark, source_dir) as b:
        checks.enforce(checks.table_constraints(b.star_tables()), F.col("violations") > 0, "broken star tables")
        duplicates = checks.duplicate_groups(b.accepted, b.source.milk_controls)
        report = checks.validate_only(b.status, duplicates, star.stage_of(b.stage_bands, F.col("days_in_milk")))
        rows = report.collect()  # one for each rule
        if enforce:
            checks.enforce(cleaning.quarantine(b.status), F.lit(True), "rejected source rows")
        report = spark.createDataFrame(rows, report.schema)
    if enforce:
        checks.enforce(report, ~F.col("passed"), "broken rules")
    return report


# Dimensions and fact -----------------------------------------------------------------------


def seed_catalogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage and data-quality catalog rows as seeded."""
    b = _build(spark, source_dir)
    stages = b.stage_bands.select(F.lit("dim_lactation_stage").alias("catalog"),
                                  F.col("lactation_stage_key").alias("item_key"),
                                  F.col("stage_code").alias("item_code"))
    quality = b.quality_codes.select(F.lit("dim_data_quality").alias("catalog"),
                                     F.col("data_quality_key").alias("item_key"),
                                     F.col("quality_code").alias("item_code"))
    return stages.unionByName(quality)


def dim_sheep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed animals with codes and dense surrogate keys."""
    return _build(spark, source_dir).dims["dim_sheep"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering every day between the earliest and latest date in use."""
    return _build(spark, source_dir).dims["dim_date"]


def dim_management(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct group space and pen pairs with labels and keys."""
    return _build(spark, source_dir).dims["dim_management"]


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind and precipitation category pairs of either day, with keys."""
    return _build(spark, source_dir).dims["dim_weather_condition"]


def dim_lunar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised lunar phase and index pairs of either day, with keys."""
    return _build(spark, source_dir).dims["dim_lunar"]


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense observation keys by source file then sheet row."""
    fact = _build(spark, source_dir).fact
    return fact.select("source_file", F.col("source_row_number").alias("sheet_row"), "milk_control_key")


def resolve_keys(spark: SparkSession, source_dir: str, enforce: bool = False) -> DataFrame:
    """Each observation's seven looked-up surrogate keys and the number of misses; ``enforce`` raises on a miss."""
    r = _build(spark, source_dir).resolved
    looked_up = ["sheep_key", "management_key", "current_weather_condition_key", "previous_weather_condition_key",
                 "current_lunar_key", "previous_lunar_key", "data_quality_key"]
    misses = sum((F.col(c).isNull().cast("int") for c in looked_up), F.lit(0))
    keys = r.select("source_file", "sheet_row", *looked_up, misses.cast("int").alias("misses"))
    if enforce:
        checks.enforce(keys, F.col("misses") > 0, "observations without a dimension row")
    return keys


def band_join(spark: SparkSession, source_dir: str, enforce: bool = False) -> DataFrame:
    """Each observation's lactation stage from the catalog by days in milk; ``enforce`` raises if one has none."""
    b = _build(spark, source_dir)
    stages = b.clean.select(
        "source_file", "sheet_row", "days_in_milk",
        star.stage_of(b.stage_bands, F.col("days_in_milk")).alias("lactation_stage_key"),
    )
    if enforce:
        checks.enforce(stages, F.col("lactation_stage_key").isNull(), "observations without a lactation stage")
    return stages


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The milk-control fact: lineage, ten keys and thirty measures per clean observation."""
    return _build(spark, source_dir).fact


def stage_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed-bound stage key of every distinct days-in-milk value in use."""
    days = _build(spark, source_dir).clean.select("days_in_milk").distinct()
    return days.select("days_in_milk", stage_key("days_in_milk").alias("stage_key"))


# Warehouse and marts -----------------------------------------------------------------------


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds the star loaded from ``source_dir`` (under the shared work folder).

    Each export folder has its own namespaces, ``mart_namespace`` and ``star_namespace`` of the result.
    """
    digest = source_digest(source_dir)
    return Warehouse(spark, warehouse_dir(spark, source_dir), f"milk_mart_{digest}", f"milk_star_{digest}")


def _loaded(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse for ``source_dir``; it is loaded only if no star was ever published there."""
    wh = warehouse_for(spark, source_dir)
    if wh.published_version() is None:
        refresh(spark, source_dir, wh)
    return wh


def refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> int:
    """Build the star from ``source_dir`` and publish it as a new version."""
    b = _build(spark, source_dir)
    wh = warehouse or warehouse_for(spark, source_dir)
    built = b.star_tables()
    flagged = b.clean.agg(F.count_if("has_missing_group_space").alias("actual"))
    loaded = b.source.workbooks.select("source_file", "exported_at")
    others = {"status": b.status, "lookup": b.lookup, LOADED: loaded}
    written = b.written if wh.root == b.warehouse_dir else {}
    return wh.refresh(built, b.stage_bands, b.quality_codes, flagged, others, written)


def _star_rows(wh: Warehouse, version: int) -> DataFrame:
    return wh.publications().where((F.col("version") == version) & F.col("table_name").isin(*STAR_TABLES))


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: clean, build, write, audit and publish the star; row counts per table."""
    wh = warehouse_for(spark, source_dir)
    version = refresh(spark, source_dir, wh)
    return _star_rows(wh, version).select("table_name", "row_count")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh that replaces the six rebuilt tables together; each table with its version."""
    wh = warehouse_for(spark, source_dir)
    version = refresh(spark, source_dir, wh)
    return _star_rows(wh, version).select("table_name", "row_count", "version")


def preflight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a fact is published yet and both catalogs hold their seeded rows; writes nothing."""
    source = _build(spark, source_dir).source
    return warehouse_for(spark, source_dir).preflight(source.stage_bands, source.quality_codes)


def _published(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return _loaded(spark, source_dir).star()


def reconcile_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written counts against built counts, fact lineage and flagged rows."""
    b = _build(spark, source_dir)
    written = _published(spark, source_dir)
    expected = dict(b.star_tables())
    flagged = b.clean.agg(F.count_if("has_missing_group_space").alias("actual"))
    return reconcile_load_report(written, expected, flagged)



def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written fact rows with any key missing from its dimension."""
    t = _published(spark, source_dir)
    return checks.orphan_rows(t["fact_milk_control"], t)


def orphans_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched written fact rows per foreign-key role."""
    t = _published(spark, source_dir)
    return checks.orphans_by_key(t["fact_milk_control"], t)


def grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct fact keys and distinct source rows of the written fact."""
    return checks.grain_check(_published(spark, source_dir)["fact_milk_control"])


def star_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data dictionary of the published star: every column with its type and counts of values."""
    wh = _loaded(spark, source_dir)
    wh.register()
    return data_dictionary(spark, wh.star_namespace, STAR_TABLES)


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eleven views over the published star; row and column count per view."""
    wh = _loaded(spark, source_dir)
    wh.register()
    parts = []
    for view in MART_VIEWS:
        df = spark.table(f"`{wh.mart_namespace}`.`{view}`")
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _mart(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    b = _build(spark, source_dir)
    prefix = f"_star_{source_digest(source_dir)}_"
    return mart_frames(spark, b.star_tables(), prefix)[view]


def mart_sheep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the animal dimension."""
    return _mart(spark, source_dir, "mart_sheep")


def mart_control_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the calendar as control date."""
    return _mart(spark, source_dir, "mart_control_date")


def mart_lambing_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the calendar as lambing date."""
    return _mart(spark, source_dir, "mart_lambing_date")


def mart_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the lactation-stage catalog."""
    return _mart(spark, source_dir, "mart_stage")


def mart_management(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the management dimension with labels."""
    return _mart(spark, source_dir, "mart_management")


def mart_current_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of same-day weather conditions."""
    return _mart(spark, source_dir, "mart_current_weather")


def mart_previous_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of previous-day weather conditions."""
    return _mart(spark, source_dir, "mart_previous_weather")


def mart_current_lunar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the same-day lunar phase."""
    return _mart(spark, source_dir, "mart_current_lunar")


def mart_previous_lunar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the previous-day lunar phase."""
    return _mart(spark, source_dir, "mart_previous_lunar")


def mart_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the data-quality catalog."""
    return _mart(spark, source_dir, "mart_quality")


def mart_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the fact with milking shares and day-over-day changes."""
    return _mart(spark, source_dir, "mart_fact")


# Approximate and model-based summaries ------------------------------------------------------


def approx_stage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate yield quartiles and median per lactation stage."""
    return analyses.approx_stage_quantiles(_build(spark, source_dir).fact)


def approx_daily_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct animals per control day."""
    return analyses.approx_daily_animals(_build(spark, source_dir).fact)


def lactation_curve_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The herd's lactation curve a * t^b * exp(-c t) fitted on the log scale."""
    return analyses.lactation_curve_fit(_build(spark, source_dir).fact)


def incremental_load(spark: SparkSession, source_dir: str, batch_size: int = 16) -> DataFrame:
    """Add workbooks exported since the last load to the published star, in batches; its observations.

    Without a published star it begins with an empty one. A load that was stopped goes on where it was.
    """
    source = _build(spark, source_dir).source
    wh = warehouse_for(spark, source_dir)
    wh.create_star(source.stage_bands, source.quality_codes)
    while files := pending_workbooks(wh, source, batch_size):
        load_workbooks(wh, source, files)
    return observations(wh).drop("milk_control_key")


def withdraw_workbook(spark: SparkSession, source_dir: str, source_file: str | None = None) -> DataFrame:
    """The star without one workbook, by default the last exported; its observations.

    The published star stays as it is: the workbook is withdrawn from a branch of it, which has names of
    its own and shares all parts that don't change.
    """
    source = _build(spark, source_dir).source
    refresh(spark, source_dir)
    wh = warehouse_for(spark, source_dir).branch(f"withdrawn_{uuid.uuid4().hex}")
    last = source.workbooks.orderBy(F.desc("exported_at"), F.desc("source_file")).first()
    if source_file or last:
        withdraw(wh, source, source_file or last.source_file)
    return observations(wh)
