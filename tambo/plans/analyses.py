"""Descriptive analyses of milk yield over the star.

All statistics are computed from the fact with partial (map-side)
aggregation; only small aggregated tables are ranked or windowed without a
partition. Means are exact decimal sums over counts rounded half up, medians
are exact interpolated medians settled to four places, and correlations are
null rather than failing on a constant column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.numeric import exact_mean, exact_median, guarded_corr, rounded_ratio, settle_double
from tambo.functions.stage import stage_key
from tambo.operators.keys import SHIFT, ntile
from tambo.operators.sequence import trailing_stats

MEASURE = "total_milk_liters"


def date_of_key(key: Column | str) -> Column:
    """The calendar date of a yyyymmdd integer key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), (k % 100)).alias("control_date")


def _yield_aggs(measure: str = MEASURE) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("sheep_key").alias("_sheep"),
        F.sum(measure).alias("_sum"),
        F.stddev_samp(F.col(measure).cast("double")).alias("_stddev"),
        F.min(measure).alias("_min"),
        F.max(measure).alias("_max"),
    ]


def _counted_values(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each yield occurs per group; medians of these shuffle no histograms per animal."""
    return rows.groupBy(*keys, MEASURE).agg(F.count(F.lit(1)).alias("_times"))


def _counted_median() -> Column:
    return F.percentile(F.col(MEASURE).cast("double"), F.lit(0.5), F.col("_times")).alias("_median")


def _one_row(figures: DataFrame, median: DataFrame) -> DataFrame:
    """Global figures and the global median, a row each, as one row."""
    both = figures.unionByName(median, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


def _mean4() -> Column:
    return exact_mean("_sum", "_n", 4, 4, "decimal(14,4)")


def _median4() -> Column:
    return settle_double("_median", 4, "decimal(14,4)")


def _unrounded_mean() -> Column:
    return F.col("_sum") / F.col("_n").cast("decimal(20,0)")


def stage_summary(fact: DataFrame, stage_bands: DataFrame) -> DataFrame:
    """Yield statistics per lactation stage, ranked by unrounded mean (descending)."""
    medians = _counted_values(fact, "lactation_stage_key").groupBy("lactation_stage_key").agg(_counted_median())
    per_stage = fact.groupBy("lactation_stage_key").agg(*_yield_aggs()).join(medians, "lactation_stage_key")
    bands = stage_bands
    joined = per_stage.join(bands, "lactation_stage_key", "inner")
    rank = F.rank().over(Window.orderBy(_unrounded_mean().desc()))
    return joined.select(
        F.col("lactation_stage_key").cast("smallint"),
        "stage_code",
        "stage_label",
        F.col("stage_order").cast("smallint"),
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
        _median4().alias("median_milk_liters"),
        F.col("_stddev").alias("stddev_milk_liters"),
        F.col("_min").cast("decimal(10,4)").alias("min_milk_liters"),
        F.col("_max").cast("decimal(10,4)").alias("max_milk_liters"),
        rank.cast("int").alias("production_rank"),
    ).orderBy("stage_order")


def stage_findings(summary: DataFrame) -> DataFrame:
    return summary.select(
        "stage_order",
        "stage_label",
        F.col("observation_count").alias("observations"),
        "sheep_count",
        "avg_milk_liters",
        "median_milk_liters",
        "stddev_milk_liters",
    ).orderBy("stage_order")


def stage_mismatches(fact: DataFrame) -> DataFrame:
    """Fact rows whose stored stage differs from the fixed-bound stage function."""
    differs = ~F.col("lactation_stage_key").eqNullSafe(stage_key("days_in_milk"))
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_observations"),
        F.count_if(differs).cast("bigint").alias("stage_mismatches"),
    )


def time_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yield by control day, ISO week, month and overall in one result.

    DAY, WEEK and MONTH come from one grouping-sets aggregation (one scan);
    TOTAL is a global aggregate, so it appears once even for an empty fact.
    """
    cal = (
        dim_date.select(F.col("date_key").alias("control_date_key"), "year", "month", "week_of_year", "full_date")
    )
    rows = fact.select("control_date_key", "sheep_key", MEASURE).join(cal, "control_date_key", "inner")
    keys = ["year", "month", "week_of_year", "full_date"]
    sets = [keys, ["year", "week_of_year"], ["year", "month"]]
    grouped = rows.groupingSets(sets, *keys).agg(
        *_yield_aggs_light(),
        F.grouping("full_date").alias("_g_day"),
        F.grouping("month").alias("_g_month"),
    )
    level = F.when(F.col("_g_day") == 0, "DAY").when(F.col("_g_month") == 1, "WEEK").otherwise("MONTH")
    values = _counted_values(rows, *keys)
    medians = values.groupingSets(sets, *keys).agg(_counted_median()).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    parts = grouped.join(medians, same).select(
        level.alias("aggregation_level"), *keys, "_n", "_sheep", "_sum", "_median"
    )
    total = _one_row(rows.agg(*_yield_aggs_light()), values.agg(_counted_median())).select(
        F.lit("TOTAL").alias("aggregation_level"),
        *[F.lit(None).cast(t).alias(k) for k, t in zip(keys, ["smallint", "smallint", "smallint", "date"])],
        "_n",
        "_sheep",
        "_sum",
        "_median",
    )
    both = parts.unionByName(total)
    return both.select(
        "aggregation_level",
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        F.col("week_of_year").cast("smallint"),
        F.col("full_date").cast("date"),
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
        _median4().alias("median_milk_liters"),
        F.col("_sum").cast("decimal(20,4)").alias("total_milk_liters"),
    ).orderBy(
        "aggregation_level",
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("week_of_year").asc_nulls_last(),
        F.col("full_date").asc_nulls_last(),
    )


def _yield_aggs_light(measure: str = MEASURE) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("sheep_key").alias("_sheep"),
        F.sum(measure).alias("_sum"),
    ]


def _with_thi_quartile(fact: DataFrame, tiles: int = 4) -> DataFrame:
    """Yield rows with their equal-count THI bucket over the whole fact."""
    rows = fact.select("thi", "source_file", "source_row_number", MEASURE, "sheep_key", "lactation_stage_key")
    return ntile(
        rows,
        tiles,
        ["thi", "source_file", "source_row_number"],
        [("_bt", F.col("thi")), ("_bf", F.col("source_file")),
         ("_br", F.shiftright(F.col("source_row_number").cast("bigint"), SHIFT))],
        "thi_quartile",
    )


def stage_weather_summary(fact: DataFrame, stage_bands: DataFrame) -> DataFrame:
    """Mean yield per lactation stage and THI quartile, compared with the stage's own mean."""
    per = _with_thi_quartile(fact).groupBy("lactation_stage_key", "thi_quartile").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("sheep_key").alias("_sheep"), F.sum(MEASURE).alias("_sum")
    )
    stage = Window.partitionBy("lactation_stage_key")
    per = per.withColumns({"_stage_n": F.sum("_n").over(stage), "_stage_sum": F.sum("_sum").over(stage)})
    stage_units = F.col("_stage_sum") * F.lit(10_000)
    num = (F.col("_sum") * F.lit(10_000) * F.col("_stage_n") - F.col("_n") * stage_units) * F.lit(100)
    pct = F.when(F.col("_stage_sum") != 0, rounded_ratio(num, F.col("_n") * stage_units, 2, "decimal(14,2)"))
    labels = stage_bands.select("lactation_stage_key", "stage_label", "stage_order")
    return per.join(labels, "lactation_stage_key", "inner").select(
        "lactation_stage_key",
        "stage_label",
        "stage_order",
        F.col("thi_quartile").cast("int"),
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
        pct.alias("pct_vs_stage_average"),
    ).orderBy("stage_order", "thi_quartile")


def pen_trend(fact: DataFrame, dim_management: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean yield per pen and ISO week, with the change from the same pen's week before."""
    weeks = dim_date.select(
        F.col("date_key").alias("control_date_key"), F.date_trunc("week", "full_date").cast("date").alias("week_start")
    )
    rows = fact.join(weeks, "control_date_key").join(dim_management.select("management_key", "pen_id"), "management_key")
    per = rows.groupBy("pen_id", "week_start").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("sheep_key").alias("_sheep"), F.sum(MEASURE).alias("_sum")
    )
    earlier = Window.partitionBy("pen_id").orderBy("week_start")
    per = per.withColumn("_mean", _mean4())
    adjacent = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    per = per.withColumn("_before", F.when(adjacent, F.lag("_mean").over(earlier)))
    change = F.col("_mean") - F.col("_before")
    pct = rounded_ratio(change * F.lit(1_000_000), F.col("_before") * F.lit(10_000), 2, "decimal(14,2)")
    return per.select(
        F.col("pen_id").cast("smallint"),
        "week_start",
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        F.col("_mean").alias("avg_milk_liters"),
        F.col("_before").alias("previous_week_avg_milk_liters"),
        change.cast("decimal(14,4)").alias("change_milk_liters"),
        F.when(F.col("_before") != 0, pct).alias("change_pct"),
    ).orderBy("pen_id", "week_start")


def thi_quartiles(fact: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-count THI buckets (ties by source row) with yield statistics and correlation."""
    per = _with_thi_quartile(fact, tiles).groupBy("thi_quartile").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("thi").alias("min_thi"),
        F.max("thi").alias("max_thi"),
        F.sum(MEASURE).alias("_sum"),
        exact_median(MEASURE).alias("_median"),
        F.stddev_samp(F.col(MEASURE).cast("double")).alias("_stddev"),
        guarded_corr("thi", MEASURE).alias("thi_milk_correlation"),
    )
    return per.select(
        F.col("thi_quartile").cast("int"),
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("min_thi").cast("decimal(10,4)"),
        F.col("max_thi").cast("decimal(10,4)"),
        _mean4().alias("avg_milk_liters"),
        _median4().alias("median_milk_liters"),
        F.col("_stddev").alias("stddev_milk_liters"),
        "thi_milk_correlation",
    ).orderBy("thi_quartile")


def management_ranking(fact: DataFrame, dim_management: DataFrame) -> DataFrame:
    """Every management group ranked by mean yield and compared with the overall mean."""
    per = fact.groupBy("management_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("sheep_key").alias("_sheep"), F.sum(MEASURE).alias("_sum")
    )
    everyone = Window.partitionBy()
    per = per.withColumns({"_all_n": F.sum("_n").over(everyone), "_all_sum": F.sum("_sum").over(everyone)})
    units = F.lit(10_000)
    group_units = F.col("_sum") * units
    all_units = F.col("_all_sum") * units
    num = (group_units * F.col("_all_n") - F.col("_n") * all_units) * F.lit(100)
    den = F.col("_n") * all_units
    pct = F.when(F.col("_all_sum") != 0, rounded_ratio(num, den, 2, "decimal(14,2)"))
    rank = F.rank().over(Window.orderBy(_unrounded_mean().desc()))
    dims = dim_management
    return per.join(dims, "management_key", "inner").select(
        F.col("management_key").cast("int"),
        F.col("pen_id").cast("smallint"),
        F.col("group_space_code").cast("smallint"),
        "group_space_label",
        F.col("_n").cast("bigint").alias("observation_count"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
        pct.alias("pct_vs_overall_average"),
        rank.cast("int").alias("production_rank"),
    ).orderBy("production_rank", "management_key")


def management_min_support(ranking: DataFrame, min_observations: int = 100) -> DataFrame:
    return (
        ranking.where(F.col("observation_count") >= min_observations)
        .select(
            "group_space_label",
            "pen_id",
            F.col("observation_count").alias("observations"),
            "sheep_count",
            "avg_milk_liters",
        )
        .orderBy(F.col("avg_milk_liters").desc(), "group_space_label", "pen_id")
    )


def quality_distribution(fact: DataFrame, quality_codes: DataFrame) -> DataFrame:
    per = fact.groupBy("data_quality_key").agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_all", F.sum("_n").over(Window.partitionBy()))
    pct = rounded_ratio(F.col("_n") * F.lit(100), F.col("_all"), 4, "decimal(14,4)")
    return per.join(quality_codes, "data_quality_key", "inner").select(
        "quality_code",
        "quality_label",
        "has_missing_group_space",
        F.col("_n").cast("bigint").alias("observation_count"),
        pct.alias("percentage_of_total"),
    ).orderBy(F.col("observation_count").desc(), "quality_code")


def quality_findings(distribution: DataFrame) -> DataFrame:
    return distribution.select(
        "quality_code",
        "quality_label",
        F.col("observation_count").alias("observations"),
        F.col("percentage_of_total").alias("percentage"),
    )


def global_kpis(fact: DataFrame) -> DataFrame:
    agg = _one_row(fact.agg(*_yield_aggs()), _counted_values(fact).agg(_counted_median()))
    return agg.select(
        F.col("_n").cast("bigint").alias("observations"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
        settle_double("_median", 5, "decimal(15,5)").alias("median_milk_liters"),
        F.col("_min").cast("decimal(10,4)").alias("min_milk_liters"),
        F.col("_max").cast("decimal(10,4)").alias("max_milk_liters"),
        F.round("_sum", 2).cast("decimal(20,2)").alias("total_milk_liters"),
    )


def daily_summary(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("control_date_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("sheep_key").alias("_sheep"), F.sum(MEASURE).alias("_sum")
    )
    return per.select(
        date_of_key("control_date_key"),
        F.col("_n").cast("bigint").alias("observations"),
        F.col("_sheep").cast("bigint").alias("sheep_count"),
        _mean4().alias("avg_milk_liters"),
    ).orderBy("control_date")


def daily_extremes(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the highest and the k with the lowest rounded mean (ties: earlier date)."""
    cols = ["control_date", "observations", "sheep_count", "avg_milk_liters"]
    high = daily.orderBy(F.col("avg_milk_liters").desc(), "control_date").limit(k)
    low = daily.orderBy(F.col("avg_milk_liters").asc(), "control_date").limit(k)
    return (
        high.select(F.lit("HIGHEST").alias("result_type"), *cols)
        .unionByName(low.select(F.lit("LOWEST").alias("result_type"), *cols))
        .orderBy("result_type", F.when(F.col("result_type") == "HIGHEST", -F.col("avg_milk_liters"))
                 .otherwise(F.col("avg_milk_liters")), "control_date")
    )


SAME_DAY_CORRELATIONS = (
    ("corr_thi_milk", "thi"),
    ("corr_temperature_milk", "avg_temp_c"),
    ("corr_humidity_milk", "avg_humidity_pct"),
    ("corr_precipitation_milk", "precipitation_mm"),
    ("corr_radiation_milk", "radiation_mj_m2"),
)
PREVIOUS_DAY_CORRELATIONS = (
    ("corr_previous_thi_milk", "thi_previous_day"),
    ("corr_previous_temperature_milk", "avg_temp_c_previous_day"),
    ("corr_previous_humidity_milk", "avg_humidity_pct_previous_day"),
    ("corr_previous_precipitation_milk", "precipitation_mm_previous_day"),
)


def correlations(fact: DataFrame, pairs: tuple[tuple[str, str], ...]) -> DataFrame:
    """Pearson correlations of yield with each weather column, in one aggregation."""
    return fact.agg(*[guarded_corr(col, MEASURE).alias(name) for name, col in pairs])


def observations_per_animal(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("sheep_key").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(
        F.count(F.lit(1)).alias("_animals"),
        F.min("n").alias("_min"),
        F.max("n").alias("_max"),
        F.sum("n").alias("_rows"),
        F.median(F.col("n").cast("double")).alias("_median"),
        F.count_if(F.col("n") == 1).alias("_ones"),
    )
    return agg.select(
        F.col("_animals").cast("bigint").alias("sheep_count"),
        F.col("_min").cast("bigint").alias("min_observations"),
        rounded_ratio(F.col("_rows"), F.col("_animals"), 2, "decimal(14,2)").alias("avg_observations"),
        F.col("_median").alias("median_observations"),
        F.col("_max").cast("bigint").alias("max_observations"),
        F.col("_ones").cast("bigint").alias("sheep_with_one_observation"),
        rounded_ratio(F.col("_ones") * F.lit(100), F.col("_animals"), 2, "decimal(14,2)").alias(
            "pct_sheep_with_one_observation"
        ),
    )


TREND_COLUMNS = (
    "animal_code",
    "control_date",
    "source_file",
    "source_row_number",
    "days_in_milk",
    "total_milk_liters",
    "previous_control_milk_liters",
    "change_vs_previous_control",
    "moving_avg_5_controls",
)


def _trend(fact_rows: DataFrame, codes: DataFrame) -> DataFrame:
    rows = fact_rows.select(
        "sheep_key", date_of_key("control_date_key"), "source_file", "source_row_number", "days_in_milk", MEASURE
    )
    stats = trailing_stats(
        rows,
        "sheep_key",
        ["control_date", "source_file", "source_row_number"],
        MEASURE,
        lookback=4,
        min_rows=5,
    )
    out = stats.join(codes, "sheep_key", "inner")
    return out.select(
        "animal_code",
        "control_date",
        "source_file",
        "source_row_number",
        "days_in_milk",
        MEASURE,
        F.col("previous_value").cast("decimal(10,4)").alias("previous_control_milk_liters"),
        (F.col(MEASURE) - F.col("previous_value")).cast("decimal(10,4)").alias("change_vs_previous_control"),
        exact_mean("trailing_sum", "trailing_count", 4, 4, "decimal(14,4)").alias("moving_avg_5_controls"),
    )


def animal_trend_full(fact: DataFrame, dim_sheep: DataFrame) -> DataFrame:
    """Previous control, change and five-control moving mean for every animal with 5+ controls."""
    codes = dim_sheep.select("sheep_key", "animal_code")
    return _trend(fact, codes)


def animal_trend(fact: DataFrame, dim_sheep: DataFrame, limit: int = 200) -> DataFrame:
    """The first ``limit`` trend rows by animal code, date and source row.

    Each animal's series depends only on its own rows and holds at least five
    rows, so the first ``limit`` output rows come from the first ``limit``
    qualifying animals in code order and those that share the last one's code;
    only these are windowed.
    """
    sizes = fact.groupBy("sheep_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 5)
    coded = sizes.join(dim_sheep.select("sheep_key", "animal_code"), "sheep_key", "inner")
    last_code = coded.orderBy("animal_code").limit(limit).agg(F.max("animal_code")).first()[0]
    first = coded.where(F.col("animal_code") <= F.lit(last_code)).select("sheep_key", "animal_code")
    rows = fact.join(first.select("sheep_key"), "sheep_key", "left_semi")
    trend = _trend(rows, first)
    return trend.orderBy("animal_code", "control_date", "source_file", "source_row_number").limit(limit)


# Approximate and model-based summaries ------------------------------------------------------

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy, well inside 1% of n


def approx_stage_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Yield quartiles and median per stage from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group, so memory does
    not grow with the stage's row count; the values returned are taken from
    the data.
    """
    per = fact.groupBy("lactation_stage_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("observation_count"),
        F.percentile_approx(MEASURE, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return per.select(
        F.col("lactation_stage_key").cast("smallint"),
        "observation_count",
        F.col("_q")[0].cast("decimal(10,4)").alias("q25_milk_liters"),
        F.col("_q")[1].cast("decimal(10,4)").alias("q50_milk_liters"),
        F.col("_q")[2].cast("decimal(10,4)").alias("q75_milk_liters"),
    ).orderBy("lactation_stage_key")


def approx_daily_animals(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct animals per control day."""
    per = fact.groupBy("control_date_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.approx_count_distinct("sheep_key", relative_sd).cast("bigint").alias("approx_sheep_count"),
    )
    return per.select(date_of_key("control_date_key"), "observations", "approx_sheep_count").orderBy("control_date")


def lactation_curve_fit(fact: DataFrame) -> DataFrame:
    """Least-squares fit of ln y = ln a + b ln t - c t over controls with y > 0 and t > 0.

    One aggregation collects the sums of the normal equations; the 3x3 system
    is solved in closed form on the one aggregated row (centred sums, Cramer's
    rule), so no data leaves the executors. Parameters are null unless t
    takes at least three distinct values.
    """
    rows = fact.where((F.col(MEASURE) > 0) & (F.col("days_in_milk") > 0)).select(
        F.log(F.col("days_in_milk").cast("double")).alias("u"),
        F.col("days_in_milk").cast("double").alias("t"),
        F.log(F.col(MEASURE).cast("double")).alias("y"),
        F.col("days_in_milk").alias("d"),
    )
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("u").alias("su"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("u") * F.col("u")).alias("suu"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("u") * F.col("t")).alias("sut"), F.sum(F.col("u") * F.col("y")).alias("suy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.count_distinct("d").alias("distinct_t"),
    )
    n = F.col("n").cast("double")
    cuu = F.col("suu") - F.col("su") * F.col("su") / n
    ctt = F.col("stt") - F.col("st") * F.col("st") / n
    cut = F.col("sut") - F.col("su") * F.col("st") / n
    cuy = F.col("suy") - F.col("su") * F.col("sy") / n
    cty = F.col("sty") - F.col("st") * F.col("sy") / n
    det = cuu * ctt - cut * cut
    solvable = (F.col("distinct_t") >= 3) & (det != 0)
    b = (cuy * ctt - cty * cut) / det
    slope_t = (cuu * cty - cut * cuy) / det
    intercept = (F.col("sy") - b * F.col("su") - slope_t * F.col("st")) / n
    return s.select(
        F.when(solvable, F.exp(intercept)).alias("a"),
        F.when(solvable, b).alias("b"),
        F.when(solvable, -slope_t).alias("c"),
        F.col("n").cast("bigint").alias("rows_used"),
    )


# Reference SQL over the written star (DuckDB dialect), used to cross-check the
# analyses above with an independent formulation. Means use integer arithmetic
# on ten-thousandths so that rounding is exact half-up.

STAGE_SUMMARY_SQL = """
WITH s AS (
  SELECT lactation_stage_key, COUNT(*) AS n, COUNT(DISTINCT sheep_key) AS sheep,
         SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) AS units,
         MEDIAN(CAST(total_milk_liters AS DOUBLE)) AS med,
         STDDEV_SAMP(CAST(total_milk_liters AS DOUBLE)) AS sd,
         MIN(total_milk_liters) AS lo, MAX(total_milk_liters) AS hi
  FROM fact_milk_control GROUP BY lactation_stage_key)
SELECT b.lactation_stage_key, b.stage_code, b.stage_label, b.stage_order,
       s.n AS observation_count, s.sheep AS sheep_count,
       CAST((2 * s.units + s.n) // (2 * s.n) AS DECIMAL(38,0)) / 10000 AS avg_milk_liters,
       ROUND(CAST(s.med AS DECIMAL(20,8)), 4) AS median_milk_liters,
       s.sd AS stddev_milk_liters, s.lo AS min_milk_liters, s.hi AS max_milk_liters,
       RANK() OVER (ORDER BY s.units / s.n DESC) AS production_rank
FROM s JOIN dim_lactation_stage b USING (lactation_stage_key)
ORDER BY b.stage_order
"""

GLOBAL_KPIS_SQL = """
SELECT COUNT(*) AS observations, COUNT(DISTINCT sheep_key) AS sheep_count,
       CAST((2 * SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))
            AS DECIMAL(38,0)) / 10000 AS avg_milk_liters,
       ROUND(CAST(MEDIAN(CAST(total_milk_liters AS DOUBLE)) AS DECIMAL(20,8)), 5) AS median_milk_liters,
       MIN(total_milk_liters) AS min_milk_liters, MAX(total_milk_liters) AS max_milk_liters,
       ROUND(SUM(total_milk_liters), 2) AS total_milk_liters
FROM fact_milk_control
"""

THI_QUARTILES_SQL = """
WITH t AS (
  SELECT *, NTILE(4) OVER (ORDER BY thi, source_file, source_row_number) AS q FROM fact_milk_control)
SELECT q AS thi_quartile, COUNT(*) AS observation_count, MIN(thi) AS min_thi, MAX(thi) AS max_thi,
       CAST((2 * SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))
            AS DECIMAL(38,0)) / 10000 AS avg_milk_liters,
       ROUND(CAST(MEDIAN(CAST(total_milk_liters AS DOUBLE)) AS DECIMAL(20,8)), 4) AS median_milk_liters,
       STDDEV_SAMP(CAST(total_milk_liters AS DOUBLE)) AS stddev_milk_liters,
       CASE WHEN MIN(thi) < MAX(thi) AND MIN(total_milk_liters) < MAX(total_milk_liters)
            THEN CORR(CAST(thi AS DOUBLE), CAST(total_milk_liters AS DOUBLE)) END AS thi_milk_correlation
FROM t GROUP BY q ORDER BY q
"""

DAILY_SUMMARY_SQL = """
SELECT MAKE_DATE(control_date_key // 10000, control_date_key // 100 % 100, control_date_key % 100) AS control_date,
       COUNT(*) AS observations, COUNT(DISTINCT sheep_key) AS sheep_count,
       CAST((2 * SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))
            AS DECIMAL(38,0)) / 10000 AS avg_milk_liters
FROM fact_milk_control GROUP BY control_date_key ORDER BY control_date
"""

MANAGEMENT_RANKING_SQL = """
WITH g AS (
  SELECT management_key, COUNT(*) AS n, COUNT(DISTINCT sheep_key) AS sheep,
         SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) AS u
  FROM fact_milk_control GROUP BY management_key),
a AS (SELECT SUM(n) AS big_n, SUM(u) AS big_u FROM g),
r AS (
  SELECT g.*, a.big_n, a.big_u, 100 * (g.u * a.big_n - g.n * a.big_u) AS num, g.n * a.big_u AS den FROM g, a)
SELECT r.management_key, m.pen_id, m.group_space_code, m.group_space_label,
       r.n AS observation_count, r.sheep AS sheep_count,
       CAST((2 * r.u + r.n) // (2 * r.n) AS DECIMAL(38,0)) / 10000 AS avg_milk_liters,
       CASE WHEN r.big_u <> 0 THEN
         SIGN(r.num) * CAST((2 * ABS(r.num) * 100 + r.den) // (2 * r.den) AS DECIMAL(38,0)) / 100 END
         AS pct_vs_overall_average,
       RANK() OVER (ORDER BY CAST(r.u AS DOUBLE) / r.n DESC) AS production_rank
FROM r JOIN dim_management m USING (management_key)
ORDER BY production_rank, management_key
"""

TIME_ROLLUP_SQL = """
WITH f AS (
  SELECT f.sheep_key, CAST(f.total_milk_liters * 10000 AS HUGEINT) AS u, f.total_milk_liters AS v,
         d.year, d.month, d.week_of_year, d.full_date
  FROM fact_milk_control f JOIN dim_date d ON f.control_date_key = d.date_key),
levels AS (
  SELECT 'DAY' AS aggregation_level, year, month, week_of_year, full_date, * EXCLUDE (year, month, week_of_year, full_date)
  FROM f
  UNION ALL SELECT 'WEEK', year, NULL, week_of_year, NULL, * EXCLUDE (year, month, week_of_year, full_date) FROM f
  UNION ALL SELECT 'MONTH', year, month, NULL, NULL, * EXCLUDE (year, month, week_of_year, full_date) FROM f
  UNION ALL SELECT 'TOTAL', NULL, NULL, NULL, NULL, * EXCLUDE (year, month, week_of_year, full_date) FROM f)
SELECT aggregation_level, year, month, week_of_year, full_date,
       COUNT(*) AS observation_count, COUNT(DISTINCT sheep_key) AS sheep_count,
       CAST((2 * SUM(u) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 10000 AS avg_milk_liters,
       ROUND(CAST(MEDIAN(CAST(v AS DOUBLE)) AS DECIMAL(20,8)), 4) AS median_milk_liters,
       SUM(v) AS total_milk_liters
FROM levels GROUP BY aggregation_level, year, month, week_of_year, full_date
"""

OBSERVATIONS_PER_ANIMAL_SQL = """
WITH c AS (SELECT sheep_key, COUNT(*) AS n FROM fact_milk_control GROUP BY sheep_key)
SELECT COUNT(*) AS sheep_count, MIN(n) AS min_observations,
       CAST((2 * SUM(n) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 AS avg_observations,
       MEDIAN(CAST(n AS DOUBLE)) AS median_observations, MAX(n) AS max_observations,
       COUNT(*) FILTER (WHERE n = 1) AS sheep_with_one_observation,
       CAST((2 * COUNT(*) FILTER (WHERE n = 1) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
         AS pct_sheep_with_one_observation
FROM c
"""

QUALITY_DISTRIBUTION_SQL = """
WITH q AS (SELECT data_quality_key, COUNT(*) AS n FROM fact_milk_control GROUP BY data_quality_key),
t AS (SELECT SUM(n) AS total FROM q)
SELECT c.quality_code, c.quality_label, c.has_missing_group_space, q.n AS observation_count,
       CAST((2 * q.n * 1000000 + t.total) // (2 * t.total) AS DECIMAL(38,0)) / 10000 AS percentage_of_total
FROM q CROSS JOIN t JOIN dim_data_quality c USING (data_quality_key)
ORDER BY observation_count DESC, quality_code
"""

ANIMAL_TREND_FULL_SQL = """
WITH f AS (
  SELECT s.animal_code, f.sheep_key,
         MAKE_DATE(f.control_date_key // 10000, f.control_date_key // 100 % 100, f.control_date_key % 100)
           AS control_date,
         f.source_file, f.source_row_number, f.days_in_milk, f.total_milk_liters
  FROM fact_milk_control f JOIN dim_sheep s USING (sheep_key)),
eligible AS (SELECT sheep_key FROM f GROUP BY sheep_key HAVING COUNT(*) >= 5),
w AS (
  SELECT f.*, LAG(total_milk_liters) OVER series AS prev,
         SUM(CAST(total_milk_liters * 10000 AS HUGEINT)) OVER last5 AS units, COUNT(*) OVER last5 AS k
  FROM f WHERE sheep_key IN (SELECT sheep_key FROM eligible)
  WINDOW series AS (PARTITION BY sheep_key ORDER BY control_date, source_file, source_row_number),
         last5 AS (PARTITION BY sheep_key ORDER BY control_date, source_file, source_row_number
                   ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT animal_code, control_date, source_file, source_row_number, days_in_milk, total_milk_liters,
       prev AS previous_control_milk_liters, total_milk_liters - prev AS change_vs_previous_control,
       CAST((2 * units + k) // (2 * k) AS DECIMAL(38,0)) / 10000 AS moving_avg_5_controls
FROM w
"""

ANIMAL_TREND_SQL = ANIMAL_TREND_FULL_SQL + """
ORDER BY animal_code, control_date, source_file, source_row_number LIMIT 200
"""


def _guarded_corr_sql(x: str, name: str) -> str:
    both = f"{x} IS NOT NULL AND total_milk_liters IS NOT NULL"
    return (
        f"CASE WHEN MIN({x}) FILTER (WHERE {both}) < MAX({x}) FILTER (WHERE {both}) "
        f"AND MIN(total_milk_liters) FILTER (WHERE {both}) < MAX(total_milk_liters) FILTER (WHERE {both}) "
        f"THEN CORR(CAST(total_milk_liters AS DOUBLE), CAST({x} AS DOUBLE)) END AS {name}"
    )


WEATHER_CORRELATIONS_SQL = (
    "SELECT " + ", ".join(_guarded_corr_sql(col, name) for name, col in SAME_DAY_CORRELATIONS)
    + " FROM fact_milk_control"
)
PREVIOUS_WEATHER_CORRELATIONS_SQL = (
    "SELECT " + ", ".join(_guarded_corr_sql(col, name) for name, col in PREVIOUS_DAY_CORRELATIONS)
    + " FROM fact_milk_control"
)
