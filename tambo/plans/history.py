"""What was known when: versions of animals, and figures of days as workbooks arrived.

Workbooks arrive in the order of their export time. Both reports first combine rows per workbook, so their
windows see one row for each workbook that concerns an animal or a day, however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.numeric import exact_mean
from tambo.functions.parsing import parse_integer
from tambo.functions.text import blank_to_null
from tambo.plans.analyses import MEASURE, date_of_key
from tambo.sources.workbooks import has_required_sheets


def _exports(workbooks: DataFrame) -> DataFrame:
    """Export times as written in the workbooks, which know no time zone."""
    return workbooks.select("source_file", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"))


def animal_history(animal_codes: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Every version of an animal's code and breed, with the time from which and until which it held.

    A listing counts from its workbook's export. Listings of one tag at one time give the smallest code and
    the smallest known breed. An unknown breed leaves the last known one in force, and workbooks that don't
    list a tag change nothing for it.
    """
    usable = _exports(workbooks.where(has_required_sheets(F.col("sheet_names"))))
    listed = animal_codes.join(usable, "source_file").select(
        parse_integer("sheep_id").value.alias("sheep_id"),
        blank_to_null("animal_code").alias("animal_code"),
        F.lower(blank_to_null("breed")).alias("breed"),
        "exported_at",
    )
    listed = listed.where((F.col("sheep_id") > 0) & F.col("animal_code").isNotNull())
    states = listed.groupBy("sheep_id", "exported_at").agg(F.min("animal_code").alias("animal_code"), F.min("breed").alias("breed"))
    by_time = Window.partitionBy("sheep_id").orderBy("exported_at")
    known = states.withColumn("breed", F.last("breed", ignorenulls=True).over(by_time))
    version = F.struct("animal_code", "breed")
    changed = known.withColumn("_changed", ~version.eqNullSafe(F.lag(version).over(by_time))).where("_changed")
    return changed.select(
        "sheep_id",
        "animal_code",
        "breed",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
    )


def daily_restatements(fact: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Each control day's figures after every workbook that brought rows of that day.

    Revision 1 is the first report of a day, and its last revision equals the day's present figures. An animal
    counts with the first workbook that reports it, so running sums give distinct animals.
    """
    rows = fact.groupBy("control_date_key", "sheep_key", "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(MEASURE).alias("_sum")
    ).join(_exports(workbooks), "source_file")
    arrival = ["exported_at", "source_file"]
    of_animal = Window.partitionBy("control_date_key", "sheep_key").orderBy(*arrival)
    arrivals = rows.withColumn("_new", (F.row_number().over(of_animal) == 1).cast("int")).groupBy("control_date_key", *arrival).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_sum", "_new")]
    )
    of_day = Window.partitionBy("control_date_key").orderBy(*arrival)
    so_far = of_day.rowsBetween(Window.unboundedPreceding, 0)
    figures = arrivals.select(
        date_of_key("control_date_key"),
        "control_date_key",
        F.row_number().over(of_day).alias("revision"),
        *arrival[::-1],
        F.sum("_n").over(so_far).alias("observations"),
        F.sum("_new").over(so_far).alias("sheep_count"),
        exact_mean(F.sum("_sum").over(so_far), F.sum("_n").over(so_far)).alias("avg_milk_liters"),
    )
    before = F.lag("avg_milk_liters").over(Window.partitionBy("control_date_key").orderBy("revision"))
    change = (F.col("avg_milk_liters") - before).cast("decimal(14,4)")
    return figures.withColumn("change_liters", change).drop("control_date_key")
