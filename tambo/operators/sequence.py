"""Per-series lag and trailing aggregates whose work per task stays bounded.

A window ``PARTITION BY series ORDER BY ...`` sends a whole series to one
task, and one series (for instance the placeholder tag given to unidentified
animals) can hold a large share of all rows. Here rows are range-partitioned
on series and order together, so a long series spreads over many partitions.
Each partition receives as *halo* the last ``lookback`` rows that precede it;
a window over partition plus halo then gives exactly the values of the
full-series window. All series take this one path.

Halos come from a table of at most ``lookback`` rows per partition, whose size
depends on the number of partitions and not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.session import checkpoint_dir


def trailing_stats(
    df: DataFrame, series: str, order: Sequence[str], value: str, lookback: int = 4, min_rows: int = 1
) -> DataFrame:
    """Add previous_value, trailing_sum and trailing_count to each row of each series.

    ``order`` must be unique within a series. Series with fewer than
    ``min_rows`` rows are dropped; trailing values cover the row and up to
    ``lookback`` earlier rows. The partitioned rows are checkpointed, so the
    halos and the rows see one assignment.
    """
    if min_rows > 1:
        sizes = df.groupBy(series).agg(F.count(F.lit(1)).alias("_rows"))
        df = df.join(sizes.where(F.col("_rows") >= min_rows).select(series), series, "left_semi")
    checkpoint_dir(df.sparkSession)
    keys = [series, *order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (
        df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in keys])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    from_end = Window.partitionBy("_part").orderBy(*[F.col(c).desc_nulls_last() for c in keys])
    tails = (
        members.select("_part", *keys, value)
        .withColumn("_from_end", F.row_number().over(from_end))
        .where(F.col("_from_end") <= lookback)
        .groupBy("_part")
        .agg(F.sort_array(F.collect_list(F.struct(*keys, F.col(value).alias("_v")))).alias("_tail"))
    )
    # Every partition in this table holds a row, so the last ``lookback`` of them hold enough.
    before = Window.orderBy("_part").rowsBetween(-lookback, -1)
    halos = (
        tails.select("_part", F.flatten(F.collect_list("_tail").over(before)).alias("_halo"))
        .select("_part", F.explode(F.slice("_halo", F.greatest(F.size("_halo") - lookback + 1, F.lit(1)), lookback)).alias("_h"))
        .select("_part", *[F.col(f"_h.{c}").alias(c) for c in keys], F.col("_h._v").alias(value), F.lit(True).alias("_is_halo"))
    )
    both = members.withColumn("_is_halo", F.lit(False)).unionByName(halos, allowMissingColumns=True)
    rows = Window.partitionBy("_part", series).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    trailing = rows.rowsBetween(-lookback, 0)
    return both.withColumns({
        "previous_value": F.lag(value, 1).over(rows),
        "trailing_sum": F.sum(value).over(trailing),
        "trailing_count": F.count(value).over(trailing),
    }).where(~F.col("_is_halo")).drop("_is_halo", "_part")
