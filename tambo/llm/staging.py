"""Tables that the corpus operators write between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tambo.session import work_root

ROWS_PER_BATCH = 1000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    This cuts lineage: a lost executor repeats reads of files, not the work
    that made them.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers at most ``ROWS_PER_BATCH`` rows at once, as texts may be very long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)
