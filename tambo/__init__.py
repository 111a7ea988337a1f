"""Milk-recording warehouse and yield analyses on Spark.

``tambo.jobs`` holds the runnable jobs, each a function of (spark, source_dir)
returning a DataFrame. The building blocks live in ``functions`` (column
expressions), ``sources`` (reading and checking export tables), ``operators``
(scale-safe numbering, tiling, windows and lookups), ``plans`` (cleaning,
validation, star, analyses, marts, warehouse, incremental loading) and
``streaming`` (daily totals from arriving workbooks).
"""
