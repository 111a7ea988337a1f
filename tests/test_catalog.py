from pyspark.sql import functions as F

from tambo import jobs
from tambo.plans.catalog import TABLE_NOTES


def test_dictionary_describes_the_published_tables(spark, sample_dir):
    found = jobs.star_catalog(spark, sample_dir).collect()
    wh = jobs.warehouse_for(spark, sample_dir)
    assert {r.table_name for r in found} == set(TABLE_NOTES)
    assert {r.column_name for r in found if r.null_values} == {"max_days_in_milk"}
    for name in TABLE_NOTES:
        table = spark.table(f"{wh.star_namespace}.{name}")
        rows = [r for r in found if r.table_name == name]
        assert [(r.column_name, r.data_type) for r in rows] == table.dtypes
        exact = table.agg(*[F.count_distinct(c).alias(c) for c in table.columns]).first()
        assert [r.distinct_values for r in rows] == list(exact)
        assert rows[0].distinct_values == table.count()
        described = spark.sql(f"DESCRIBE {wh.star_namespace}.{name}").collect()
        assert all(r.comment for r in described)


def test_export_folders_do_not_share_names(spark):
    one, other = (jobs.warehouse_for(spark, f"/exports/{name}") for name in ("north", "south"))
    assert one.mart_namespace != other.mart_namespace and one.star_namespace != other.star_namespace
