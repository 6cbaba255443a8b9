"""A dataset registered in a catalog namespace reads and lists like a folder."""

from lessonscope.plans import departments, tables
from lessonscope.sources.dataset import TABLE_NAMES, table_path


def test_catalog_dataset(spark, odd, tmp_path):
    namespace = "lessons_catalog_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{tmp_path}/db'")
    for name in TABLE_NAMES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet "
                  f"LOCATION '{table_path(odd, name)}'")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.lessons_view AS "
              f"SELECT * FROM {namespace}.lessons")
    root = f"catalog:{namespace}"
    listed = sorted(r.table_name for r in tables.list_tables(spark, root).collect())
    assert listed == sorted(TABLE_NAMES)
    from_catalog = sorted(departments.department_report_lookup(spark, root).collect(), key=str)
    from_folder = sorted(departments.department_report_lookup(spark, odd).collect(), key=str)
    assert from_catalog == from_folder
