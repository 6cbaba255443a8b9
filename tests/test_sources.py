"""Sources and sinks: CSV round trips, single-file publishing, stored results."""

import os

import pytest

from lessonscope.operators.geocoding import build_department_lookup
from lessonscope.sources import csv
from lessonscope.sources.dataset import TABLE_NAMES, Dataset, list_tables, read_table

# Text made up for the test, with the characters CSV must survive.
AWKWARD = [(1, None), (2, ""), (3, " SAS "), (4, 'a, "b"\nc'), (5, "SÀRL\t"), (6, "\\"),
           (7, "x"), (8, "\\N"), (9, '""'), (10, '"')]


def test_csv_keeps_null_empty_and_spaces(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, "instructor_id bigint, partnership_type string")
    folder = str(tmp_path / "out")
    csv.write_csv(df, folder, keep_null=True)
    csv.write_csv(df, folder, keep_null=True)
    back = csv.read_csv_typed(spark, folder, "instructor_id bigint, partnership_type string",
                              keep_null=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_file_publish(spark, tmp_path):
    df = spark.createDataFrame([("75", 3), ("", 2), (None, 1)],
                               "department string, number_lessons bigint").repartition(3)
    folder = str(tmp_path / "results")
    target = csv.write_single_csv(df, folder, "result_2.csv")
    assert os.listdir(folder) == ["result_2.csv"]
    assert open(target).readline().strip() == "department,number_lessons"
    back = csv.read_csv_typed(spark, target, "department string, number_lessons bigint",
                              keep_null=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(FileExistsError):
        csv.write_single_csv(df, folder, "result_2.csv")


def test_export_round_trip_keeps_microseconds_and_rows(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    manifest = dict(csv.export_dataset(spark, odd, out).collect())
    assert set(manifest) == set(TABLE_NAMES)
    for name in ("lessons", "report_requests", "geocoder_replies", "point_departments"):
        source = read_table(spark, odd, name)
        from lessonscope.sources.dataset import TABLE_SCHEMAS
        back = csv.read_csv_typed(spark, f"{out}/{name}", TABLE_SCHEMAS[name], keep_null=True)
        assert manifest[name] == source.count()
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_list_tables_only_names_this_dataset(spark, odd):
    names = [r.table_name for r in list_tables(spark, odd).collect()]
    assert sorted(names) == sorted(TABLE_NAMES)


def test_reading_dataset_types(spark, odd):
    lessons = Dataset(spark, odd).lessons
    assert dict(lessons.dtypes)["lesson_start_at"] == "timestamp_ntz"
    assert isinstance(lessons.first().lesson_id, int)


def test_department_file_reads_with_codes_as_text_and_file_order(spark, tmp_path):
    from lessonscope.operators.boxes import assign_department_by_box
    # Boxes made up for the test, in the published file's layout.
    text = ("Departement,Latitude la plus au nord,Latitude la plus au sud,"
            "Longitude la plus à l’est,Longitude la plus à l’ouest\n"
            "69,46.3,45.4,5.2,4.2\n01,46.5,45.6,6.1,4.7\n2A,42.4,41.3,9.6,8.5\n")
    path = tmp_path / "departments.csv"
    path.write_text(text, encoding="utf-8")
    boxes = csv.read_department_boxes_csv(spark, str(path))
    assert [tuple(r) for r in boxes.collect()] == [
        (1, "69", 46.3, 45.4, 5.2, 4.2), (2, "01", 46.5, 45.6, 6.1, 4.7),
        (3, "2A", 42.4, 41.3, 9.6, 8.5)]
    pts = spark.createDataFrame([(1, 46.0, 5.0)], "meeting_point_id bigint, mp_latitude double, "
                                                  "mp_longitude double")
    assert assign_department_by_box(pts, boxes).first().department == "69"


def test_mixed_case_headers_and_an_index_column_load_typed(spark, tmp_path):
    from lessonscope.operators.columns import select_any_case
    from lessonscope.sources.dataset import TABLE_SCHEMAS
    # An export made up for the test, with a leftover index column.
    path = tmp_path / "lessons.csv"
    path.write_text(
        ",Unnamed: 0,Lesson_id,Instructor_id,Meeting_Point_id,Lesson_start_at,"
        "lesson_created_at,LESSON_DELETED_AT\n"
        "0,0,11,7,3,2020-07-01 10:00:00.000000,2020-06-01 09:30:00.123456,\n"
        "1,1,12,,4,2020-07-02 10:00:00.000000,,2020-06-03 00:00:00.000000\n")
    text = csv.read_csv_strings(spark, str(path))
    schema = TABLE_SCHEMAS["lessons"]
    names = [c.split()[0] for c in schema.split(", ")]
    typed = select_any_case(text, [n.upper() for n in names], schema)
    assert typed.dtypes == [tuple(c.split()) for c in schema.split(", ")]
    first = typed.orderBy("lesson_id").first()
    assert (first.lesson_id, first.instructor_id, first.lesson_deleted_at) == (11, 7, None)
    assert first.lesson_created_at.microsecond == 123456


def test_report_on_an_export_equals_the_report_on_its_source(spark, odd, tmp_path):
    from lessonscope.plans.departments import department_report_lookup
    out = str(tmp_path / "export")
    csv.export_dataset(spark, odd, out)
    assert {r[0] for r in list_tables(spark, f"csv:{out}").collect()} == set(TABLE_NAMES)
    exported = department_report_lookup(spark, f"csv:{out}").collect()
    assert sorted(exported, key=str) == sorted(department_report_lookup(spark, odd).collect(), key=str)


def test_files_without_free_text_are_split(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id AS meeting_point_id", "id / 7 AS mp_latitude", "-id / 3 AS mp_longitude")
    path = csv.write_single_csv(rows, str(tmp_path), "points.csv")
    schema = "meeting_point_id bigint, mp_latitude double, mp_longitude double"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        split = csv.read_csv_typed(spark, path, schema, keep_null=True)
        text = csv.read_csv_strings(spark, path, free_text=False)
        assert split.rdd.getNumPartitions() > 4 and text.rdd.getNumPartitions() > 4
        assert csv.read_csv_strings(spark, path).rdd.getNumPartitions() == 1
        assert split.exceptAll(rows).count() == 0 and split.count() == text.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
