"""Physical plans: no pair enumeration, no Python in the relational reports,
filters and column pruning reach the Parquet scans, rank limits before the
shuffle, and answers that do not depend on the partition count."""

import pytest

from lessonscope.plans import departments, geocoding, geography, milestones, requests


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [departments.department_report_lookup, departments.lessons_per_department,
              departments.department_report_by_month, departments.department_label_comparison,
              geography.point_in_box, geography.assign_department_by_box,
              geocoding.reverse_geocode, requests.report_request_batch,
              milestones.nth_lesson, milestones.top_instructors]


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_pairs_and_no_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert banned not in text, banned


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = formatted(milestones.lessons_per_instructor(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    lessons = next(p for p in pushed if "lesson_created_at" in p)
    assert "IsNotNull(lesson_created_at)" in lessons and "IsNull(lesson_deleted_at)" in lessons
    assert "GreaterThanOrEqual(lesson_start_at" in lessons
    assert "LessThanOrEqual(lesson_start_at" in lessons
    assert any("IsNull(booking_deleted_at)" in p for p in pushed)
    assert schemas and not any("meeting_point_id" in s or "booking_id" in s for s in schemas)


def test_nth_lesson_cuts_groups_before_the_shuffle(spark, sf001):
    text = milestones.nth_lesson(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in text and "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [departments.department_report_lookup,
                                 milestones.rank_lessons, requests.report_request_batch])
def test_answers_do_not_depend_on_partitioning(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(job(spark, odd).collect(), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(job(spark, odd).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
