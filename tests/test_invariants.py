"""Relations that must hold between jobs on the same dataset."""

from pyspark.sql import functions as F

from lessonscope.plans import departments, geography, tables


def _as_dict(df, key="department", value="number_lessons"):
    return {r[key]: r[value] for r in df.collect()}


def test_geocoded_counts_sum_to_the_booked_coordinate_rows(spark, odd):
    total = departments.department_report_geocoded(spark, odd).agg(
        F.sum("number_lessons")).first()[0]
    assert total == tables.sql_with_params(spark, odd).count()


def test_splits_add_up_to_the_lookup_report(spark, odd):
    whole = _as_dict(departments.department_report_lookup(spark, odd))
    for split in (departments.department_report_by_month, departments.department_report_by_type):
        summed = split(spark, odd).groupBy("department").agg(
            F.sum("number_lessons").alias("number_lessons"))
        assert _as_dict(summed) == whole
    side = departments.department_label_comparison(spark, odd).filter("by_lookup > 0")
    assert _as_dict(side, value="by_lookup") == whole
    totals = departments.report_totals_lookup(spark, odd).first()
    assert (totals.total_lessons, totals.department_groups) == (sum(whole.values()), len(whole))


def test_first_box_is_the_smallest_line_among_containing_boxes(spark, odd):
    pairs = geography.point_in_box(spark, odd)
    first = pairs.groupBy("meeting_point_id").agg(
        F.min_by("department", "line_no").alias("department"))
    labelled = geography.assign_department_by_box(spark, odd)
    expected = {r.meeting_point_id: r.department for r in first.collect()}
    got = {r.meeting_point_id: r.department for r in labelled.collect()}
    assert {k: v for k, v in got.items() if v is not None} == expected
    outside = {r.meeting_point_id for r in geography.points_outside_boxes(spark, odd).collect()}
    assert outside == {k for k, v in got.items() if v is None}


def test_parameterised_report_matches_the_fixed_ones(spark, odd):
    from lessonscope.plans.parameters import (ALL_PARTNERSHIP_TYPES, DEFAULT_END, DEFAULT_START,
                                              DEFAULT_TYPES, LOOKUP_END, LOOKUP_START)
    assert _as_dict(departments.department_report_for(
        spark, odd, ALL_PARTNERSHIP_TYPES, LOOKUP_START, LOOKUP_END, labels="lookup")) == \
        _as_dict(departments.department_report_lookup(spark, odd))
    assert _as_dict(departments.department_report_for(
        spark, odd, ["XX"] + DEFAULT_TYPES, DEFAULT_START, DEFAULT_END)) == \
        _as_dict(departments.department_report_geocoded(spark, odd))
    assert _as_dict(departments.department_report_for(
        spark, odd, DEFAULT_TYPES, DEFAULT_START, DEFAULT_END, labels="box")) == \
        _as_dict(departments.department_report_box(spark, odd))
