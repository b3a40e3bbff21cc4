import pytest

from quarry.plans import inspections as q
from tests.oracle import assert_matches_sql, duck

CASES = [
    (q.null_entries, q.NULL_ENTRIES_SQL),
    (q.inspections_merge_duplicates, q.INSPECTIONS_MERGE_DUPLICATES_SQL),
    (q.score_by_zipcode, q.SCORE_BY_ZIPCODE_SQL),
    (q.score_by_borough, q.SCORE_BY_BOROUGH_SQL),
    (q.score_by_cuisine, q.SCORE_BY_CUISINE_SQL),
    (q.violation_by_cuisine, q.VIOLATION_BY_CUISINE_SQL),
    (q.grades_by_borough, q.GRADES_BY_BOROUGH_SQL),
    (q.inspection_intervals, q.INSPECTION_INTERVALS_SQL),
    (q.violation_descriptions, q.VIOLATION_DESCRIPTIONS_SQL),
    (q.restaurant_latest_inspection, q.RESTAURANT_LATEST_INSPECTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_zipcode_threshold_is_a_parameter(spark, sf):
    # With a low threshold the report is not empty and every zip passes it.
    pdf = q.score_by_zipcode(spark, sf, min_restaurants=5).toPandas()
    assert len(pdf) > 0 and (pdf.restaurants > 5).all()


def test_borough_tests_statistics_and_decision(spark, sf):
    got = q.borough_score_tests(spark, sf).toPandas().sort_values("borough")
    want = duck(sf).execute(q.borough_score_statistics_sql()).df().sort_values("borough")
    assert list(got.borough) == list(want.borough)
    assert (abs(got.t.values - want.t.values) < 1e-9).all()
    assert ((got.p_value >= 0) & (got.p_value <= 1)).all()
    m = len(got)
    assert (got.reject == (got.p_value <= 0.05 / m)).all()


def test_write_merged_reports_counts(spark, sf, tmp_out):
    stats = q.write_merged_inspections(spark, sf, tmp_out + "/merged")
    assert stats["merged_away"] == stats["input_rows"] - stats["reports"] >= 0
