import datetime as dt
import random
from collections import Counter

import pytest

from quarry.operators.evaluation import class_report
from quarry.operators.features import flatten_json_features
from quarry.plans import inspection_grades, rating_drivers

BUSINESS = ("business_id string, review_count int, is_open int, latitude double, longitude double, categories array<string>, "
            "attributes string, stars double")


@pytest.mark.parametrize("kind, feature", [("column", "review_count"), ("category", "Bars"), ("attribute", "Price_high")])
def test_a_single_cause_ranks_first(spark, kind, feature):
    # Made-up businesses whose stars follow from one feature.
    rng, rows = random.Random(2), []
    for i in range(600):
        count, bar, high = rng.randrange(200), rng.random() < 0.5, rng.random() < 0.5
        cause = {"column": count > 90, "category": bar, "attribute": high}[kind]
        rows.append((f"b{i}", count, i % 2, rng.uniform(30, 40), rng.uniform(-90, -80), ["Food", *(["Bars"] if bar else [])],
                     f'{{"Price": "{"high" if high else "low"}", "Parking": {{"lot": {str(rng.random() < 0.5).lower()}}}}}', 4.5 if cause else 1.5))
    found = rating_drivers.rating_drivers(spark.createDataFrame(rows, BUSINESS)).toPandas()
    assert set(found.model) == {"tree", "forest", "boosted"} and len(found) == 3 * (4 + 2 + 3)
    for _, own in found.groupby("model"):
        top = own.sort_values("importance").iloc[-1]
        # A price is either high or low, so both of its indicators carry the cause.
        assert (top.kind, top.feature) == (kind, feature) or kind == "attribute" and top.feature == "Price_low"
        assert abs(own.importance.sum() - 1) < 1e-9 and own.importance.min() >= 0
        assert own.test_mse.nunique() == 1 and own.test_mse.iloc[0] < 0.2 * 2.25


def test_equal_stars_give_no_importance(spark):
    rows = [(f"b{i}", i, 1, 1.0 * i, 2.0, [], None, 3.0) for i in range(40)]
    found = rating_drivers.rating_drivers(spark.createDataFrame(rows, BUSINESS)).toPandas()
    assert len(found) == 12 and (found.importance == 0).all() and (found.test_mse.abs() < 1e-12).all()


def test_joined_names_give_one_feature(spark):
    df = spark.createDataFrame([(1, '{"a": {"b": 1}, "a_b": 2}')], "id int, j string")
    assert [tuple(r) for r in flatten_json_features(df, "id", "j").collect()] == [(1, "a_b", 2.0)]


def _inspections(n, noise=0.05):
    """Made-up restaurants whose next grade follows from the last: A, then B, then C, then A."""
    rng, rows = random.Random(8), []
    for camis in range(n):
        grade = rng.choice("ABC")
        for i in range(8):
            day = dt.datetime(2011, 1, 1) + dt.timedelta(days=200 * i + camis % 50)
            rows += [(camis, day, grade, {"A": 5, "B": 20, "C": 40}[grade], camis % 5, "Bronx ")] * rng.choice([1, 2])
            rows += [(camis, day + dt.timedelta(days=30), "Not Yet Graded", None, camis % 5, None)] if i % 3 == 0 else []
            grade = rng.choice("ABC") if rng.random() < noise else {"A": "B", "B": "C", "C": "A"}[grade]
    return rows


INSPECTION = "camis long, inspection_date timestamp, current_grade string, score int, cuisine_code int, boro string"


def test_grades_follow_from_earlier_ones(spark, tmp_out):
    rows = _inspections(200)
    spark.createDataFrame(rows, INSPECTION).write.parquet(f"{tmp_out}/inspections.parquet")
    report = inspection_grades.inspection_grade_model(spark, tmp_out).toPandas().set_index("grade")
    later = Counter({(r[0], r[1]): r[2] for r in rows if r[1] >= dt.datetime(2014, 1, 1) and r[2] in "ABC"}.values())
    assert report.support.to_dict() == dict(later) and report.predicted.sum() == report.support.sum()
    assert (report.accuracy > 0.85).all() and max(later.values()) / sum(later.values()) < 0.5


def test_later_inspections_change_no_prediction(spark):
    rows, cut = _inspections(60), dt.datetime(2014, 6, 1)
    go = lambda rows: {(r.camis, r.inspection_date): r.predicted for r in inspection_grades.predicted_grades(spark.createDataFrame(rows, INSPECTION)).collect()}
    early = go([r for r in rows if r[1] < cut])
    changed = go([r if r[1] < cut else (r[0], r[1], "A", 99, 4, "Queens") for r in rows])
    assert early and all(changed[k] == grade for k, grade in early.items())


def test_class_report_by_hand(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "B"), ("B", "B")], "y string, p string")
    got = {r["class"]: tuple(r)[1:] for r in class_report(df, "y", "p", ["A", "B", "C"]).collect()}
    assert got == {"A": (2, 1, 1, 1.0, 0.5, 2 / 3, 0.75), "B": (2, 3, 2, 2 / 3, 1.0, 0.8, 0.75), "C": (0, 0, 0, None, None, None, 0.75)}
    assert all(r.accuracy is None and r.support == 0 for r in class_report(df.limit(0), "y", "p", ["A", "B"]).collect())
