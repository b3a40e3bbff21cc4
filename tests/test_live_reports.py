import datetime as dt
import math
import random

import pytest

from quarry.streaming import history, scoring
from quarry.streaming.runner import StreamRun
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_live_posts_equal_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(history.live_posts_against_history(spark, data_dir), history.LIVE_POSTS_AGAINST_HISTORY_SQL, data_dir)


def test_live_posts_count_once_over_restarts(spark, tmp_out):
    # Made-up posts: Fridays of December 2015 had 4, 0, 2 and 1 posts; Friday 2016-01-01 gets 3, one of them sent three times.
    day = lambda *d: dt.datetime(*d, 12)
    past = [(1, day(2015, 12, 4)), (2, day(2015, 12, 4)), (3, day(2015, 12, 4)), (4, day(2015, 12, 4)), (5, day(2015, 12, 18)),
            (6, day(2015, 12, 18)), (7, day(2015, 12, 25)), (7, day(2015, 12, 25))]
    write = lambda rows, path: spark.createDataFrame(rows, "id long, creation_date timestamp").coalesce(1).write.mode("append").parquet(path)
    write(past, f"{tmp_out}/posts.parquet")
    run = StreamRun(checkpoint=f"{tmp_out}/ck", output=f"{tmp_out}/out")
    go = lambda: history.live_posts_against_history(spark, tmp_out, run, 1, f"{tmp_out}/live").collect()
    write([(10, day(2016, 1, 1)), (11, day(2016, 1, 1)), (10, day(2016, 1, 1))], f"{tmp_out}/live/posts")
    assert [(r.posts, r.q1, r.median, r.q3, r.position) for r in go()] == [(2, 0.75, 1.5, 2.5, "within")]
    write([(10, day(2016, 1, 1)), (12, day(2016, 1, 1))], f"{tmp_out}/live/posts")
    write([(13, day(2016, 1, 2))], f"{tmp_out}/live/posts")
    assert {(r.date.day, r.posts, r.position) for r in go()} == {(1, 3, "above"), (2, 1, "above")}
    assert len(go()) == 2


def test_days_without_history_have_no_quartiles(spark, tmp_out):
    rows = spark.createDataFrame([(1, dt.datetime(2016, 5, 1))], "id long, creation_date timestamp")
    rows.write.parquet(f"{tmp_out}/posts.parquet")
    rows.write.parquet(f"{tmp_out}/live/posts")
    run = StreamRun(checkpoint=f"{tmp_out}/ck", output=f"{tmp_out}/out")
    got = history.live_posts_against_history(spark, tmp_out, run, live_dir=f"{tmp_out}/live").collect()
    assert [tuple(r) for r in got] == [(dt.date(2016, 5, 1), 1, None, None, None, None)]


def test_streamed_scores_equal_batch_scores(spark, tmp_out):
    # Made-up reviews whose words tell the stars; some texts are empty, some reviews come again.
    rng = random.Random(4)
    words = {1: "awful cold", 3: "fair plain", 5: "great warm"}
    def reviews(ids, year):
        rows = []
        for i in ids:
            stars = rng.choice([1, 3, 5])
            rows.append((f"r{i}", "" if i % 17 == 0 else f"{words[stars]} meal number {i % 7}", stars, dt.datetime(year, 3, 1)))
        return rows
    write = lambda rows, path: spark.createDataFrame(rows, "review_id string, text string, stars int, review_date timestamp").coalesce(1).write.mode("append").parquet(path)
    old, new = reviews(range(200), 2015), reviews(range(200, 300), 2016)
    write(old, f"{tmp_out}/reviews.parquet")
    scoring.save_star_model(spark, tmp_out, f"{tmp_out}/model")
    run = StreamRun(checkpoint=f"{tmp_out}/ck", output=f"{tmp_out}/out")
    go = lambda: scoring.review_stream_scores(spark, tmp_out, run, f"{tmp_out}/model", 1, f"{tmp_out}/live").collect()
    write(new[:40] + new[:5], f"{tmp_out}/live/reviews")
    assert len(go()) == 40
    write(new[30:], f"{tmp_out}/live/reviews")
    write(new[:10] + old[:3], f"{tmp_out}/live/reviews")
    got = go()
    assert len(got) == 100 and {r.review_id for r in got} == {r[0] for r in new}

    from pyspark.ml import PipelineModel
    batch = PipelineModel.load(f"{tmp_out}/model").transform(spark.createDataFrame(new, "review_id string, text string, stars int, review_date timestamp"))
    want = {r.review_id: r.predicted for r in batch.collect()}
    assert all(math.isfinite(r.predicted) and math.isclose(r.predicted, want[r.review_id], rel_tol=1e-9) for r in got)
    mean = sum(r[2] for r in old) / len(old)
    error = lambda predicted: sum((predicted(r[0]) - r[2]) ** 2 for r in new)
    assert error(want.get) < 0.3 * error(lambda _: mean)
