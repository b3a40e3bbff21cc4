"""Streams over tables that are stored as folders of part files."""

import datetime as dt

import pytest

from quarry.streaming import history, jobs, learners, scoring

DAY = dt.datetime(2016, 1, 1, 12)
# Made-up rows: six votes of two kinds on two posts.
VOTES = [("Votes.xml", i, f'<row Id="{i}" PostId="{i % 2}" VoteTypeId="{2 + i % 2}" CreationDate="2016-01-01T00:00:00.000" />')
         for i in range(1, 7)]
# Made-up posts of one day, station reports of one day, and reviews of two years whose words tell the stars.
POSTS = [(i, DAY) for i in range(1, 6)]
REPORTS = [("S1", 2016, 1, 1, hour, 10 * hour) for hour in range(6)]
REVIEWS = [(f"r{i}", "great warm" if i % 2 else "awful cold", 5 if i % 2 else 1, DAY.replace(year=2015 + i // 20)) for i in range(30)]
TABLES = {
    "vote_rows": (VOTES, "file_name string, line_no long, line string"),
    "posts": (POSTS, "id long, creation_date timestamp"),
    "weather_obs": (REPORTS, "station_id string, year int, month int, day int, hour int, temp int"),
    "reviews": (REVIEWS, "review_id string, text string, stars int, review_date timestamp"),
}


def scored_ids(spark, data_dir):
    return scoring.review_stream_scores(spark, data_dir).select("review_id")


def reviews_by_period(spark, data_dir):
    return learners.stream_review_partial_fit(spark, data_dir).select("period", "reviews")


CASES = [
    (jobs.vote_stream_tallies, {(2, 3), (3, 3)}),
    (jobs.post_vote_state_stream, {(0, 3, 0, 0), (1, 0, 3, 0)}),
    (history.live_posts_against_history, {(DAY.date(), 5, None, None, None, None)}),
    (jobs.site_event_stream, {(DAY.date(), "post", 5), (DAY.date(), "vote", 6)}),
    (jobs.daily_report_stream, {("S1", DAY.date(), 6, 5.0)}),
    (scored_ids, {(f"r{i}",) for i in range(20, 30)}),
    (reviews_by_period, {(2015, 20), (2016, 10)}),
    (jobs.vote_windows, {(DAY.date(), 2, 3), (DAY.date(), 3, 3)}),
]


@pytest.mark.parametrize("report,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_all_part_files_are_streamed(spark, tmp_out, report, want):
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    assert {tuple(r) for r in report(spark, tmp_out).collect()} == want
