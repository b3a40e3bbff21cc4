import os

import pytest

from quarry.streaming import jobs
from quarry.streaming.runner import StreamRun
from tests.oracle import assert_frames_match, assert_matches_sql, duck

CASES = [
    (jobs.vote_stream_tallies, jobs.VOTE_STREAM_TALLIES_SQL),
    (jobs.post_vote_state_stream, jobs.POST_VOTE_STATE_STREAM_SQL),
    (jobs.site_event_stream, jobs.SITE_EVENT_STREAM_SQL),
    (jobs.daily_report_stream, jobs.DAILY_REPORT_STREAM_SQL),
    (jobs.vote_windows, jobs.VOTE_WINDOWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_final_equals_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def _split_table(spark, src, name, dest, parts, order):
    """Write a table as several files, in order, so a stream sees them arrive one by one."""
    df = spark.read.parquet(f"{src}/{name}.parquet").toPandas().sort_values(order).reset_index(drop=True)
    os.makedirs(f"{dest}/{name}", exist_ok=True)
    size = (len(df) + parts - 1) // parts
    files = []
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        path = f"{dest}/{name}/part-{i:03d}.parquet"
        files.append((path, chunk))
    return files


@pytest.mark.parametrize("fn,name,sql,order", [
    (jobs.vote_stream_tallies, "vote_rows", jobs.VOTE_STREAM_TALLIES_SQL, ["file_name", "line_no"]),
    (jobs.post_vote_state_stream, "vote_rows", jobs.POST_VOTE_STATE_STREAM_SQL, ["file_name", "line_no"]),
    (jobs.daily_report_stream, "weather_obs", jobs.DAILY_REPORT_STREAM_SQL, ["station_id", "year", "month", "day"]),
])
def test_restart_neither_loses_nor_double_counts(spark, sf, tmp_out, fn, name, sql, order):
    import pyarrow as pa
    import pyarrow.parquet as pq
    files = _split_table(spark, sf, name, tmp_out, 4, order)
    run = StreamRun(checkpoint=f"{tmp_out}/ck", output=f"{tmp_out}/out")
    for path, chunk in files[:2]:
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)
    first = fn(spark, tmp_out, run=run, max_files_per_trigger=1, folder=True).count()
    assert first > 0
    # Re-running with nothing new changes nothing.
    again = fn(spark, tmp_out, run=run, max_files_per_trigger=1, folder=True)
    assert again.count() == first
    for path, chunk in files[2:]:
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)
    final = fn(spark, tmp_out, run=run, max_files_per_trigger=1, folder=True)
    want = duck(sf).execute(sql).df()
    assert_frames_match(final.toPandas(), want)
