import datetime as dt
import gzip
import json

from quarry.plans.review_dump import load_review_dump, loaded_reviews

# Made-up review texts that a careless reader would change.
TEXTS = ["", "  spaces at both ends \t", 'quote " and \\ backslash', "line\nbreak\r\nand return\r", "é 日本   😀", "Case Kept", '{"a": 1}', "], {"]
# Deliberately damaged lines, made up for the test.
BROKEN = ['{"review_id": "x1", "stars": 3', '{"review_id": "x2"} {"review_id": "x3"}', '{"review_id": "x4"}, {"review_id": "x5"}',
          '{"review_id": "x6"} tail', '{"review_id": "x7"}]', '{"review_id": "x8"}] }', '[{"review_id": "x9"}]', "plain words", '{"stars": 4}',
          '{"review_id": null}', '"text"', "17", "null"]


def _line(i, text, **more):
    return json.dumps({"review_id": f"r{i}", "business_id": "b", "user_id": "u", "stars": 4, "date": "2015-03-29T02:30:00.123456Z",
                       "text": text, "votes": {"funny": 1, "useful": i}, **more}, ensure_ascii=bool(i % 2))


def test_dump_loads_exactly(spark, tmp_path):
    good = [_line(i, t, extra={"deep": [1, {"x": None}]}) for i, t in enumerate(TEXTS)]
    (tmp_path / "dump").mkdir()
    with gzip.open(tmp_path / "dump" / "a.json.gz", "wt", encoding="utf-8", newline="") as out:
        out.write("\n".join([*good, "", "   ", *BROKEN[:6]]) + "\n")
    (tmp_path / "dump" / "b.json").write_text("\n".join([good[2], good[2] + "\r", *BROKEN[6:]]), encoding="utf-8")
    report = load_review_dump(spark, str(tmp_path / "dump"), str(tmp_path / "out"))
    assert (report.loaded, report.repeated, report.rejected) == (len(TEXTS), 2, len(BROKEN))
    rows = {r.review_id: r for r in loaded_reviews(spark, str(tmp_path / "out")).collect()}
    assert {k: r.text for k, r in rows.items()} == {f"r{i}": t for i, t in enumerate(TEXTS)}
    assert all(r.useful == int(k[1:]) and r.stars == 4 for k, r in rows.items())
    assert {r.review_date for r in rows.values()} == {dt.datetime(2015, 3, 29, 2, 30, 0, 123456)}
    rejected = {(r.line, r.file_name) for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()}
    assert rejected == {(x, "a.json.gz" if i < 6 else "b.json") for i, x in enumerate(BROKEN)}


def test_missing_fields_and_dates(spark, tmp_path):
    lines = ['{"review_id": "a"}', '{"review_id": "b", "date": "2016-02-01"}', '{"review_id": "c", "date": "2016-02-01T10:00:00"}',
             '{"review_id": "d", "date": "2016-02-01T10:00:00+02:00"}', '{"review_id": "e", "date": "no date"}']
    (tmp_path / "dump.json").write_text("\n".join(lines))
    load_review_dump(spark, str(tmp_path / "dump.json"), str(tmp_path / "out"))
    got = {r.review_id: r.review_date for r in loaded_reviews(spark, str(tmp_path / "out")).collect()}
    at = lambda *t: dt.datetime(2016, 2, 1, *t)
    assert got == {"a": None, "b": at(), "c": at(10), "d": at(8), "e": None}
