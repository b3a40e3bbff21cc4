"""Restaurant inspection reports.

The raw table has one row per violation cited at an inspection, so an
inspection's score and grade repeat on each of its rows, and re-delivered
rows may lack values their twin carries.  The reports below merge those
copies, find each restaurant's latest scored inspection and summarise by
zip code, borough and cuisine.

Each ``*_SQL`` constant states the same report in DuckDB SQL over tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import t_p_value
from quarry.operators.relational import latest_per_key, lift_pairs, merge_duplicates, pivot_counts
from quarry.sources.tables import read_table

NOT_BOROUGHS = ("MISSING", "")
REPORT_KEYS = ["camis", "inspection_date", "violation_code"]
MERGED_COLS = ["score", "current_grade", "zipcode", "boro", "cuisine_code"]


def _borough(col: str = "boro"):
    return F.upper(F.trim(F.col(col)))


def _scored(inspections: DataFrame) -> DataFrame:
    return inspections.filter(F.col("score").isNotNull())


def latest_scores(inspections: DataFrame) -> DataFrame:
    """Each restaurant's score at its latest scored inspection: ``(camis, inspection_date, score)``."""
    scored = _scored(inspections).select("camis", "inspection_date", "score")
    return latest_per_key(scored, ["camis"], "inspection_date", ["score"])


def restaurant_boroughs(inspections: DataFrame) -> DataFrame:
    """Normalised borough of each restaurant, leaving out unknown areas."""
    b = inspections.select("camis", _borough().alias("borough"))
    b = b.filter(~F.col("borough").isin(*NOT_BOROUGHS))
    return b.groupBy("camis").agg(F.max("borough").alias("borough"))


# --- reports -----------------------------------------------------------------

def null_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many inspection rows there are and how many lack a score."""
    ins = read_table(spark, data_dir, "inspections")
    return ins.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("score").isNull()).alias("null_scores"))


NULL_ENTRIES_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM inspections
"""


def merged_inspections(inspections: DataFrame) -> DataFrame:
    """One row per (camis, inspection_date, violation_code) report, copies merged."""
    return merge_duplicates(inspections, REPORT_KEYS, MERGED_COLS)


def inspections_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspections table with repeated report rows merged into one."""
    return merged_inspections(read_table(spark, data_dir, "inspections"))


INSPECTIONS_MERGE_DUPLICATES_SQL = """
SELECT camis, inspection_date, violation_code, max(score) AS score,
       max(current_grade) AS current_grade, max(zipcode) AS zipcode, max(boro) AS boro,
       max(cuisine_code) AS cuisine_code
FROM inspections GROUP BY camis, inspection_date, violation_code
"""


def write_merged_inspections(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the merged table as Parquet and report how many rows were merged away."""
    ins = read_table(spark, data_dir, "inspections")
    merged = merged_inspections(ins)
    merged.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path).count()
    raw = ins.count()
    return {"input_rows": raw, "reports": written, "merged_away": raw - written}


def score_by_zipcode(spark: SparkSession, data_dir: str, min_restaurants: int = 100) -> DataFrame:
    """Mean latest score per zip code, for zip codes with more than ``min_restaurants`` restaurants."""
    ins = read_table(spark, data_dir, "inspections")
    zips = (ins.filter(F.col("zipcode").isNotNull())
               .groupBy("camis").agg(F.max(F.trim("zipcode")).alias("zipcode")))
    per = latest_scores(ins).join(zips, "camis")
    return (per.groupBy("zipcode")
               .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants"))
               .filter(F.col("restaurants") > min_restaurants))


SCORE_BY_ZIPCODE_SQL = """
WITH latest AS (
  SELECT camis, arg_max(score, inspection_date) AS score
  FROM inspections WHERE score IS NOT NULL GROUP BY camis),
zips AS (
  SELECT camis, max(trim(zipcode)) AS zipcode FROM inspections
  WHERE zipcode IS NOT NULL GROUP BY camis)
SELECT z.zipcode, avg(l.score) AS mean_score, count(*) AS restaurants
FROM latest l JOIN zips z USING (camis)
GROUP BY z.zipcode HAVING count(*) > 100
"""


def _latest_by_borough(ins: DataFrame) -> DataFrame:
    return latest_scores(ins).join(restaurant_boroughs(ins), "camis")


def score_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest inspection score of restaurants per borough (names in capitals)."""
    ins = read_table(spark, data_dir, "inspections")
    return (_latest_by_borough(ins).groupBy("borough")
            .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("restaurants")))


_LATEST_BY_BOROUGH_SQL = """
WITH latest AS (
  SELECT camis, arg_max(score, inspection_date) AS score
  FROM inspections WHERE score IS NOT NULL GROUP BY camis),
boros AS (
  SELECT camis, max(upper(trim(boro))) AS borough FROM inspections
  WHERE upper(trim(boro)) NOT IN ('MISSING', '') GROUP BY camis),
per AS (SELECT l.camis, b.borough, l.score FROM latest l JOIN boros b USING (camis))
"""

SCORE_BY_BOROUGH_SQL = _LATEST_BY_BOROUGH_SQL + """
SELECT borough, avg(score) AS mean_score, count(*) AS restaurants FROM per GROUP BY borough
"""


def _with_cuisine(spark: SparkSession, data_dir: str, ins: DataFrame) -> DataFrame:
    codes = read_table(spark, data_dir, "cuisine_codes").select(
        "cuisine_code", F.col("description").alias("cuisine"))
    # cuisine_codes is a fixed lookup; adaptive execution broadcasts it after
    # measuring it, and falls back to a shuffle join if it were ever large.
    return ins.join(codes, "cuisine_code")


def score_by_cuisine(spark: SparkSession, data_dir: str, min_reports: int = 100) -> DataFrame:
    """Mean score per cuisine over every scored row, for cuisines with enough rows."""
    ins = _scored(read_table(spark, data_dir, "inspections")).select("cuisine_code", "score")
    per = (ins.groupBy("cuisine_code")
              .agg(F.sum("score").alias("__s"), F.count(F.lit(1)).alias("reports")))
    # Aggregate by code first (map-side combine), then attach names and merge
    # codes that share a description.
    named = _with_cuisine(spark, data_dir, per)
    return (named.groupBy("cuisine")
                 .agg((F.sum("__s") / F.sum("reports")).alias("mean_score"),
                      F.sum("reports").cast("bigint").alias("reports"))
                 .filter(F.col("reports") >= min_reports))


SCORE_BY_CUISINE_SQL = """
SELECT c.description AS cuisine, avg(i.score) AS mean_score, count(*) AS reports
FROM inspections i JOIN cuisine_codes c USING (cuisine_code)
WHERE i.score IS NOT NULL
GROUP BY c.description HAVING count(*) >= 100
"""


def violation_by_cuisine(spark: SparkSession, data_dir: str, min_pair: int = 100, k: int = 20,
                         valid_after: str = "2014-01-01") -> DataFrame:
    """The violations most over-represented for a cuisine, among codes still in use."""
    ins = read_table(spark, data_dir, "inspections")
    rows = ins.filter(F.col("score").isNotNull() & F.col("violation_code").isNotNull())
    current = (read_table(spark, data_dir, "violation_codes")
               .filter(F.col("end_date") > F.lit(valid_after).cast("timestamp_ntz"))
               .select("violation_code").distinct())
    rows = rows.join(current, "violation_code", "left_semi")
    rows = _with_cuisine(spark, data_dir, rows.select("cuisine_code", "violation_code"))
    return lift_pairs(rows, "cuisine", "violation_code", min_pair, k)


VIOLATION_BY_CUISINE_SQL = """
WITH r AS (
  SELECT c.description AS cuisine, i.violation_code
  FROM inspections i JOIN cuisine_codes c USING (cuisine_code)
  WHERE i.score IS NOT NULL AND i.violation_code IS NOT NULL
    AND i.violation_code IN (SELECT violation_code FROM violation_codes
                             WHERE end_date > TIMESTAMP '2014-01-01')),
p AS (SELECT cuisine, violation_code, count(*) AS n FROM r GROUP BY ALL),
a AS (SELECT cuisine, sum(n) AS na FROM p GROUP BY ALL),
b AS (SELECT violation_code, sum(n) AS nb FROM p GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM p)
SELECT p.cuisine, p.violation_code, (p.n / a.na) / (b.nb / t.total) AS ratio, p.n AS count
FROM p JOIN a USING (cuisine) JOIN b USING (violation_code), t
WHERE p.n > 100
ORDER BY ratio DESC, p.cuisine, p.violation_code LIMIT 20
"""


def grades_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections by grade (A, B, C, other) for each borough."""
    ins = read_table(spark, data_dir, "inspections")
    per_inspection = (ins.select("camis", "inspection_date", _borough().alias("borough"), "current_grade")
                         .groupBy("camis", "inspection_date")
                         .agg(F.max("current_grade").alias("grade"),
                              F.max(F.when(~F.col("borough").isin(*NOT_BOROUGHS), F.col("borough"))).alias("borough"))
                         .filter(F.col("borough").isNotNull()))
    return pivot_counts(per_inspection, ["borough"], "grade", ["A", "B", "C"],
                        ["grade_a", "grade_b", "grade_c"], other="other")


GRADES_BY_BOROUGH_SQL = """
WITH insp AS (
  SELECT camis, inspection_date, max(current_grade) AS grade,
         max(CASE WHEN upper(trim(boro)) NOT IN ('MISSING', '') THEN upper(trim(boro)) END) AS borough
  FROM inspections GROUP BY camis, inspection_date)
SELECT borough,
       count(*) FILTER (WHERE grade = 'A') AS grade_a,
       count(*) FILTER (WHERE grade = 'B') AS grade_b,
       count(*) FILTER (WHERE grade = 'C') AS grade_c,
       count(*) FILTER (WHERE grade IS NULL OR grade NOT IN ('A', 'B', 'C')) AS other
FROM insp WHERE borough IS NOT NULL GROUP BY borough
"""


def inspection_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous inspection of the same restaurant."""
    from pyspark.sql import Window
    ins = read_table(spark, data_dir, "inspections").select("camis", "inspection_date").distinct()
    # After the distinct a restaurant holds one row per visit, a small bounded
    # group, so a window per restaurant is safe even for a hot key.
    w = Window.partitionBy("camis").orderBy("inspection_date")
    prev = F.lag("inspection_date").over(w)
    return (ins.withColumn("previous_date", prev)
               .withColumn("gap_days", F.datediff(F.to_date("inspection_date"),
                                                  F.to_date("previous_date")).cast("int")))


INSPECTION_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT camis, inspection_date FROM inspections)
SELECT camis, inspection_date,
       lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous_date,
       CAST(date_diff('day', CAST(lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS DATE),
                      CAST(inspection_date AS DATE)) AS INTEGER) AS gap_days
FROM d
"""


def violation_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cited violation with the code meaning valid on its inspection date."""
    ins = read_table(spark, data_dir, "inspections")
    reports = (merged_inspections(ins).filter(F.col("violation_code").isNotNull())
               .select(*REPORT_KEYS))
    codes = read_table(spark, data_dir, "violation_codes").select(
        F.col("violation_code").alias("__code"), "start_date", "end_date", "description")
    cond = ((F.col("violation_code") == F.col("__code"))
            & (F.col("inspection_date") >= F.col("start_date"))
            & (F.col("inspection_date") <= F.col("end_date")))
    return reports.join(codes, cond, "left").select(*REPORT_KEYS, "description")


VIOLATION_DESCRIPTIONS_SQL = """
WITH r AS (SELECT DISTINCT camis, inspection_date, violation_code FROM inspections
           WHERE violation_code IS NOT NULL)
SELECT r.camis, r.inspection_date, r.violation_code, v.description
FROM r LEFT JOIN violation_codes v
  ON v.violation_code = r.violation_code
 AND r.inspection_date BETWEEN v.start_date AND v.end_date
"""


def restaurant_latest_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's latest inspection with its score, grade and violation count."""
    ins = read_table(spark, data_dir, "inspections")
    per_visit = ins.groupBy("camis", "inspection_date").agg(
        F.max("score").alias("score"), F.max("current_grade").alias("grade"),
        F.count_distinct("violation_code").alias("violations"))
    return latest_per_key(per_visit, ["camis"], "inspection_date", ["score", "grade", "violations"])


RESTAURANT_LATEST_INSPECTION_SQL = """
WITH v AS (
  SELECT camis, inspection_date, max(score) AS score, max(current_grade) AS grade,
         count(DISTINCT violation_code) AS violations
  FROM inspections GROUP BY camis, inspection_date)
SELECT camis, inspection_date, score, grade, violations FROM (
  SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC) AS rn FROM v)
WHERE rn = 1
"""


def borough_score_tests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """One-sample t test of each borough's latest scores against the all-borough mean.

    Rejections use a Bonferroni threshold ``alpha / number of boroughs``.  A
    borough whose scores are all equal, or that has one score, has no t.
    """
    ins = read_table(spark, data_dir, "inspections")
    per = _latest_by_borough(ins)
    mu = per.select(F.avg("score")).scalar()
    stats = per.groupBy("borough").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
                                        F.stddev_samp("score").alias("__s"))
    t = F.try_divide(F.col("mean") - mu, F.col("__s") / F.sqrt(F.col("n")))
    tests = stats.withColumn("t", t).withColumn("p_value", t_p_value(F.col("t"), F.col("n") - 1))
    m = tests.select(F.count(F.lit(1))).scalar()
    return tests.select("borough", "n", "mean", "t", "p_value",
                        (F.col("p_value") <= F.lit(alpha) / m).alias("reject"))


def borough_score_statistics_sql() -> str:
    """The t statistics of ``borough_score_tests`` in SQL (p-values need a t tail)."""
    return _LATEST_BY_BOROUGH_SQL + """,
mu AS (SELECT avg(score) AS mu FROM per)
SELECT borough, count(*) AS n, avg(score) AS mean,
       (avg(score) - any_value(mu.mu)) / (stddev_samp(score) / sqrt(count(*))) AS t
FROM per, mu GROUP BY borough
"""


GRADES = ("A", "B", "C")


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a restaurant's letter grade moves from one grade to another between consecutive graded inspections."""
    from pyspark.sql import Window
    ins = read_table(spark, data_dir, "inspections").select("camis", "inspection_date", "current_grade")
    graded = (ins.filter(F.col("current_grade").isin(*GRADES))
                 .groupBy("camis", "inspection_date").agg(F.max("current_grade").alias("grade")))
    # One row per graded visit: a restaurant's group is small however hot the key.
    w = Window.partitionBy("camis").orderBy("inspection_date")
    pairs = graded.select("camis", F.lag("grade").over(w).alias("from_grade"), F.col("grade").alias("to_grade"))
    return (pairs.filter(F.col("from_grade").isNotNull())
                 .groupBy("from_grade", "to_grade")
                 .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("camis").alias("restaurants")))


GRADE_TRANSITIONS_SQL = """
WITH g AS (SELECT camis, inspection_date, max(current_grade) AS grade FROM inspections
           WHERE current_grade IN ('A', 'B', 'C') GROUP BY 1, 2),
p AS (SELECT camis, lag(grade) OVER (PARTITION BY camis ORDER BY inspection_date) AS from_grade, grade AS to_grade FROM g)
SELECT from_grade, to_grade, count(*) AS transitions, count(DISTINCT camis) AS restaurants
FROM p WHERE from_grade IS NOT NULL GROUP BY 1, 2
"""
