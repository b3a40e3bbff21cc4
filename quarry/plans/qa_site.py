"""Reports over the statistics Q&A site dump: posts, votes and users.

Posts may be re-delivered (exact copies share an id), so every report starts
from posts distinct by id.  Votes come as raw XML lines and go through the
line parser in :mod:`quarry.sources.xml_rows`.  Hot keys are real here: one
account owns about a tenth of the posts and one question draws about a tenth
of the votes, so per-key counts are aggregated (combined map-side) before any
join on those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import HREF, QUOTES, html_links, html_to_text, sentences, tag_list
from quarry.operators.ordered import approx_quantiles, equal_width_histogram, exact_quantiles, fraction_below
from quarry.operators.relational import describe, top_k_per_group
from quarry.operators.timeseries import COUNT_ANOMALIES, daily_count_anomalies
from quarry.sources import xml_rows
from quarry.sources.tables import read_table

QUESTION, ANSWER = 1, 2
UP, DOWN, FAVOURITE = 2, 3, 5


def posts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Posts distinct by id (copies of a post are identical)."""
    p = read_table(spark, data_dir, "posts")
    if cols:
        p = p.select("id", *[c for c in cols if c != "id"])
    return p.dropDuplicates(["id"])


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes, one per vote Id."""
    return xml_rows.valid_votes(read_table(spark, data_dir, "vote_rows"))


# --- ingest ---------------------------------------------------------------------

def votes_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated votes parsed from the raw XML lines."""
    return votes(spark, data_dir)


def write_votes(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the votes table and the quarantined lines; return the line counts.

    Both outputs are overwritten as a whole, so a rerun after a stop gives the
    same tables.
    """
    lines = lines.persist()
    xml_rows.valid_votes(lines).write.mode("overwrite").parquet(f"{out_dir}/votes")
    xml_rows.rejected_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = xml_rows.line_counts(lines)
    result = spark.createDataFrame(counts.collect(), counts.schema)  # one row of counts
    lines.unpersist()
    return result


def bad_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines, rejected data lines and valid lines of the votes dump."""
    return xml_rows.line_counts(read_table(spark, data_dir, "vote_rows")).select("data_lines", "rejected", "valid")


_VOTE_PARSE_SQL = r"""
parsed AS (
  SELECT file_name, line_no, line,
         regexp_matches(line, '^\s*<row') AS is_data,
         regexp_extract(line, '\sId\s*=\s*"([^"]*)"', 1) AS id_s,
         regexp_extract(line, '\sPostId\s*=\s*"([^"]*)"', 1) AS post_s,
         regexp_extract(line, '\sVoteTypeId\s*=\s*"([^"]*)"', 1) AS type_s,
         regexp_extract(line, '\sCreationDate\s*=\s*"([^"]*)"', 1) AS date_s,
         regexp_matches(line, '\sUserId\s*=') AS has_user,
         regexp_extract(line, '\sUserId\s*=\s*"([^"]*)"', 1) AS user_s,
         regexp_matches(line, '\sBountyAmount\s*=') AS has_bounty,
         regexp_extract(line, '\sBountyAmount\s*=\s*"([^"]*)"', 1) AS bounty_s,
         regexp_matches(line, '^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_:.]*\s*=\s*("[^"<]*"|''[^''<]*''))*\s*/>\s*$') AS complete
  FROM vote_rows),
checked AS (
  SELECT *, is_data AND complete
        AND regexp_matches(id_s, '^-?[0-9]+$') AND regexp_matches(post_s, '^-?[0-9]+$')
        AND regexp_matches(type_s, '^-?[0-9]+$')
        AND regexp_matches(date_s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
        AND (NOT has_user OR regexp_matches(user_s, '^-?[0-9]+$'))
        AND (NOT has_bounty OR regexp_matches(bounty_s, '^-?[0-9]+$')) AS is_valid
  FROM parsed),
valid AS (
  SELECT DISTINCT CAST(id_s AS BIGINT) AS vote_id, CAST(post_s AS BIGINT) AS post_id,
         CAST(type_s AS INTEGER) AS vote_type_id,
         CASE WHEN has_user THEN CAST(user_s AS BIGINT) END AS user_id,
         CASE WHEN has_bounty THEN CAST(bounty_s AS INTEGER) END AS bounty_amount,
         CAST(replace(date_s, 'T', ' ') AS TIMESTAMP) AS creation_date
  FROM checked WHERE is_valid)
"""

VOTES_XML_INGEST_SQL = "WITH " + _VOTE_PARSE_SQL + "SELECT * FROM valid"

BAD_XML_SQL = "WITH " + _VOTE_PARSE_SQL + """
SELECT count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND NOT is_valid) AS rejected,
       count(*) FILTER (WHERE is_valid) AS valid
FROM checked
"""


def posts_load_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts once per id, flagging parent and accepted-answer references to missing posts."""
    p = posts(spark, data_dir, "post_type_id", "owner_user_id", "creation_date", "parent_id",
              "accepted_answer_id")
    ids = p.select(F.col("id").alias("__ref"), F.lit(True).alias("__present"))
    parent = ids.withColumnsRenamed({"__ref": "parent_id", "__present": "__p"})
    accepted = ids.withColumnsRenamed({"__ref": "accepted_answer_id", "__present": "__a"})
    out = p.join(parent, "parent_id", "left").join(accepted, "accepted_answer_id", "left")
    return out.select(
        "id", "post_type_id", "owner_user_id", "creation_date",
        (F.col("parent_id").isNotNull() & F.col("__p").isNull()).alias("parent_missing"),
        (F.col("accepted_answer_id").isNotNull() & F.col("__a").isNull()).alias("accepted_missing"))


def write_checked_posts(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write posts once per id, partitioned by creation year; report copies and broken references."""
    checked = posts_load_checked(spark, data_dir)
    (checked.withColumn("year", F.year("creation_date"))
            .write.mode("overwrite").partitionBy("year").parquet(out_path))
    written = spark.read.parquet(out_path)
    raw = read_table(spark, data_dir, "posts").count()
    stats = written.agg(F.count(F.lit(1)).alias("n"), F.count_if("parent_missing").alias("pm"),
                        F.count_if("accepted_missing").alias("am")).first()
    return {"copies_removed": raw - stats["n"], "posts": stats["n"],
            "parent_missing": stats["pm"], "accepted_missing": stats["am"]}


POSTS_LOAD_CHECKED_SQL = """
WITH p AS (SELECT DISTINCT id, post_type_id, owner_user_id, creation_date, parent_id, accepted_answer_id
           FROM posts)
SELECT id, post_type_id, owner_user_id, creation_date,
       parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM p) AS parent_missing,
       accepted_answer_id IS NOT NULL AND accepted_answer_id NOT IN (SELECT id FROM p) AS accepted_missing
FROM p
"""

_DISTINCT_POSTS = "dp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS __rn FROM posts) WHERE __rn = 1)"


# --- activity reports -----------------------------------------------------------

def upvote_percentage(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Pooled upvote share by a post's favourite count, for the ``k`` smallest counts."""
    v = votes(spark, data_dir).filter(F.col("vote_type_id").isin(UP, DOWN))
    per_post = v.groupBy("post_id").agg(F.count_if(F.col("vote_type_id") == UP).alias("up"),
                                        F.count_if(F.col("vote_type_id") == DOWN).alias("down"))
    p = posts(spark, data_dir, "favorite_count").select(
        F.col("id").alias("post_id"), F.coalesce("favorite_count", F.lit(0)).alias("favorite_count"))
    keyed = per_post.join(p, "post_id")
    out = keyed.groupBy("favorite_count").agg(F.sum("up").cast("bigint").alias("up_votes"),
                                              F.sum("down").cast("bigint").alias("down_votes"))
    out = out.filter((F.col("up_votes") + F.col("down_votes")) > 0)
    out = out.withColumn("upvote_share", F.col("up_votes") / (F.col("up_votes") + F.col("down_votes")))
    return out.orderBy("favorite_count").limit(k)


UPVOTE_PERCENTAGE_SQL = "WITH " + _VOTE_PARSE_SQL + ", " + _DISTINCT_POSTS + """
SELECT coalesce(p.favorite_count, 0) AS favorite_count,
       count(*) FILTER (WHERE v.vote_type_id = 2) AS up_votes,
       count(*) FILTER (WHERE v.vote_type_id = 3) AS down_votes,
       count(*) FILTER (WHERE v.vote_type_id = 2) / count(*) AS upvote_share
FROM valid v JOIN dp p ON p.id = v.post_id
WHERE v.vote_type_id IN (2, 3)
GROUP BY 1 ORDER BY 1 LIMIT 50
"""


def answer_percentage(spark: SparkSession, data_dir: str, k: int = 99) -> DataFrame:
    """Answer share of the ``k`` highest-reputation users, plus a pooled row keyed -1."""
    p = posts(spark, data_dir, "post_type_id", "owner_user_id").filter(
        F.col("post_type_id").isin(QUESTION, ANSWER) & F.col("owner_user_id").isNotNull())
    per_user = p.groupBy("owner_user_id").agg(
        F.count_if(F.col("post_type_id") == ANSWER).alias("answers"),
        F.count_if(F.col("post_type_id") == QUESTION).alias("questions"))
    top = (read_table(spark, data_dir, "site_users").filter(F.col("id") != -1)
           .orderBy(F.col("reputation").desc(), F.col("id").asc()).limit(k)
           .select(F.col("id").alias("user_id")))
    # ``top`` holds at most k rows, so broadcasting it is bounded by construction.
    ranked = (F.broadcast(top).join(per_user, F.col("user_id") == F.col("owner_user_id"), "left")
              .select("user_id", F.coalesce("answers", F.lit(0)).alias("answers"),
                      F.coalesce("questions", F.lit(0)).alias("questions")))
    pooled = per_user.agg(F.lit(-1).cast("bigint").alias("user_id"),
                          F.coalesce(F.sum("answers"), F.lit(0)).cast("bigint").alias("answers"),
                          F.coalesce(F.sum("questions"), F.lit(0)).cast("bigint").alias("questions"))
    both = ranked.unionByName(pooled)
    total = F.col("answers") + F.col("questions")
    return both.withColumn("answer_share", F.when(total > 0, F.col("answers") / total))


ANSWER_PERCENTAGE_SQL = "WITH " + _DISTINCT_POSTS + """,
qa AS (SELECT owner_user_id, post_type_id FROM dp WHERE post_type_id IN (1, 2) AND owner_user_id IS NOT NULL),
top AS (SELECT id AS user_id FROM site_users WHERE id <> -1 ORDER BY reputation DESC, id LIMIT 99),
rows AS (
  SELECT t.user_id, count(q.post_type_id) FILTER (WHERE q.post_type_id = 2) AS answers,
         count(q.post_type_id) FILTER (WHERE q.post_type_id = 1) AS questions
  FROM top t LEFT JOIN qa q ON q.owner_user_id = t.user_id GROUP BY t.user_id
  UNION ALL
  SELECT -1, count(*) FILTER (WHERE post_type_id = 2), count(*) FILTER (WHERE post_type_id = 1) FROM qa)
SELECT user_id, answers, questions,
       CASE WHEN answers + questions > 0 THEN answers / (answers + questions) END AS answer_share
FROM rows
"""


def post_counts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Users and mean reputation for each of the ``k`` largest per-user post counts."""
    owned = (posts(spark, data_dir, "owner_user_id").filter(F.col("owner_user_id").isNotNull())
             .groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("n")))
    users = read_table(spark, data_dir, "site_users").select("id", "reputation")
    per_user = users.join(owned, users.id == owned.owner_user_id, "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("post_count"), "reputation")
    out = per_user.groupBy("post_count").agg(F.count(F.lit(1)).alias("users"),
                                             F.avg("reputation").alias("avg_reputation"))
    return out.orderBy(F.col("post_count").desc()).limit(k)


POST_COUNTS_SQL = "WITH " + _DISTINCT_POSTS + """,
owned AS (SELECT owner_user_id, count(*) AS n FROM dp WHERE owner_user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.n, 0) AS post_count, count(*) AS users, avg(u.reputation) AS avg_reputation
FROM site_users u LEFT JOIN owned o ON o.owner_user_id = u.id
GROUP BY 1 ORDER BY 1 DESC LIMIT 100
"""


def _accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = posts(spark, data_dir, "post_type_id", "accepted_answer_id", "creation_date")
    q = p.filter((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()).select(
        F.col("accepted_answer_id").alias("aid"), F.col("creation_date").alias("asked"))
    a = p.select(F.col("id").alias("aid"), F.col("creation_date").alias("answered"))
    return q.join(a, "aid")


def quick_answers(spark: SparkSession, data_dir: str, limit_hours: int = 3) -> DataFrame:
    """By hour asked, the share of accepted answers arriving within ``limit_hours``."""
    pairs = _accepted_pairs(spark, data_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("asked"), F.col("answered"))
    quick = (delay >= 0) & (delay < F.lit(limit_hours * 3600 * 1_000_000))
    per_hour = pairs.groupBy(F.hour("asked").alias("hour")).agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if(quick).alias("quick"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("quick", F.lit(0)).alias("quick"))
    return out.withColumn("quick_share", F.when(F.col("accepted") > 0, F.col("quick") / F.col("accepted")))


QUICK_ANSWERS_SQL = "WITH " + _DISTINCT_POSTS + """,
pairs AS (
  SELECT q.creation_date AS asked, a.creation_date AS answered
  FROM dp q JOIN dp a ON a.id = q.accepted_answer_id WHERE q.post_type_id = 1),
per AS (
  SELECT hour(asked) AS hour, count(*) AS accepted,
         count(*) FILTER (WHERE epoch_us(answered) - epoch_us(asked) >= 0
                          AND epoch_us(answered) - epoch_us(asked) < CAST(3 AS BIGINT) * 3600 * 1000000) AS quick
  FROM pairs GROUP BY 1),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour, coalesce(p.accepted, 0) AS accepted, coalesce(p.quick, 0) AS quick,
       CASE WHEN coalesce(p.accepted, 0) > 0 THEN p.quick / p.accepted END AS quick_share
FROM hours h LEFT JOIN per p USING (hour)
"""


def quick_answer_intervals(spark: SparkSession, data_dir: str, z: float = 1.959964) -> DataFrame:
    """Normal-approximation confidence interval of the quick-answer share per hour."""
    qa = quick_answers(spark, data_dir)
    se = F.sqrt(F.col("quick_share") * (1 - F.col("quick_share")) / F.col("accepted"))
    return qa.select("hour", "quick_share", (F.col("quick_share") - z * se).alias("low"),
                     (F.col("quick_share") + z * se).alias("high"))


QUICK_ANSWER_INTERVALS_SQL = "WITH qa AS (" + QUICK_ANSWERS_SQL + """)
SELECT hour, quick_share,
       quick_share - 1.959964 * sqrt(quick_share * (1 - quick_share) / accepted) AS low,
       quick_share + 1.959964 * sqrt(quick_share * (1 - quick_share) / accepted) AS high
FROM qa
"""


def identify_veterans(spark: SparkSession, data_dir: str, lower_days: int = 100,
                      upper_days: int = 150) -> DataFrame:
    """Veteran versus brief users, with the mean metrics of each group's first questions."""
    p = posts(spark, data_dir, "owner_user_id", "post_type_id", "creation_date", "score", "view_count",
              "answer_count", "favorite_count").filter(F.col("owner_user_id").isNotNull())
    users = read_table(spark, data_dir, "site_users").select(F.col("id").alias("owner_user_id"),
                                                             F.col("creation_date").alias("joined"))
    lo = F.col("joined") + F.expr(f"INTERVAL {lower_days} DAYS")
    hi = F.col("joined") + F.expr(f"INTERVAL {upper_days} DAYS")
    in_window = (F.col("creation_date") >= lo) & (F.col("creation_date") <= hi)
    first_q = F.min(F.when(F.col("post_type_id") == QUESTION, F.struct(
        "creation_date", "id", F.coalesce("score", F.lit(0)).alias("score"),
        F.coalesce("view_count", F.lit(0)).alias("views"), F.coalesce("answer_count", F.lit(0)).alias("answers"),
        F.coalesce("favorite_count", F.lit(0)).alias("favorites"))))
    # The join is on the owner, a hot key; adaptive skew handling splits the
    # large partition and the aggregate below combines partially.
    per_user = (p.join(users, "owner_user_id")
                .groupBy("owner_user_id").agg(F.bool_or(in_window).alias("veteran"), first_q.alias("q"))
                .filter(F.col("q").isNotNull()))
    labelled = per_user.select(F.when(F.col("veteran"), "veteran").otherwise("brief").alias("group"), "q")
    stats = labelled.groupBy("group").agg(
        F.count(F.lit(1)).alias("users"), F.avg("q.score").alias("avg_score"), F.avg("q.views").alias("avg_views"),
        F.avg("q.answers").alias("avg_answers"), F.avg("q.favorites").alias("avg_favorites"))
    groups = spark.createDataFrame([("veteran",), ("brief",)], "group string")
    return groups.join(stats, "group", "left").select(
        "group", F.coalesce("users", F.lit(0)).alias("users"), "avg_score", "avg_views", "avg_answers",
        "avg_favorites")


IDENTIFY_VETERANS_SQL = "WITH " + _DISTINCT_POSTS + """,
j AS (SELECT p.*, u.creation_date AS joined FROM dp p JOIN site_users u ON u.id = p.owner_user_id),
per AS (
  SELECT owner_user_id,
         bool_or(creation_date >= joined + INTERVAL 100 DAY AND creation_date <= joined + INTERVAL 150 DAY) AS veteran
  FROM j GROUP BY 1),
fq AS (
  SELECT owner_user_id, coalesce(score, 0) AS score, coalesce(view_count, 0) AS views,
         coalesce(answer_count, 0) AS answers, coalesce(favorite_count, 0) AS favorites
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, id) AS rn
        FROM j WHERE post_type_id = 1) WHERE rn = 1),
lab AS (SELECT CASE WHEN per.veteran THEN 'veteran' ELSE 'brief' END AS grp, fq.*
        FROM fq JOIN per USING (owner_user_id)),
g AS (SELECT * FROM (VALUES ('veteran'), ('brief')) t(grp))
SELECT g.grp AS "group", count(l.grp) AS users, avg(l.score) AS avg_score, avg(l.views) AS avg_views,
       avg(l.answers) AS avg_answers, avg(l.favorites) AS avg_favorites
FROM g LEFT JOIN lab l USING (grp) GROUP BY g.grp
"""


def monthly_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions, answers, posts and distinct active posters per calendar month."""
    p = posts(spark, data_dir, "post_type_id", "owner_user_id", "creation_date")
    return p.groupBy(F.trunc(F.to_date("creation_date"), "month").alias("month")).agg(
        F.count_if(F.col("post_type_id") == QUESTION).alias("questions"),
        F.count_if(F.col("post_type_id") == ANSWER).alias("answers"),
        F.count(F.lit(1)).alias("posts"), F.count_distinct("owner_user_id").alias("active_users"))


MONTHLY_SITE_ACTIVITY_SQL = "WITH " + _DISTINCT_POSTS + """
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month,
       count(*) FILTER (WHERE post_type_id = 1) AS questions,
       count(*) FILTER (WHERE post_type_id = 2) AS answers,
       count(*) AS posts, count(DISTINCT owner_user_id) AS active_users
FROM dp GROUP BY 1
"""


# --- distributions ------------------------------------------------------------------

def post_score_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample variance and deviation, minimum and maximum of score per post kind."""
    p = posts(spark, data_dir, "post_type_id", "score")
    return describe(p, "score", ["post_type_id"], count_col="posts")


POST_SCORE_DESCRIBE_SQL = "WITH " + _DISTINCT_POSTS + """
SELECT post_type_id, count(score) AS posts, avg(score) AS mean, var_samp(score) AS variance,
       stddev_samp(score) AS stddev, min(score) AS min, max(score) AS max
FROM dp GROUP BY post_type_id
"""

VIEW_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def _question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return (posts(spark, data_dir, "post_type_id", "view_count")
            .filter((F.col("post_type_id") == QUESTION) & F.col("view_count").isNotNull()))


def view_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles (inverse empirical CDF) of question view counts."""
    return exact_quantiles(_question_views(spark, data_dir), "view_count", VIEW_PROBS)


VIEW_COUNT_QUANTILES_SQL = "WITH " + _DISTINCT_POSTS + """,
v AS (SELECT view_count FROM dp WHERE post_type_id = 1 AND view_count IS NOT NULL),
c AS (SELECT view_count, sum(count(*)) OVER (ORDER BY view_count) AS cum FROM v GROUP BY view_count),
ps AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p)
SELECT ps.p, CAST(min(c.view_count) AS INTEGER) AS value
FROM ps JOIN c ON c.cum >= ceil(ps.p * (SELECT count(*) FROM v)) GROUP BY ps.p
"""


def view_count_quantiles_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Sketch-based percentiles of question view counts (rank error well inside 1%)."""
    return approx_quantiles(_question_views(spark, data_dir), "view_count", VIEW_PROBS, rel_error)


def view_count_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ln(1 + view count) over questions."""
    v = _question_views(spark, data_dir).select(F.log1p("view_count").alias("x"))
    return equal_width_histogram(v, "x", bins)


VIEW_COUNT_HISTOGRAM_SQL = "WITH " + _DISTINCT_POSTS + """,
v AS (SELECT ln(1 + view_count) AS x FROM dp WHERE post_type_id = 1 AND view_count IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER) + 1, 20) END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 20 AS lo, b.lo + g.bin * (b.hi - b.lo) / 20 AS hi,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c USING (bin)
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per tag and the share of all tagged questions."""
    q = posts(spark, data_dir, "post_type_id", "tags").filter(
        (F.col("post_type_id") == QUESTION) & F.col("tags").isNotNull())
    n = q.select(F.count(F.lit(1))).scalar()
    per = q.select(F.explode(F.array_distinct(tag_list("tags"))).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"))
    return per.withColumn("share", F.col("questions") / n)


TAG_COUNTS_SQL = "WITH " + _DISTINCT_POSTS + """,
q AS (SELECT id, tags FROM dp WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag FROM q)
SELECT tag, count(*) AS questions, count(*) / (SELECT count(*) FROM q) AS share FROM t GROUP BY tag
"""


def _sql(pattern: str) -> str:
    return pattern.replace("'", "''")


def post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hyperlinks (``<a href>``) of each post body."""
    p = posts(spark, data_dir, "body")
    links = p.select(F.col("id").alias("post_id"), F.explode(F.array_distinct(html_links(F.col("body")))).alias("url"))
    return links


POST_LINKS_SQL = "WITH " + _DISTINCT_POSTS + f"""
SELECT DISTINCT id AS post_id,
       trim(replace(replace(replace(replace(replace(u, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                            '&#39;', ''''), '&amp;', '&')) AS url
FROM (SELECT id, regexp_replace(unnest(regexp_extract_all(body, '{_sql(HREF)}', 1)), '{_sql(QUOTES)}', '', 'g') AS u FROM dp)
"""


def reputation_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of users with strictly smaller reputation."""
    users = read_table(spark, data_dir, "site_users").select("id", "reputation")
    return fraction_below(users, ["id"], "reputation")


REPUTATION_QUANTILE_SQL = """
SELECT id, (rank() OVER (ORDER BY reputation) - 1) / count(*) OVER () AS quantile FROM site_users
"""


def post_sentences(spark: SparkSession, data_dir: str, min_words: int = 3) -> DataFrame:
    """Plain-text sentences of three or more words from each post body."""
    p = posts(spark, data_dir, "body")
    text = html_to_text(F.col("body"))
    kept = p.select(F.col("id").alias("post_id"), F.posexplode(sentences(text, min_words)).alias("pos", "sentence"))
    return kept.select("post_id", (F.col("pos") + 1).alias("position"), "sentence")


def answer_delay_by_tag(spark: SparkSession, data_dir: str, min_pairs: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Per tag: accepted-answer pairs, median hours to the accepted answer, and the share answered within 3 hours.

    The median comes from Spark's mergeable quantile sketch (rank error at most
    1 / ``accuracy`` of the tag's pairs), so a very common tag is summarised
    map-side instead of being gathered into one task.
    """
    p = posts(spark, data_dir, "post_type_id", "accepted_answer_id", "creation_date", "tags")
    q = p.filter((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull()).select(
        F.col("accepted_answer_id").alias("aid"), F.col("creation_date").alias("asked"),
        F.array_distinct(tag_list("tags")).alias("tags"))
    a = p.select(F.col("id").alias("aid"), F.col("creation_date").alias("answered"))
    hours = F.timestamp_diff("MICROSECOND", F.col("asked"), F.col("answered")) / 3.6e9
    pairs = q.join(a, "aid").select(F.explode("tags").alias("tag"), hours.alias("hours"))
    out = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("pairs"),
                                   F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
                                   F.avg(((F.col("hours") >= 0) & (F.col("hours") < 3)).cast("double")).alias("quick_share"))
    return out.filter(F.col("pairs") >= min_pairs)


def most_voted_posts(spark: SparkSession, data_dir: str, first_day: str = "2016-01-01", last_day: str = "2016-12-31",
                     k: int = 100) -> DataFrame:
    """The ``k`` posts with the most votes in a range of days, beside the figures of all posts voted on in it."""
    day = F.to_date("creation_date")
    per_post = (votes(spark, data_dir).filter(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
                .groupBy("post_id").agg(F.count(F.lit(1)).alias("votes")))
    overall = per_post.select(F.struct(
        F.count(F.lit(1)).alias("posts"), F.avg("votes").alias("mean"), F.percentile("votes", 0.5).alias("median"),
        F.stddev_samp("votes").alias("stddev"))).scalar()
    top = per_post.orderBy(F.col("votes").desc(), "post_id").limit(k)
    return top.withColumn("all", overall).select("post_id", "votes", "all.*")


MOST_VOTED_POSTS_SQL = "WITH " + _VOTE_PARSE_SQL + """,
per AS (SELECT post_id, count(*) AS votes FROM valid
        WHERE CAST(creation_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1),
overall AS (SELECT count(*) AS posts, avg(votes) AS mean, median(votes) AS median, stddev_samp(votes) AS stddev FROM per)
SELECT post_id, votes, posts, mean, median, stddev FROM per, overall ORDER BY votes DESC, post_id LIMIT 100
"""


def tag_cooccurrence_lift(spark: SparkSession, data_dir: str, min_questions: int = 5, min_lift: int = 2) -> DataFrame:
    """Pairs of tags that share at least ``min_lift`` times the questions that their frequencies let expect."""
    q = posts(spark, data_dir, "post_type_id", "tags").filter(
        (F.col("post_type_id") == QUESTION) & F.col("tags").isNotNull()).select(F.array_distinct(tag_list("tags")).alias("tags"))
    n = q.select(F.count(F.lit(1))).scalar()
    single = q.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # A question has a handful of tags, so its pairs are few.
    pairs = (q.select("tags", F.explode("tags").alias("tag_a"))
             .select("tag_a", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions")).filter(F.col("questions") >= min_questions))
    both = (pairs.join(single.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(single.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b").withColumn("n", n))
    product = F.col("n_a") * F.col("n_b")
    # Whole numbers are compared, so a lift of exactly the threshold is never lost to rounding.
    return both.filter(F.col("questions") * F.col("n") >= min_lift * product).select(
        "tag_a", "tag_b", "questions", (product / F.col("n")).alias("expected"),
        (F.col("questions") * F.col("n") / product).alias("lift"))


_QUESTION_TAGS = "t AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag FROM dp WHERE post_type_id = 1)"

TAG_COOCCURRENCE_LIFT_SQL = "WITH " + _DISTINCT_POSTS + ", " + _QUESTION_TAGS + """,
total AS (SELECT count(*) AS n FROM dp WHERE post_type_id = 1 AND tags IS NOT NULL),
s AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
      FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT tag_a, tag_b, questions, a.n * b.n / total.n AS expected, questions * total.n / (a.n * b.n) AS lift
FROM p JOIN s a ON a.tag = tag_a JOIN s b ON b.tag = tag_b, total WHERE questions * total.n >= 2 * a.n * b.n
"""


def tag_experts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` users whose answers to its questions earned the highest total score."""
    p = posts(spark, data_dir, "post_type_id", "parent_id", "owner_user_id", "score", "tags")
    # Answers are summed per question and owner before the join, so a question with very many is few rows.
    answers = (p.filter((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull() & F.col("parent_id").isNotNull())
               .groupBy("parent_id", "owner_user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")))
    tags = p.filter(F.col("post_type_id") == QUESTION).select(
        F.col("id").alias("parent_id"), F.explode(F.array_distinct(tag_list("tags"))).alias("tag"))
    per_user = answers.join(tags, "parent_id").groupBy("tag", F.col("owner_user_id").alias("user_id")).agg(
        F.sum("n").alias("answers"), F.sum("score").alias("total_score"))
    ranked = top_k_per_group(per_user, ["tag"], [F.col("total_score").desc(), F.col("user_id")], k)
    return ranked.select("tag", F.col("rank").cast("int"), "user_id", "answers", "total_score")


TAG_EXPERTS_SQL = "WITH " + _DISTINCT_POSTS + ", " + _QUESTION_TAGS + """,
s AS (SELECT tag, owner_user_id AS user_id, count(*) AS answers, CAST(sum(score) AS BIGINT) AS total_score
      FROM dp JOIN t ON t.id = dp.parent_id WHERE post_type_id = 2 AND owner_user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id) AS rank FROM s)
SELECT tag, CAST(rank AS INTEGER) AS rank, user_id, answers, total_score FROM r WHERE rank <= 10
"""


def post_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose number of posts departs from the trend and seasons of the site, and from its recent level."""
    per_day = posts(spark, data_dir, "creation_date").groupBy(F.to_date("creation_date").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"))
    days = per_day.agg(F.min("date").alias("a"), F.max("date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("date"))
    counts = days.join(per_day, "date", "left").select("date", F.coalesce("posts", F.lit(0)).alias("posts"))
    # One row per calendar day, whatever the number of posts: a single task fits them.
    return counts.groupBy().applyInPandas(daily_count_anomalies, COUNT_ANOMALIES)
