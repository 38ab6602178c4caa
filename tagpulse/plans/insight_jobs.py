"""Reports that guide a campaign: new tags, tags used together, team shares, keyword and feed yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.functions.text import keyword_entries, text_tokens
from tagpulse.functions.time import epoch_hour, header_millis
from tagpulse.operators import audience as A
from tagpulse.operators.hashtags import hashtag_occurrences
from tagpulse.operators import suggestions as SG
from tagpulse.operators.snapshots import hourly_runs
from tagpulse.operators.teams import team_mentions_by_hour, team_rivalries
from tagpulse.session import ensure_utc, job_dir
from tagpulse.sources import tables
from tagpulse.sources.feed import object_lines

HOUR_MILLIS = 3_600_000


def hashtag_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each tag's first landed hour and first stored run, to track new campaign tags."""
    used = hashtag_occurrences(tables.tweets(spark, base, ["datehour", "entities"]), "datehour").select(
        "hashtag", "datehour", F.lit(None).cast("string").alias("run_ts"))
    stored = hourly_runs(tables.hashtag_snapshots(spark, base, ["hashtag", "run_ts"])).where("hashtag <> ''").select(
        "hashtag", F.lit(None).cast("int").alias("datehour"), "run_ts")
    return used.union(stored).groupBy("hashtag").agg(
        F.min("datehour").alias("first_datehour"), F.min("run_ts").alias("first_run_ts"))


def team_nickname_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Tags that misspell or contain a team's nickname, to be added to the team list."""
    return SG.team_nickname_candidates(tables.tweets(spark, base, ["entities"]), tables.team_list(spark, base))


def keyword_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Tags to add to each keyword list: typical of its posts, but matched by none of its entries."""
    lists = tables.read_table(spark, base, "track_lists", ["list_name", "keywords"]).collect()  # one short row per list
    return SG.keyword_suggestions(tables.tweets(spark, base, ["text", "entities"]), {r.list_name: r.keywords for r in lists})


def hashtag_bursts(spark: SparkSession, base: str) -> DataFrame:
    """When each tag flared up: its runs of uses less than two hours apart."""
    ensure_utc(spark)
    return A.hashtag_bursts(tables.tweets(spark, base, ["created_at", "entities"]))


def audience_reach(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Estimated different authors over the last day, week and season, at every landed hour.

    Each hour's summary is stored, so any other span can be estimated without reading tweets again.
    """
    store = store or job_dir(spark, "author_sketches")
    A.hourly_author_sketches(tables.tweets(spark, base, ["datehour", "user"])).write.mode("overwrite").parquet(store)
    sketches = spark.read.schema("datehour int, authors binary").parquet(store)
    return A.audience_reach(sketches, authors_day=24, authors_week=168, authors_season=None)


def hashtag_author_spread(spark: SparkSession, base: str) -> DataFrame:
    """How many authors carry each tag and how much the busiest adds, to tell trends from one account's flood."""
    return A.hashtag_author_spread(tables.tweets(spark, base, ["user", "entities"]))


def hashtag_pairs(spark: SparkSession, base: str) -> DataFrame:
    """How often, and how exclusively, two tags are used in the same tweet, to find further nicknames."""
    tags = F.array_sort(F.array_distinct(F.filter("entities.hashtags.text", lambda t: t.isNotNull() & (t != ""))))
    rows = tables.tweets(spark, base, ["entities"]).select(tags.alias("tags"))
    uses = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (rows.select(F.posexplode("tags").alias("place", "tag_a"), "tags")
             .select("tag_a", F.explode(F.expr("slice(tags, place + 2, size(tags))")).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts")))
    named = lambda suffix: uses.select(F.col("tag").alias(f"tag_{suffix}"), F.col("n").alias(f"n_{suffix}"))
    return pairs.join(named("a"), "tag_a").join(named("b"), "tag_b").select(
        "tag_a", "tag_b", "n_posts", (F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))).alias("overlap"))


def _shares(mentions: DataFrame, period: str, *columns: str) -> DataFrame:
    """Add each row's share of the period's mentions; null where there are none."""
    total = F.sum("mentions").over(Window.partitionBy(period))
    return mentions.select(period, *columns, "mentions", F.when(total > 0, F.col("mentions") / total).alias("share"))


def team_share_by_division(spark: SparkSession, base: str) -> DataFrame:
    """Each division's share of all team mentions per landed day."""
    tweets, teams = tables.tweets(spark, base, ["datehour", "entities"]), tables.team_list(spark, base)
    divisions = teams.select("team_name", F.trim("division").alias("division"))
    day = F.floor(F.col("datehour") / 100).cast("int").alias("day")
    counted = (team_mentions_by_hour(tweets, teams).join(divisions, "team_name")
               .groupBy(day, "division").agg(F.sum("mentions").alias("mentions")))
    names = sorted(r[0] for r in divisions.select("division").distinct().collect())  # the league's divisions
    grid = tweets.select(day).distinct().select("day", F.explode(F.lit(names).cast("array<string>")).alias("division"))
    return _shares(grid.join(counted, ["day", "division"], "left").fillna(0, ["mentions"]), "day", "division")


def team_rivalry_hours(spark: SparkSession, base: str) -> DataFrame:
    """The two teams named together most in each landed hour, to place match coverage."""
    return team_rivalries(tables.tweets(spark, base, ["datehour", "entities"]), tables.team_list(spark, base))


def team_share_by_hour_window(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Each team's share of all team mentions in the ``hours`` clock hours up to every landed hour."""
    tweets, teams = tables.tweets(spark, base, ["datehour", "entities"]), tables.team_list(spark, base)
    names = sorted(r["team_name"] for r in teams.select("team_name").collect())  # one row per team of the league
    grid = tweets.select("datehour").distinct().select("datehour", F.explode(F.lit(names).cast("array<string>")).alias("team_name"))
    window = Window.partitionBy("team_name").orderBy(epoch_hour(F.col("datehour"))).rangeBetween(1 - hours, 0)
    counted = grid.join(team_mentions_by_hour(tweets, teams), ["datehour", "team_name"], "left")
    return _shares(counted.select("datehour", "team_name", F.coalesce(F.sum("mentions").over(window), F.lit(0)).alias("mentions")),
                   "datehour", "team_name")


def most_retweeted_authors(spark: SparkSession, base: str) -> DataFrame:
    """Retweets and retweeted posts per original author; a post's running total counts once."""
    post = F.col("retweeted_status")
    return (tables.tweets(spark, base, ["retweeted_status"])
            .select(post["user"]["screen_name"].alias("screen_name"), post["text"].alias("text"), post["retweet_count"].alias("n"))
            .where("screen_name is not null and text is not null")
            .groupBy("screen_name", "text").agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"))
            .groupBy("screen_name").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("n").cast("bigint").alias("n_retweets")))


def keyword_yield(spark: SparkSession, base: str) -> DataFrame:
    """How many landed tweets each tracked keyword matches, and how many only it matches in its list."""
    lists = tables.read_table(spark, base, "track_lists", ["list_name", "keywords"]).collect()  # the filter's few lists
    entries = sorted({(r["list_name"], e.lower()) for r in lists for e in keyword_entries(r["keywords"])})
    known = spark.createDataFrame([(*e, e[1].split()) for e in entries], "list_name string, entry string, words array<string>")
    if not entries:
        return known.select("list_name", "entry", F.lit(0).cast("bigint").alias("n_posts"), F.lit(0).cast("bigint").alias("n_only"))
    tokens = tables.tweets(spark, base, ["text"]).select(F.array_distinct(text_tokens(F.col("text"))).alias("tokens"))
    lists = {}
    for name, entry in entries:
        lists.setdefault(name, []).append(F.struct(F.lit(entry).alias("entry"), F.lit(entry.split()).alias("words")))
    matched = F.array(*(F.struct(F.lit(name).alias("list_name"), F.filter(
        F.array(*items), lambda e: F.size(F.array_except(e["words"], "tokens")) == 0).alias("found")) for name, items in lists.items()))
    counts = (tokens.where("tokens is not null").select(F.inline(matched))
              .select("list_name", F.size("found").alias("n"), F.inline("found"))
              .groupBy("list_name", "entry").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("n") == 1).alias("n_only")))
    return known.select("list_name", "entry").join(counts, ["list_name", "entry"], "left").fillna(0, ["n_posts", "n_only"])


def feed_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: feed lines, tweets, repeated tweets and tweets too late for their own hour's run."""
    feed = tables.feed_lines(spark, base, ["seq_no", "received_at", "headers", "value"])
    arrived = F.floor(F.unix_millis("received_at") / HOUR_MILLIS).alias("hour")
    tweets = (object_lines(feed).where(F.from_json("value", "id string")["id"].isNotNull())
              .select("seq_no", arrived, F.sha2("value", 256).alias("line"), F.floor(header_millis(F.col("headers")) / HOUR_MILLIS).alias("created")))
    lines = feed.select(arrived).groupBy("hour").agg(F.count(F.lit(1)).alias("n_lines"))
    counts = tweets.groupBy("hour").agg(F.count(F.lit(1)).alias("n_tweets"), F.count_if(F.col("created") < F.col("hour")).alias("n_late"))
    # A line's first delivery is no repeat: one row per line, however often it came.
    firsts = (tweets.groupBy("line").agg(F.min(F.struct("seq_no", "hour")).alias("first"))
              .groupBy(F.col("first.hour").alias("hour")).agg(F.count(F.lit(1)).alias("n_first")))
    return (lines.join(counts, "hour", "left").join(firsts, "hour", "left").fillna(0)
            .select(F.timestamp_millis(F.col("hour") * HOUR_MILLIS).alias("received_hour"), "n_lines", "n_tweets",
                    (F.col("n_tweets") - F.col("n_first")).alias("n_repeats"), "n_late"))


# SQL statements (DuckDB dialect) of what the reports above return.

_TAGS_SQL = """
    SELECT datehour, h.text AS hashtag FROM (SELECT datehour, unnest(entities.hashtags) AS h FROM tweets)
    WHERE h.text IS NOT NULL AND h.text <> ''
"""

_MENTIONS_SQL = f"""
    SELECT o.datehour, s.team_name, s.division, count(*) AS mentions FROM ({_TAGS_SQL}) o
    JOIN (SELECT DISTINCT team_name, trim(division, ' ') AS division, lower(trim(s)) AS synonym
          FROM (SELECT team_name, division, unnest(string_split(synonyms, ';')) AS s FROM team_list) WHERE trim(s) <> '') s
      ON lower(o.hashtag) = s.synonym
    GROUP BY ALL
"""

HASHTAG_FIRST_SEEN_SQL = f"""
SELECT hashtag, min(datehour) AS first_datehour, min(run_ts) AS first_run_ts FROM (
    SELECT hashtag, datehour, NULL AS run_ts FROM ({_TAGS_SQL})
    UNION ALL SELECT hashtag, NULL, run_ts FROM hashtag_snapshots WHERE hashtag <> '' AND regexp_full_match(run_ts, '[0-9]{{10}}'))
GROUP BY hashtag
"""

HASHTAG_PAIRS_SQL = """
WITH rows AS (SELECT row_number() OVER () AS r, entities FROM tweets),
tags AS (SELECT DISTINCT r, h.text AS tag FROM (SELECT r, unnest(entities.hashtags) AS h FROM rows) WHERE h.text <> ''),
uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM tags a JOIN tags b ON a.r = b.r AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, p.n AS n_posts, p.n / (a.n + b.n - p.n)::DOUBLE AS overlap
FROM pairs p JOIN uses a ON a.tag = tag_a JOIN uses b ON b.tag = tag_b
"""

TEAM_SHARE_BY_DIVISION_SQL = f"""
WITH m AS (SELECT datehour // 100 AS day, division, sum(mentions) AS n FROM ({_MENTIONS_SQL}) GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT datehour // 100 AS day FROM tweets), (SELECT DISTINCT trim(division, ' ') AS division FROM team_list)),
filled AS (SELECT day, division, coalesce(n, 0)::BIGINT AS mentions FROM grid LEFT JOIN m USING (day, division))
SELECT day, division, mentions, mentions / nullif(sum(mentions) OVER (PARTITION BY day), 0)::DOUBLE AS share FROM filled
"""

TEAM_SHARE_BY_HOUR_WINDOW_SQL = f"""
WITH m AS (SELECT datehour, team_name, mentions, strptime(datehour::VARCHAR, '%Y%m%d%H') AS t FROM ({_MENTIONS_SQL})),
grid AS (SELECT datehour, team_name, strptime(datehour::VARCHAR, '%Y%m%d%H') AS t FROM (SELECT DISTINCT datehour FROM tweets), team_list),
filled AS (SELECT g.datehour, g.team_name, coalesce(sum(m.mentions), 0)::BIGINT AS mentions FROM grid g
           LEFT JOIN m ON m.team_name = g.team_name AND m.t BETWEEN g.t - INTERVAL 23 HOUR AND g.t GROUP BY ALL)
SELECT datehour, team_name, mentions, mentions / nullif(sum(mentions) OVER (PARTITION BY datehour), 0)::DOUBLE AS share FROM filled
"""

TEAM_RIVALRY_HOURS_SQL = """
WITH names AS (SELECT DISTINCT team_name, lower(trim(unnest(string_split(synonyms, ';')))) AS tag FROM team_list),
rows AS (SELECT row_number() OVER () AS r, datehour, entities FROM tweets),
tags AS (SELECT DISTINCT r, datehour, lower(h.text) AS tag FROM (SELECT r, datehour, unnest(entities.hashtags) AS h FROM rows) WHERE h.text <> ''),
apart AS (SELECT DISTINCT r, datehour, n.team_name AS own, o.team_name AS other FROM tags JOIN names n USING (tag), team_list o
          WHERE NOT EXISTS (SELECT 1 FROM names x WHERE x.team_name = o.team_name AND x.tag = n.tag)),
counted AS (SELECT a.datehour, a.own AS team_a, a.other AS team_b, count(*) AS n_posts
            FROM apart a JOIN apart b ON a.r = b.r AND a.own = b.other AND a.other = b.own WHERE a.own < a.other GROUP BY ALL)
SELECT * FROM counted QUALIFY rank() OVER (PARTITION BY datehour ORDER BY n_posts DESC) = 1
"""

MOST_RETWEETED_AUTHORS_SQL = """
SELECT screen_name, count(*) AS n_posts, sum(n)::BIGINT AS n_retweets FROM (
    SELECT retweeted_status."user".screen_name AS screen_name, retweeted_status.text AS text, coalesce(max(retweeted_status.retweet_count), 0) AS n
    FROM tweets GROUP BY ALL)
WHERE screen_name IS NOT NULL AND text IS NOT NULL GROUP BY screen_name
"""

KEYWORD_YIELD_SQL = r"""
WITH entries AS (SELECT DISTINCT list_name, lower(trim(e)) AS entry FROM (SELECT list_name, unnest(string_split(keywords, ',')) AS e FROM track_lists) WHERE trim(e) <> ''),
posts AS (SELECT row_number() OVER () AS r, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: lower(x)) AS tokens FROM tweets),
hits AS (SELECT list_name, entry, r, count(*) OVER (PARTITION BY list_name, r) AS n FROM entries, posts
         WHERE tokens IS NOT NULL AND list_has_all(tokens, string_split_regex(entry, '\s+')))
SELECT e.list_name, e.entry, count(r) AS n_posts, count(r) FILTER (n = 1) AS n_only FROM entries e LEFT JOIN hits h USING (list_name, entry) GROUP BY ALL
"""

HASHTAG_BURSTS_SQL = """
WITH uses AS (
    SELECT h.text AS hashtag, used_at FROM (
        SELECT unnest(entities.hashtags) AS h, CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) .*')
            THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS used_at FROM tweets)
    WHERE h.text <> '' AND used_at IS NOT NULL
), marked AS (
    SELECT *, coalesce(used_at - lag(used_at) OVER (PARTITION BY hashtag ORDER BY used_at) >= INTERVAL 2 HOUR, true) AS starts FROM uses
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY hashtag ORDER BY used_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT hashtag, min(used_at) AS burst_start, max(used_at) AS burst_end, count(*) AS n_uses FROM numbered GROUP BY hashtag, burst
"""

HASHTAG_AUTHOR_SPREAD_SQL = """
WITH uses AS (
    SELECT h.text AS hashtag, author, count(*) AS n
    FROM (SELECT unnest(entities.hashtags) AS h, "user".screen_name AS author FROM tweets) WHERE h.text <> '' GROUP BY ALL
)
SELECT hashtag, sum(n)::BIGINT AS n_uses, count(author) AS n_authors,
       coalesce(max(n) FILTER (author IS NOT NULL), 0) / sum(n)::DOUBLE AS top_share
FROM uses GROUP BY hashtag
"""
