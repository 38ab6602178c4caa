"""Team jobs: loading the team file, attributing tags, ranking, exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.operators import teams as TM
from tagpulse.operators.snapshots import latest_run_label
from tagpulse.session import job_dir, table_name_for
from tagpulse.sources import tables
from tagpulse.sources.exports import export_ordered_json
from tagpulse.sources.teams import ensure_table, write_table

def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return tables.hashtag_snapshots(spark, base, ["hashtag", "counter", "run_ts", "written_at"])


def load_team_list(spark: SparkSession, base: str, location: str | None = None,
                   table: str | None = None) -> DataFrame:
    """Load the team file into the teams table (created if missing, contents replaced)."""
    location = location or job_dir(spark, "teams")
    table = table or table_name_for("teams", location)
    ensure_table(spark, table, location)
    write_table(TM.load_teams(tables.team_list(spark, base)), table)
    return spark.table(table)


def team_tag_matches(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_tag_matches(tables.tweets(spark, base, ["entities"]), tables.team_list(spark, base))


def team_mentions_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_mentions_by_hour(tables.tweets(spark, base, ["datehour", "entities"]),
                                    tables.team_list(spark, base))


def team_ranking_run(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Rank teams by mentions in the latest snapshot run and store the ranking under that run.

    The ranking store is partitioned by run; writing replaces only this run's partition.
    """
    store = store or job_dir(spark, "team_ranks")
    snapshots = _snapshots(spark, base)
    run_ts = latest_run_label(snapshots).first()["latest_run"]
    ranked = TM.team_ranking(snapshots, tables.team_list(spark, base), run_ts)
    (ranked.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_ts").parquet(store))
    return (spark.read.schema("team_name string, mentions bigint, rank int, run_ts string")
            .parquet(store).where(F.col("run_ts").eqNullSafe(F.lit(run_ts))))


def team_rank_history(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_rank_history(_snapshots(spark, base), tables.team_list(spark, base))


def team_mention_forecast(spark: SparkSession, base: str) -> DataFrame:
    return TM.mention_forecast(_snapshots(spark, base), tables.team_list(spark, base))


def synonym_counts(spark: SparkSession, base: str) -> DataFrame:
    return TM.synonym_counts(tables.team_list(spark, base))


def team_count(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_count(tables.team_list(spark, base))


def team_record_counts(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_record_counts(tables.team_list(spark, base))


def team_records_by_count(spark: SparkSession, base: str) -> DataFrame:
    return TM.team_records_by_count(tables.team_list(spark, base))


def export_teams_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the teams table as JSON lines by stored rank, nulls written out."""
    out = out or job_dir(spark, "teams_export")
    teams = TM.load_teams(tables.team_list(spark, base)).select(
        F.col("team_name").alias("teamName"), "rank", "id", "division", "forecast", "synonyms")
    return export_ordered_json(teams, [F.col("rank").asc(), F.col("teamName").asc()], out, keep_nulls=True)


def publish_team_table(spark: SparkSession, base: str, location: str | None = None, table: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Store each team's rank and forecast in the teams table, then publish that table by rank.

    Ranks come from the latest snapshot run. The table's contents are replaced whole, so a
    rerun leaves one row per team.
    """
    location, out = location or job_dir(spark, "teams"), out or job_dir(spark, "teams_export")
    table = table or table_name_for("teams", location)
    snapshots, team_list = _snapshots(spark, base), tables.team_list(spark, base)
    ranks = TM.team_ranking(snapshots, team_list).select("team_name", "rank")
    teams = TM.mention_forecast(snapshots, team_list).drop("rank").join(ranks, "team_name")
    ensure_table(spark, table, location)
    write_table(teams.select("team_name", "rank", "id", "division", "forecast", "synonyms"), table)
    stored = spark.table(table).withColumnRenamed("team_name", "teamName")
    return export_ordered_json(stored, [F.col("rank").asc(), F.col("teamName").asc()], out, keep_nulls=True)


# SQL statements (DuckDB dialect) of what the team jobs return.

# (team, synonym): split on ';', trimmed, lower-cased, empties dropped, each pair once.
_SYNONYMS_SQL = """
    SELECT DISTINCT team_name, lower(trim(s)) AS synonym
    FROM (SELECT team_name, unnest(string_split(synonyms, ';')) AS s FROM team_list)
    WHERE trim(s) <> ''
"""

_OCCURRENCES_SQL = """
    SELECT datehour, h.text AS hashtag
    FROM (SELECT datehour, unnest(entities.hashtags) AS h FROM tweets)
    WHERE h.text IS NOT NULL AND h.text <> ''
"""

_LATEST_WRITES_SQL = """
    SELECT hashtag, run_ts, counter FROM (
        SELECT *, row_number() OVER (PARTITION BY hashtag, run_ts
                                     ORDER BY written_at DESC, counter DESC NULLS LAST) AS rn
        FROM hashtag_snapshots WHERE regexp_full_match(run_ts, '[0-9]{10}')) WHERE rn = 1
"""

TEAMS_TABLE_SQL = """
SELECT team_name, rank, row_number() OVER (ORDER BY team_name)::INTEGER AS id, division,
       NULL::VARCHAR AS forecast, list_filter(string_split(synonyms, ';'), lambda x: x <> '') AS synonyms
FROM team_list
"""

TEAM_TAG_MATCHES_SQL = f"""
WITH c AS (SELECT hashtag, count(*)::BIGINT AS counter FROM ({_OCCURRENCES_SQL}) GROUP BY hashtag)
SELECT s.team_name, c.hashtag, c.counter FROM c JOIN ({_SYNONYMS_SQL}) s ON lower(c.hashtag) = s.synonym
"""

TEAM_MENTIONS_BY_HOUR_SQL = f"""
SELECT o.datehour, s.team_name, count(*)::BIGINT AS mentions
FROM ({_OCCURRENCES_SQL}) o JOIN ({_SYNONYMS_SQL}) s ON lower(o.hashtag) = s.synonym
GROUP BY o.datehour, s.team_name
"""

TEAM_RANKING_SQL = f"""
WITH r AS ({_LATEST_WRITES_SQL}),
latest AS (SELECT max(run_ts) AS run FROM r),
m AS (SELECT s.team_name, sum(coalesce(r.counter, 0)) AS mentions
      FROM r JOIN ({_SYNONYMS_SQL}) s ON lower(r.hashtag) = s.synonym
      WHERE r.run_ts = (SELECT run FROM latest) AND r.hashtag <> ''
      GROUP BY s.team_name)
SELECT t.team_name, coalesce(m.mentions, 0)::BIGINT AS mentions,
       (rank() OVER (ORDER BY coalesce(m.mentions, 0) DESC))::INTEGER AS rank,
       (SELECT run FROM latest) AS run_ts
FROM team_list t LEFT JOIN m USING (team_name)
"""

TEAM_RANK_HISTORY_SQL = f"""
WITH r AS ({_LATEST_WRITES_SQL}),
runs AS (SELECT DISTINCT run_ts FROM r),
m AS (SELECT r.run_ts, s.team_name, sum(coalesce(r.counter, 0)) AS mentions
      FROM r JOIN ({_SYNONYMS_SQL}) s ON lower(r.hashtag) = s.synonym
      WHERE r.hashtag <> '' GROUP BY r.run_ts, s.team_name),
g AS (SELECT runs.run_ts, t.team_name, coalesce(m.mentions, 0)::BIGINT AS mentions
      FROM runs CROSS JOIN team_list t LEFT JOIN m ON m.run_ts = runs.run_ts AND m.team_name = t.team_name)
SELECT run_ts, team_name, mentions,
       (rank() OVER (PARTITION BY run_ts ORDER BY mentions DESC))::INTEGER AS rank
FROM g
"""

SYNONYM_COUNTS_SQL = """
SELECT s AS synonym, count(*)::BIGINT AS counter
FROM (SELECT unnest(string_split(synonyms, ';')) AS s FROM team_list) WHERE s <> '' GROUP BY s
"""

TEAM_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM team_list"

TEAM_RECORD_COUNTS_SQL = """
SELECT team_name, rank, division, synonyms, count(*)::BIGINT AS counter
FROM team_list GROUP BY team_name, rank, division, synonyms
"""

TEAM_RECORDS_BY_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY counter, team_name, division, synonyms, rank)::BIGINT AS position,
       team_name, counter
FROM ({TEAM_RECORD_COUNTS_SQL})
"""

TEAMS_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY rank, team_name)::BIGINT AS position, team_name AS teamName,
       rank, id, division, forecast, synonyms
FROM ({TEAMS_TABLE_SQL})
"""
