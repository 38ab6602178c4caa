"""Text jobs: word, character, fragment and identical-text counts; keyword lists; tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.functions.text import split_list_text as list_text_pieces
from tagpulse.operators import text as TX
from tagpulse.sources import tables


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return tables.tweets(spark, base, ["text"])


def word_counts(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    return TX.word_counts(_texts(spark, base), threshold)


def char_counts(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    return TX.char_counts(TX.word_counts(_texts(spark, base), threshold))


def text_fragment_count_run(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    return TX.text_fragment_counts(_texts(spark, base), threshold)


def identical_text_counts(spark: SparkSession, base: str) -> DataFrame:
    return TX.identical_text_counts(_texts(spark, base))


def keyword_entries(spark: SparkSession, base: str) -> DataFrame:
    return TX.keyword_list_entries(tables.read_table(spark, base, "track_lists", ["list_name", "keywords"]))


def clean_tag_tokens(spark: SparkSession, base: str) -> DataFrame:
    return TX.clean_tag_tokens(tables.tweets(spark, base, ["id", "entities"]))


def split_list_text(spark: SparkSession, base: str) -> DataFrame:
    """Tags that arrive as one text value per tweet (``[a, b]``), split into clean tags."""
    tags = F.filter("entities.hashtags.text", lambda t: t.isNotNull())
    listed = F.concat(F.lit("["), F.array_join(tags, ", "), F.lit("]"))
    return (tables.tweets(spark, base, ["id", "entities"]).where("entities.hashtags is not null")
            .select("id", F.posexplode(list_text_pieces(listed)).alias("pos", "token")))


# SQL statements (DuckDB dialect) of what the text jobs return.

LIST_TEXT_PIECES_SQL = """
SELECT id, unnest(range(len(p)))::INTEGER AS pos, unnest(list_transform(p, lambda x: trim(translate(x, '[]', ''), chr(9) || chr(10) || chr(13) || ' '))) AS token
FROM (SELECT id, string_split('[' || coalesce(array_to_string(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda t: t IS NOT NULL), ', '), '') || ']', ',') AS p
      FROM tweets WHERE entities.hashtags IS NOT NULL)
"""


def _pieces_sql(sep: str, name: str) -> str:
    """Split ``text`` with Java's rules: trailing empty pieces dropped, leading and inner kept."""
    return f"""
    SELECT unnest(CASE WHEN text = '' THEN ['']
                       WHEN rtrim(text, '{sep}') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(text, '{sep}'), '{sep}') END) AS {name}
    FROM tweets WHERE text IS NOT NULL
"""


WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS counter FROM ({_pieces_sql(' ', 'word')}) GROUP BY word HAVING count(*) >= 3
"""

CHAR_COUNTS_SQL = f"""
SELECT ch, count(*)::BIGINT AS counter
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM (SELECT word FROM ({WORD_COUNTS_SQL})))
GROUP BY ch
"""

FRAGMENT_COUNTS_SQL = f"""
SELECT fragment, count(*)::BIGINT AS counter FROM ({_pieces_sql('#', 'fragment')})
GROUP BY fragment HAVING count(*) >= 3
"""

IDENTICAL_TEXT_COUNTS_SQL = """
SELECT text, count(*)::BIGINT AS counter FROM tweets WHERE text IS NOT NULL GROUP BY text
"""

KEYWORD_ENTRIES_SQL = """
SELECT list_name, (generate_subscripts(string_split(keywords, ','), 1) - 1)::INTEGER AS pos,
       trim(unnest(string_split(keywords, ',')), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS entry
FROM track_lists
"""

CLEAN_TAG_TOKENS_SQL = """
SELECT id, pos, trim(replace(replace(tok, '[', ''), ']', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS token
FROM (SELECT id, (generate_subscripts(entities.hashtags, 1) - 1)::INTEGER AS pos,
             unnest(entities.hashtags).text AS tok FROM tweets)
WHERE tok IS NOT NULL
"""
