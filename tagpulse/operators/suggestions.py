"""Finding new entries: misspelt or compound team nicknames, and tags typical of a keyword list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.functions.text import is_blank_list, matches_keywords
from tagpulse.operators.hashtags import hashtag_occurrences
from tagpulse.operators.ordering import with_position
from tagpulse.operators.teams import team_synonyms

LEAST_LENGTH = 4  # shorter nicknames, such as numbers, would match too much
LEAST_SCORE = 10.83  # one chance in a thousand


def _shortened(text: Column) -> Column:
    """A text and what is left of it without any one character."""
    return F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def team_nickname_candidates(tweets: DataFrame, team_list: DataFrame) -> DataFrame:
    """Unlisted tags that contain a team's nickname or differ from it in one character.

    Two texts one edit apart share a form when either may lose a character, and a tag that contains
    a nickname has it among its pieces of that length, so both are found by an equality join.
    """
    listed = team_synonyms(team_list)
    tags = (hashtag_occurrences(tweets).groupBy(F.lower("hashtag").alias("hashtag")).agg(F.count(F.lit(1)).alias("counter"))
            .join(listed.select(F.col("synonym").alias("hashtag")), "hashtag", "left_anti"))
    nicknames = listed.where(F.length("synonym") >= LEAST_LENGTH).withColumnRenamed("synonym", "nickname")
    lengths = [r[0] for r in nicknames.select(F.length("nickname")).distinct().collect()]  # a few, from the team list
    if not lengths:
        return nicknames.join(tags, F.col("nickname") == F.col("hashtag")).select("hashtag", "team_name", "nickname", "counter")
    tag, none = F.col("hashtag"), F.array().cast("array<string>")

    def pieces(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(tag) - length + 1, F.lit(1)))
        return F.when(F.length(tag) > length, F.transform(starts, lambda i: F.substring(tag, i, F.lit(length)))).otherwise(none)

    near = F.when(F.length(tag) <= max(lengths) + 1, _shortened(tag)).otherwise(none)
    forms = tags.select("hashtag", "counter", F.explode(F.array_distinct(F.concat(near, *map(pieces, lengths)))).alias("form"))
    return (forms.join(nicknames.withColumn("form", F.explode(F.array_distinct(_shortened(F.col("nickname"))))), "form")
            .where(F.contains("hashtag", F.col("nickname")) | (F.levenshtein("hashtag", "nickname") == 1))
            .select("hashtag", "team_name", "nickname", "counter").distinct())


def keyword_suggestions(tweets: DataFrame, lists: dict[str, str]) -> DataFrame:
    """Tags typical of the posts that each keyword list matches, but matched by none of its entries.

    ``score`` is the log-likelihood ratio of tag and list against independence. All lists are
    counted in one pass over the tweets, a column each.
    """
    lists = {name: words for name, words in lists.items() if not is_blank_list(words)}
    tags = F.array_distinct(F.transform(F.filter("entities.hashtags.text", lambda t: t != ""), lambda t: F.lower(t)))
    rows = tweets.select(tags.alias("tags"), *(matches_keywords(F.col("text"), words).alias(f"in_{k}") for k, words in enumerate(lists.values())))
    counts = [F.count(F.lit(1)).alias("n"), *(F.count_if(f"in_{k}").alias(f"n_{k}") for k in range(len(lists)))]
    total = rows.agg(*counts).first()
    per_tag = rows.select(F.explode("tags").alias("hashtag"), *rows.columns[1:]).groupBy("hashtag").agg(*counts)
    of_list = [F.struct(F.lit(name).alias("list_name"), F.col(f"n_{k}").alias("n_posts"), F.lit(total[f"n_{k}"]).alias("posts"),
                        matches_keywords(F.col("hashtag"), words).alias("known")) for k, (name, words) in enumerate(lists.items())]
    if not of_list:
        of_list = [F.struct(F.lit("").alias("list_name"), F.lit(0).alias("n_posts"), F.lit(0).alias("posts"), F.lit(True).alias("known"))]
    found = per_tag.select("hashtag", "n", F.inline(F.array(*of_list))).where("not known")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * float(total["n"]) / (row * column))).otherwise(0.0)

    with_tag, posts, both, everything = F.col("n"), F.col("posts"), F.col("n_posts"), F.lit(total["n"])
    score = 2 * (part(both, with_tag, posts) + part(with_tag - both, with_tag, everything - posts)
                 + part(posts - both, everything - with_tag, posts)
                 + part(everything - with_tag - posts + both, everything - with_tag, everything - posts))
    found = (found.withColumn("score", score).where((F.col("score") >= LEAST_SCORE) & (both * everything > with_tag * posts))
             .select("list_name", "hashtag", "n_posts", (with_tag - both).alias("n_missed"), "score"))
    placed = with_position(found, [F.col("list_name"), F.col("score").desc(), F.col("hashtag")], "place").checkpoint()
    first = placed.groupBy("list_name").agg(F.min("place").alias("first"))  # one row per list
    return placed.join(first, "list_name").select(
        "list_name", (F.col("place") - F.col("first") + 1).cast("int").alias("position"), "hashtag", "n_posts", "n_missed", "score")
