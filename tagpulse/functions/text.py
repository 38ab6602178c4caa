"""Text splitting and keyword matching as built-in column expressions.

Splitting follows the rules of Java's ``String.split``, which feed tools were
written against: leading and inner empty pieces are kept, trailing empty
pieces are dropped, and a non-empty text made only of separators gives no
pieces at all. Spark's ``split`` keeps trailing empties, so the trailing run of
separators is removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# A token for keyword matching: a maximal run of letters, decimal digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"

# Characters at or below U+0020 (control characters and the space), stripped at both ends.
_BLANKS = r"[\x00-\x20]"


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split ``col`` at every ``sep`` with Java's rules (trailing empty pieces removed)."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def split_nonempty(col: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop every empty piece; pieces are not trimmed."""
    return F.filter(F.split(col, re.escape(sep)), lambda piece: piece != "")


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (tabs, spaces, controls)."""
    return F.regexp_replace(col, f"^{_BLANKS}+|{_BLANKS}+\\z", "")


def clean_token(col: Column) -> Column:
    """Drop every ``[`` and ``]``, then strip blanks: how tag lists rendered as text are cleaned."""
    return strip_blanks(F.translate(col, "[]", ""))


def split_list_text(col: Column) -> Column:
    """Pieces of a list rendered as text (``[[a], [b]]``) split at commas and cleaned.

    For tables whose tags arrive as one text value; ``[]`` gives one empty piece.
    """
    return F.transform(F.split(col, ","), clean_token)


def text_tokens(col: Column) -> Column:
    """Lower-cased word tokens of a text, for case-insensitive keyword matching."""
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def keyword_entries(keywords: str | None) -> list[str]:
    """Split a comma-separated keyword list into trimmed, non-empty, distinct entries."""
    out: list[str] = []
    for piece in (keywords or "").split(","):
        entry = piece.strip("".join(chr(c) for c in range(0x21)))
        if entry and entry not in out:
            out.append(entry)
    return out


def keyword_phrases(keywords: str | None) -> list[list[str]]:
    """Each entry as its distinct lower-cased words; an entry matches when all its words occur."""
    phrases: list[list[str]] = []
    for entry in keyword_entries(keywords):
        words = sorted({w.lower() for w in entry.split()})
        if words and words not in phrases:
            phrases.append(words)
    return phrases


def matches_keywords(text: Column, keywords: str | None) -> Column:
    """True when some keyword entry has every one of its words among the text's tokens.

    The keyword list is a job parameter (a handful of entries), so the test is
    unrolled into one boolean expression evaluated inside whole-stage codegen.
    Null text never matches.
    """
    phrases = keyword_phrases(keywords)
    if not phrases:
        return F.lit(False)
    tokens = text_tokens(text)
    test = None
    for words in phrases:
        clause = None
        for word in words:
            term = F.array_contains(tokens, F.lit(word))
            clause = term if clause is None else clause & term
        test = clause if test is None else test | clause
    return F.coalesce(test, F.lit(False))


def is_blank_list(keywords: str | None) -> bool:
    """A keyword list with no entries: the feed then samples instead of filtering."""
    return not keyword_entries(keywords)
