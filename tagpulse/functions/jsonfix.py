"""Column-level JSON cleaning used when reading and writing raw tweet objects."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def escape_newlines(col: Column) -> Column:
    """Each line feed becomes backslash + ``n``; everything else, nulls included, is kept."""
    return F.replace(col, F.lit("\n"), F.lit("\\n"))


def escape_newlines_in_array(col: Column) -> Column:
    return F.transform(col, escape_newlines)


def to_json_keep_nulls(col: Column) -> Column:
    """Serialise a struct as one JSON object, writing nulls at every depth instead of omitting them."""
    return F.to_json(col, {"ignoreNullFields": "false"})
