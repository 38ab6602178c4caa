"""Comparison helpers: rows as hashable, order-free multisets."""

from __future__ import annotations

import collections
import datetime


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)
