"""Small helpers shared by the tests: comparing results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples, so two results compare as multisets."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def feed_row(schema, **values):
    """One feed row for ``schema``: given values, everything else NULL."""
    return tuple(values.get(f.name) for f in schema.fields)


def small_tables(spark, facebook=(), google=(), tiktok=(), objectives=()):
    """``AdTables`` built from rows given as dicts of column values (made up for the tests)."""
    from spendlens.sources.schemas import FACEBOOK_SCHEMA, GOOGLE_SCHEMA, OBJECTIVES_SCHEMA, TIKTOK_SCHEMA
    from spendlens.sources.tables import AdTables

    def frame(rows, schema):
        return spark.createDataFrame([feed_row(schema, **r) for r in rows], schema)

    return AdTables(
        facebook=frame(facebook, FACEBOOK_SCHEMA),
        google=frame(google, GOOGLE_SCHEMA),
        tiktok=frame(tiktok, TIKTOK_SCHEMA),
        objectives=frame(objectives, OBJECTIVES_SCHEMA),
    )
