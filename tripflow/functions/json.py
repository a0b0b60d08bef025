"""Expressions over JSON text columns.

Catalogue pages are parsed with a schema whose records are string maps: a map
keeps the difference between a key that is missing (absent from the map) and
a key whose value is null (present, NULL value), and numbers arrive as their
JSON text, so a price written as a number and one written as text are read
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A catalogue page: an array of product records kept as string maps.
PAGE_SCHEMA = T.StructType([
    T.StructField("products", T.ArrayType(T.MapType(T.StringType(), T.StringType())), True),
])


def parse_page(body: Column) -> Column:
    """The parsed page; NULL when the text is not valid JSON."""
    return F.from_json(body, PAGE_SCHEMA, {"mode": "PERMISSIVE"})


def field_or_default(record: Column, key: str, default: str | None) -> Column:
    """A record's value for ``key``; ``default`` when the key is missing.

    An explicit JSON null stays NULL.
    """
    return F.when(F.map_contains_key(record, key), record[key]).otherwise(F.lit(default))


def number_or_null(text: Column) -> Column:
    """A double when the text reads as a number, otherwise NULL."""
    return text.try_cast("double")


def whole_or_null(text: Column) -> Column:
    """A bigint when the text is a whole number, otherwise NULL."""
    return text.try_cast("bigint")
