"""Declared schemas, keys and copy orders of the eight catalogue tables.

Types are declared, never inferred: ids and years are bigint, prices are
decimal(12,2) and everything else is text.  Every column is nullable because
raw exports break every rule a clean table would keep.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_NAMES = (
    "artist",
    "museum",
    "museum_hours",
    "canvas_size",
    "works",
    "product_size",
    "subject",
    "image_link",
)

_ID = T.LongType()
_TEXT = T.StringType()
_PRICE = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "artist": _struct(
        ("artist_id", _ID),
        ("full_name", _TEXT),
        ("nationality", _TEXT),
        ("style", _TEXT),
        ("birth", _ID),
        ("death", _ID),
    ),
    "museum": _struct(
        ("museum_id", _ID),
        ("name", _TEXT),
        ("address", _TEXT),
        ("city", _TEXT),
        ("state", _TEXT),
        ("postal", _TEXT),
        ("country", _TEXT),
        ("phone", _TEXT),
        ("url", _TEXT),
    ),
    "museum_hours": _struct(
        ("museum_id", _ID),
        ("day", _TEXT),
        ("open", _TEXT),
        ("close", _TEXT),
    ),
    "canvas_size": _struct(
        ("size_id", _ID),
        ("width", _ID),
        ("height", _ID),
        ("label", _TEXT),
    ),
    "works": _struct(
        ("work_id", _ID),
        ("name", _TEXT),
        ("artist_id", _ID),
        ("style", _TEXT),
        ("museum_id", _ID),
    ),
    "product_size": _struct(
        ("work_id", _ID),
        ("size_id", _ID),
        ("sale_price", _PRICE),
        ("regular_price", _PRICE),
    ),
    "subject": _struct(
        ("work_id", _ID),
        ("subject", _TEXT),
    ),
    "image_link": _struct(
        ("work_id", _ID),
        ("url", _TEXT),
        ("thumbnail_small_url", _TEXT),
        ("thumbnail_large_url", _TEXT),
    ),
}

# The column each table is read back by in ranges.
RANGE_COLUMNS: dict[str, str] = {
    "artist": "artist_id",
    "museum": "museum_id",
    "museum_hours": "museum_id",
    "canvas_size": "size_id",
    "works": "work_id",
    "product_size": "work_id",
    "subject": "work_id",
    "image_link": "work_id",
}

# Union of the key columns of all cleaned tables, in the order the duplicate
# report lists them.
REPORT_KEY_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("work_id", _ID),
    ("size_id", _ID),
    ("subject", _TEXT),
    ("museum_id", _ID),
    ("day", _TEXT),
)
