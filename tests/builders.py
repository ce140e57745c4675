"""Small catalogues built row by row for the edge-case tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from galleria.catalogue import Catalogue
from galleria.schemas import SCHEMAS, TABLE_NAMES


def _row(schema, values):
    if isinstance(values, dict):
        return tuple(values.get(f.name) for f in schema.fields)
    values = tuple(values) + (None,) * (len(schema.fields) - len(values))
    return tuple(Decimal(str(v)) if isinstance(v, (int, float)) and "Decimal" in str(f.dataType) else v
                 for f, v in zip(schema.fields, values))


def catalogue(spark: SparkSession, **tables) -> Catalogue:
    """A catalogue from lists of rows (tuples in schema order, or dicts); other tables empty."""
    frames = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        rows = [_row(schema, r) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Catalogue(frames)


def rows(df, *cols):
    """Sorted plain tuples of the chosen columns (all when none are named)."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
