"""Keeping a stored clean catalogue up to date, and storing it for fast joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from galleria.catalogue import Catalogue
from galleria.sources.arranged import open_arranged, part_sizes, write_arranged
from galleria.sources.parts import read_version, refresh

#: Tables with a work id, and the names of their row counts.
BY_WORK = {"works": "works_rows", "product_size": "price_rows", "subject": "tag_rows", "image_link": "image_rows"}


def refresh_snapshot(spark: SparkSession, export: Catalogue, target: str, parts: int = 32) -> DataFrame:
    """Bring the clean snapshot below ``target`` up to date with a raw export; see ``galleria.sources.parts.refresh``."""
    return refresh(spark, export.clean.tables, target, parts)


def read_snapshot(spark: SparkSession, target: str) -> Catalogue:
    """The clean catalogue that ``refresh_snapshot`` published last."""
    return Catalogue(read_version(spark, target), is_clean=True)


def arrange_by_work(spark: SparkSession, cat: Catalogue, target: str, parts: int = 32) -> DataFrame:
    """Store the clean tables with a work id below ``target`` in matching parts, and count the rows of each part.

    Open them with ``open_by_work`` to join them by work without a shuffle.
    """
    write_arranged({name: cat.clean[name] for name in BY_WORK}, target, "work_id", parts)
    return part_sizes(open_by_work(spark, target, parts), "work_id", parts, BY_WORK, "work_ids")


def open_by_work(spark: SparkSession, target: str, parts: int = 32) -> dict[str, DataFrame]:
    """The tables that ``arrange_by_work`` stored, under new names in the session's catalogue."""
    prefix = f"by_work_{uuid.uuid4().hex}"
    return open_arranged(spark, target, {name: f"{prefix}_{name}" for name in BY_WORK}, "work_id", parts)
