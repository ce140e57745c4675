"""Snapshots whose tables are stored in parts, so that an update writes only the parts that changed.

A row belongs to a part by the hash of its table's first column.  For each published
version a manifest lists every part with its folder, its number of rows and a
digest of them.  A new version names the old folder again for every part whose
digest is the same; files are never changed, and readers of the latest version see all
tables change at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from galleria.schemas import SCHEMAS
from galleria.sources.files import table_path

PARTS_MANIFEST = "_parts"
_PART = "__part"


@dataclass(frozen=True)
class Part:
    """A stored part: ``folder`` is null if it has no rows."""

    folder: str | None
    rows: int
    digest: str


Version = dict[tuple[str, int], Part]


def _part_of(table: DataFrame, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(f"`{table.columns[0]}`")), F.lit(parts)).cast("int")


def _digest(table: DataFrame) -> Column:
    """Two sums over 64-bit hashes of all rows, whatever their order; hashes skip nulls, so these are hashed by place."""
    columns = [F.col(f"`{name}`") for name in table.columns]
    values = [*columns, *[column.isNull() for column in columns]]
    return F.concat_ws(":", *[F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)])


def latest_version(spark: SparkSession, target: str) -> tuple[int | None, Version]:
    """Number of parts per table and all parts of the version published last; none if there is no version."""
    try:
        manifest = spark.read.parquet(table_path(target, PARTS_MANIFEST))
    except AnalysisException:
        return None, {}
    last = manifest.agg(F.max(F.struct("published_at", "run")).alias("last")).select("last.run").scalar()
    entries = manifest.where(F.col("run") == last).collect()
    return entries[0]["parts"], {(r["table_name"], r["part"]): Part(r["folder"], r["rows"], r["digest"]) for r in entries}


def _read_parts(spark: SparkSession, name: str, found: list[Part]) -> DataFrame:
    folders = [part.folder for part in found if part.folder]
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[name])


def read_version(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the version published last."""
    _, version = latest_version(spark, target)
    return {name: _read_parts(spark, name, [part for (table, _), part in version.items() if table == name]) for name in dict.fromkeys(table for table, _ in version)}


def _differences(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """``rows_added`` and ``rows_removed`` between two tables as multisets."""
    both = new.withColumn("__sign", F.lit(1)).unionByName(old.withColumn("__sign", F.lit(-1)), allowMissingColumns=True)
    more = both.groupBy(*[F.col(f"`{column}`") for column in both.columns if column != "__sign"]).agg(F.sum("__sign").alias("more"))
    sides = [F.coalesce(F.sum(F.greatest(side, F.lit(0))), F.lit(0)).alias(column) for side, column in ((F.col("more"), "rows_added"), (-F.col("more"), "rows_removed"))]
    return more.agg(*sides).select(F.lit(name).alias("table_name"), "rows_added", "rows_removed")


def _part_digests(tables: Mapping[str, DataFrame]) -> dict[tuple[str, int], Row]:
    """``rows`` and ``digest`` of every part with rows, of tables that hold their part number in ``__part``."""
    found = [
        table.groupBy(_PART).agg(F.count(F.lit(1)).alias("rows"), _digest(table.drop(_PART)).alias("digest")).select(F.lit(name).alias("table_name"), _PART, "rows", "digest")
        for name, table in tables.items()
    ]
    return {(r["table_name"], r[_PART]): r for r in reduce(DataFrame.unionByName, found).collect()}


def refresh(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, parts: int = 32, parallel: int = 4) -> DataFrame:
    """Publish ``tables`` as the new version below ``target``, writing only parts that changed.

    The first version writes everything and sets the number of parts; choose it so
    that a part of the largest table is some GB.  A stopped run publishes nothing, and
    the next one does the same again.  The driver holds one entry per table and part.

    Returns per table rows_before, rows_after, rows_added and rows_removed (as
    multisets; a changed row counts in both) and parts_written.
    """
    stored_parts, before = latest_version(spark, target)
    parts = stored_parts or parts
    numbered = {name: table.withColumn(_PART, _part_of(table, parts)) for name, table in tables.items()}
    run, empty = uuid.uuid4().hex, Part(None, 0, "")
    paths = {name: table_path(f"{target}/run={run}", name) for name in tables}

    def write(rows: Mapping[str, DataFrame]) -> None:
        # Large parts are split over several tasks, small ones share one.
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda name: rows[name].hint("rebalance", _PART).write.partitionBy(_PART).parquet(paths[name]), rows))

    if stored_parts is None:
        # Every part is new, so the tables are made once and their digests taken from the files.
        write(numbered)
        found = _part_digests({name: spark.read.schema(table.schema).parquet(paths[name]) for name, table in numbered.items()})
    else:
        found = _part_digests(numbered)
    after: Version = {}
    changed: dict[str, list[int]] = {name: [] for name in tables}
    for name in tables:
        for part in range(parts):
            old, new = before.get((name, part), empty), found.get((name, part))
            same = (new["rows"], new["digest"]) == (old.rows, old.digest) if new else not old.rows
            if not same:
                changed[name].append(part)
            folder = f"{paths[name]}/{_PART}={part}"
            after[name, part] = old if same else Part(folder, new["rows"], new["digest"]) if new else empty

    if stored_parts is not None:
        write({name: table.where(F.col(_PART).isin(changed[name])) for name, table in numbered.items() if changed[name]})
    entries = [(run, parts, name, part, entry.folder, entry.rows, entry.digest) for (name, part), entry in after.items()]
    manifest = spark.createDataFrame(entries, "run string, parts int, table_name string, part int, folder string, rows long, digest string")
    manifest.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(table_path(target, PARTS_MANIFEST))

    def total(version: Version, name: str) -> int:
        return sum(part.rows for (table, _), part in version.items() if table == name)

    counts = spark.createDataFrame([(name, total(before, name), total(after, name), len(changed[name])) for name in tables], "table_name string, rows_before long, rows_after long, parts_written long")
    sides = [[_read_parts(spark, name, [version[name, part] for part in changed[name] if (name, part) in version]) for version in (before, after)] for name in tables]
    differences = reduce(DataFrame.unionByName, [_differences(name, *side) for name, side in zip(tables, sides)])
    return counts.join(differences, "table_name").select("table_name", "rows_before", "rows_after", "rows_added", "rows_removed", "parts_written")
