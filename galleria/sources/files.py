"""Catalogue tables in files.

Tables are read with their declared schemas: the declared columns get the
declared types, undeclared extra columns pass through untouched, and nothing is
inferred from the data.  Parquet is the default; CSV and JSON exports are read
with an explicit schema built from the declared one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galleria.schemas import SCHEMAS, TABLE_NAMES


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.<fmt>``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


class MissingColumns(ValueError):
    """A table's files lack declared columns."""


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _exact(column: Column, kind: T.DataType) -> Column:
    """``column`` as ``kind``; a value that this would change or lose raises an error."""
    wide = T.DecimalType(38, 12)
    number = isinstance(kind, (T.DecimalType, T.LongType))
    value = column.try_cast(kind)
    same = column.try_cast(wide).eqNullSafe(value.cast(wide)) & value.isNotNull() if number else value.isNotNull()
    failure = F.raise_error(F.concat(F.lit(f"not a {kind.simpleString()}: "), column.cast("string")))
    return F.when(column.isNull() | same, value).otherwise(failure.cast(kind))


def _declared(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Declared columns in their declared types; extra columns as they are."""
    declared = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(declared) - set(df.columns))
    if missing:
        raise MissingColumns(f"{path} lacks the columns {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[_exact(_named(name), declared[name]).alias(name) if declared.get(name, kinds[name]) != kinds[name] else _named(name) for name in df.columns]
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Table ``name`` from ``folder`` with its declared schema.

    No value is changed: a number that its declared type cannot hold exactly, a
    malformed row and a missing declared column are errors.  CSV and JSON are read
    as text first and then converted.  CSV follows the usual quoting (a doubled
    quote inside quotes), and all files of a table must have the same header.  The
    option ``multiLine=true`` allows line breaks inside quotes; each file is then
    read by a single task.
    """
    schema, path, opts = SCHEMAS[name], table_path(folder, name, fmt), dict(options or {})
    if fmt == "csv":
        opts = {"header": "true", "escape": '"', "mode": "FAILFAST"} | opts
        columns = spark.read.options(**opts).csv(path).columns
        text = T.StructType([T.StructField(column, T.StringType()) for column in columns])
        return _declared(spark.read.options(**opts).option("enforceSchema", "false").schema(text).csv(path), schema, path)
    if fmt == "json":
        opts = {"primitivesAsString": "true", "mode": "FAILFAST"} | opts
    return _declared(spark.read.format(fmt).options(**opts).load(path), schema, path)


def read_catalogue(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    names: Iterable[str] = TABLE_NAMES,
) -> dict[str, DataFrame]:
    """All catalogue tables of ``folder``, keyed by table name."""
    return {name: read_table(spark, folder, name, fmt, options) for name in names}


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the new Parquet table ``name`` in ``folder``; returns its path.

    An existing table at that path is an error: tables are never replaced in
    place, a rerun publishes a new run instead (see ``publish``).
    """
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(frames: Mapping[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, str]:
    """Write several tables to ``folder`` as concurrent Spark jobs.

    Independent writes overlap their scheduling and commit work instead of
    queueing behind each other; each table still commits on its own.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, folder, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


MANIFEST = "_manifest"


def publish(
    spark: SparkSession, frames: Mapping[str, DataFrame], target: str, parallel: int = 4, tag: str = "", checked: bool = False
) -> str:
    """Write ``frames`` as one run below ``target`` and publish the run.

    The tables go to a new folder ``target/run=<id>``; only after all of them
    are written is the run appended, with its row counts, to
    ``target/_manifest.parquet``.  Readers use ``latest_run``, so they never
    see a half-written run, and a rerun replaces the results for readers by
    publishing a newer run; nothing already written is changed or removed.
    With ``checked``, rows are counted as they are read, and a run whose files
    hold other numbers is an error and is not published.  Returns the run folder.
    """
    run = uuid.uuid4().hex
    folder = f"{target.rstrip('/')}/run={run}"
    seen = {name: Observation() for name in frames} if checked else {}
    write_tables({name: df.observe(seen[name], F.count(F.lit(1)).alias("rows")) if checked else df for name, df in frames.items()}, folder, parallel)
    counts = row_counts({name: spark.read.parquet(table_path(folder, name)) for name in frames})
    for name, observed in seen.items():
        if observed.get["rows"] != counts[name]:
            raise RuntimeError(f"{name}: read {observed.get['rows']} rows but wrote {counts[name]}")
    entries = spark.createDataFrame(
        [(run, tag, name, counts[name]) for name in frames],
        "run string, tag string, table_name string, rows bigint",
    ).withColumn("published_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(table_path(target, MANIFEST))
    return folder


def manifest(spark: SparkSession, target: str) -> DataFrame:
    """Every published run below ``target``: run, tag, table_name, rows, published_at."""
    return spark.read.parquet(table_path(target, MANIFEST))


def latest_run(spark: SparkSession, target: str) -> str:
    """Folder of the most recently published run below ``target``."""
    latest = (
        manifest(spark, target)
        .orderBy(F.col("published_at").desc(), F.col("run").desc())
        .select("run")
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"nothing published below {target}")
    return f"{target.rstrip('/')}/run={latest['run']}"


def run_counts(spark: SparkSession, target: str, folder: str) -> DataFrame:
    """table_name and rows of the run published in ``folder`` below ``target``."""
    run = folder.rstrip("/").rsplit("run=", 1)[1]
    return manifest(spark, target).where(F.col("run") == run).select("table_name", "rows")


def row_counts(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables, computed by one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: r["rows"] for r in union.collect()}
