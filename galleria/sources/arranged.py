"""Tables stored in matching parts by a common key, to be joined without moving rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.schemas import SCHEMAS
from galleria.sources.files import table_path


def write_arranged(tables: Mapping[str, DataFrame], folder: str, key: str, parts: int) -> None:
    """Write each table to the new ``folder`` in ``parts`` files, all rows of a key in files of the same number.

    Spark calls this bucketing.  Rows are sorted by the key within a file.  Choose
    ``parts`` so that a file of the largest table is some GB; one task writes each.
    """

    def write(name: str) -> None:
        table = tables[name]
        staging = f"staging_{uuid.uuid4().hex}"
        table.repartition(parts, key).write.bucketBy(parts, key).sortBy(key).option("path", table_path(folder, name)).saveAsTable(staging)
        # The table is external: this only ends its entry in the session's catalogue.
        table.sparkSession.sql(f"DROP TABLE {staging}")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))


def open_arranged(spark: SparkSession, folder: str, names: Mapping[str, str], key: str, parts: int) -> dict[str, DataFrame]:
    """The tables of ``write_arranged``, registered in the session's catalogue under ``names`` (table to catalogue name).

    Joins and groupings by ``key`` between them need no shuffle.
    """
    found = {}
    for name, registered in names.items():
        path = table_path(folder, name)
        try:
            schema = spark.read.parquet(path).schema
        except AnalysisException:
            # An empty table has no files.
            schema = SCHEMAS[name]
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {registered} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {parts} BUCKETS LOCATION '{path}'")
        found[name] = spark.table(registered)
    return found


def part_sizes(tables: Mapping[str, DataFrame], key: str, parts: int, columns: Mapping[str, str], keys_column: str) -> DataFrame:
    """Per part its rows in each table (``columns`` names them) and its distinct non-null keys, empty parts included."""
    counted = []
    for name, table in tables.items():
        counts = [(F.count(F.lit(1)) if other == name else F.lit(0).cast("long")).alias(column) for other, column in columns.items()]
        counted.append(table.groupBy(key).agg(*counts))
    per_key = reduce(DataFrame.unionByName, counted).groupBy(key).agg(*[F.sum(column).alias(column) for column in columns.values()])
    per_part = per_key.groupBy(F.pmod(F.hash(key), F.lit(parts)).alias("part")).agg(*[F.sum(column).alias(column) for column in columns.values()], F.count(key).alias(keys_column))
    numbers = per_key.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    return numbers.join(per_part, "part", "left").select("part", *[F.coalesce(column, F.lit(0)).alias(column) for column in [*columns.values(), keys_column]])
