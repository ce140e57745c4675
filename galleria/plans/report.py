"""Whole-catalogue jobs: preview, typed load, clean snapshot and the full report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galleria.catalogue import Catalogue
from galleria.plans import artists, cleanup, hours, museums, prices, styles, subjects
from galleria.schemas import SCHEMAS, TABLE_NAMES
from galleria.sources.files import latest_run, publish, read_catalogue, run_counts


def catalogue_preview(cat: Catalogue, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each raw table, each row as a JSON object text.

    Nulls are written as JSON null and decimals as numbers.
    """
    parts = []
    for name in TABLE_NAMES:
        df = cat[name]
        row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(df.limit(n).select(F.lit(name).alias("table_name"), row.alias("row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_catalogue(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the eight tables of ``source`` with declared types; publish them below ``target``.

    The typed tables form one published run (``latest_run(spark, target)``).
    Returns table_name and rows (the rows written, equal to the rows read).
    """
    folder = publish(spark, read_catalogue(spark, source, fmt, options), target, tag="raw", checked=True)
    return run_counts(spark, target, folder)


#: CSV as databases export it: line breaks may stand in quotes, an empty field is null and a quoted one is empty text.
#: The reader takes only what equals ``nullValue`` for null, and puts that into empty fields itself.
TEXT_EXPORT = {"multiLine": "true", "nullValue": "\0null\0"}


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """What each column of a table holds, found in one pass.

    Per column: ``rows`` of the table, ``filled`` (not null), ``characters`` of a text
    column in total, and the ``lowest`` and ``highest`` value as text; numbers are
    compared by size and texts by code point.
    """
    measures = []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        characters = F.coalesce(F.sum(F.length(value).cast("long")), F.lit(0).cast("long")) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("long")
        bounds = [bound(value).cast("string").alias(label) for label, bound in (("lowest", F.min), ("highest", F.max))]
        measures.append(F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(value).alias("filled"), characters.alias("characters"), *bounds))
    return table.agg(F.array(*measures).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def load_text_exports(spark: SparkSession, source: str, target: str, fmt: str = "csv", options: Mapping[str, str] | None = None) -> DataFrame:
    """Load text exports as typed tables below ``target`` and report what each declared column holds.

    Every value is kept or the load fails: a number that doesn't fit its column's type,
    a missing column and files with different headers are errors.  A failed load
    publishes nothing.  CSV options default to ``TEXT_EXPORT``.
    """
    load_catalogue(spark, source, target, fmt, TEXT_EXPORT if options is None and fmt == "csv" else options)
    loaded = Catalogue.read(spark, latest_run(spark, target))
    profiles = [column_profile(loaded[name].select(SCHEMAS[name].names), name) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, profiles)


def clean_catalogue(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Build, write and publish the clean snapshot of the tables in ``source``."""
    return cleanup.write_clean_catalogue(spark, read_catalogue(spark, source, fmt), target)


# The analyses of the full report, each with the snapshot rules of its own.
REPORT_ANALYSES: dict[str, Callable[[Catalogue], DataFrame]] = {
    "undisplayed_works": museums.undisplayed_works,
    "empty_museums_not_in": museums.empty_museums_not_in,
    "empty_museums": museums.empty_museums,
    "above_regular_count": prices.above_regular_count,
    "below_half_price": prices.below_half_price,
    "priciest_size": prices.priciest_size,
    "priciest_size_dense": prices.priciest_size_dense,
    "priciest_size_rank": prices.priciest_size_rank,
    "image_link_count": lambda cat: cleanup.image_link_count(cat.image_link),
    "non_numeric_city": museums.non_numeric_city,
    "city_with_digit": museums.city_with_digit,
    "top_subjects": subjects.top_subjects,
    "frequent_subjects": subjects.frequent_subjects,
    "open_sun_mon_in": hours.open_sun_mon_in,
    "open_sun_mon_exists": hours.open_sun_mon_exists,
    "open_daily_exact": hours.open_daily_exact,
    "open_daily_at_least": hours.open_daily_at_least,
    "top_museums": museums.top_museums,
    "top_museums_dense": museums.top_museums_dense,
    "top_artists": artists.top_artists,
    "longest_open_day": hours.longest_open_day,
    "top_style_top_pair": styles.top_style_top_pair,
    "top_style_museum": styles.top_style_museum,
    "multi_country_by_id": artists.multi_country_by_id,
    "multi_country_by_name": artists.multi_country_by_name,
    "top_country_cities": museums.top_country_cities,
    "price_extremes_flagged": prices.price_extremes_flagged,
    "price_extremes_ranked": prices.price_extremes_ranked,
    "fifth_country": museums.fifth_country,
    "style_extremes": styles.style_extremes,
}


def catalogue_report(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", parallel: int = 8
) -> DataFrame:
    """Load, clean and analyse the catalogue in ``source``; publish everything below ``target``.

    Layout of ``target``: ``raw/`` holds the typed tables, ``clean/`` the
    clean snapshot and ``results/`` one table per analysis, each as published
    runs.  The clean snapshot is written before the analyses that read it.
    A rerun publishes new, identical runs, which replace the earlier results
    for every reader of the latest run.  Returns analysis and rows for every
    written result.  ``parallel`` analyses are written at the same time.
    """
    root = target.rstrip("/")
    raw_target, clean_target, results_target = f"{root}/raw", f"{root}/clean", f"{root}/results"
    load_catalogue(spark, source, raw_target, fmt)
    raw_folder = latest_run(spark, raw_target)
    clean_catalogue(spark, raw_folder, clean_target)
    clean = Catalogue.read(spark, cleanup.latest_snapshot(spark, clean_target), is_clean=True)
    cat = Catalogue.read(spark, raw_folder, clean=clean)
    results = {name: analysis(cat) for name, analysis in REPORT_ANALYSES.items()}
    folder = publish(spark, results, results_target, parallel=parallel, tag="results")
    return run_counts(spark, results_target, folder).withColumnRenamed("table_name", "analysis")


LOAD_CATALOGUE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLE_NAMES
)
