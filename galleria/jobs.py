"""Job entry points: each runs one query on the catalogue stored in a folder.

Every function takes a Spark session and the folder holding the raw tables as
``<table>.parquet`` and returns the result as a lazy DataFrame.  Jobs that also
write tables put them in a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galleria.catalogue import Catalogue
from galleria.plans import artists, cleanup, hours, labels, museums, prices, records, report, styles, subjects, upkeep
from galleria.plans.cleanup import over_clean
from galleria.workspace import fresh_folder


def dedupe_works(spark: SparkSession, folder: str) -> DataFrame:
    """One row per work_id of the raw works."""
    cat = Catalogue.read(spark, folder)
    return cleanup.dedupe_works(cat.works)


def dedupe_product_size(spark: SparkSession, folder: str) -> DataFrame:
    """One price row per (work_id, size_id)."""
    cat = Catalogue.read(spark, folder)
    return cleanup.dedupe_product_size(cat.product_size)


def dedupe_subject(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (work_id, subject)."""
    cat = Catalogue.read(spark, folder)
    return cleanup.dedupe_subject(cat.subject)


def dedupe_image_link(spark: SparkSession, folder: str) -> DataFrame:
    """One image record per work_id."""
    cat = Catalogue.read(spark, folder)
    return cleanup.dedupe_image_link(cat.image_link)


def image_link_count(spark: SparkSession, folder: str) -> DataFrame:
    """Image records left after removing repeated work ids."""
    cat = Catalogue.read(spark, folder)
    return cleanup.image_link_count(cat.image_link)


def clean_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Opening hours without the second copy of a repeated day."""
    cat = Catalogue.read(spark, folder)
    return cleanup.clean_hours(cat.museum_hours)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row the cleanup removes."""
    cat = Catalogue.read(spark, folder)
    return cleanup.duplicate_report(cat)


def catalogue_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten rows of each raw table as JSON."""
    cat = Catalogue.read(spark, folder)
    return report.catalogue_preview(cat)


def opening_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Clock minutes and opening span of every clean hours row."""
    cat = Catalogue.read(spark, folder)
    return hours.opening_spans(cat)


def museum_week_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly opening summary per museum."""
    cat = Catalogue.read(spark, folder)
    return hours.museum_week_schedule(cat)


def open_sun_mon_in(spark: SparkSession, folder: str) -> DataFrame:
    """Museums open Sunday and Monday, Monday rows."""
    cat = Catalogue.read(spark, folder)
    return hours.open_sun_mon_in(cat)


def open_sun_mon_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Museums open Sunday and Monday, Sunday rows."""
    cat = Catalogue.read(spark, folder)
    return hours.open_sun_mon_exists(cat)


def open_daily_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Museums with exactly seven hours rows."""
    cat = Catalogue.read(spark, folder)
    return hours.open_daily_exact(cat)


def open_daily_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Museums with seven or more hours rows."""
    cat = Catalogue.read(spark, folder)
    return hours.open_daily_at_least(cat)


def longest_open_day(spark: SparkSession, folder: str) -> DataFrame:
    """Museum-days with the longest opening span."""
    cat = Catalogue.read(spark, folder)
    return hours.longest_open_day(cat)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Dangling references per relation of the clean catalogue."""
    cat = Catalogue.read(spark, folder)
    return museums.orphan_references(cat)


def undisplayed_works(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of works no museum displays."""
    cat = Catalogue.read(spark, folder)
    return museums.undisplayed_works(cat)


def empty_museums_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Museums without works, null-aware exclusion."""
    cat = Catalogue.read(spark, folder)
    return museums.empty_museums_not_in(cat)


def empty_museums(spark: SparkSession, folder: str) -> DataFrame:
    """Museums that show no works."""
    cat = Catalogue.read(spark, folder)
    return museums.empty_museums(cat)


def non_numeric_city(spark: SparkSession, folder: str) -> DataFrame:
    """Museums whose city is not a number."""
    cat = Catalogue.read(spark, folder)
    return museums.non_numeric_city(cat)


def city_with_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Museums whose city holds a digit."""
    cat = Catalogue.read(spark, folder)
    return museums.city_with_digit(cat)


def top_museums(spark: SparkSession, folder: str) -> DataFrame:
    """Five museums with most works, ties cut."""
    cat = Catalogue.read(spark, folder)
    return museums.top_museums(cat)


def top_museums_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Museums in the five highest work-count levels."""
    cat = Catalogue.read(spark, folder)
    return museums.top_museums_dense(cat)


def museum_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every museum id ranked by works."""
    cat = Catalogue.read(spark, folder)
    return museums.museum_rankings(cat)


def top_museums_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Top three museums per country, ties kept."""
    cat = Catalogue.read(spark, folder)
    return museums.top_museums_per_country(cat)


def country_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every country ranked by displayed works."""
    cat = Catalogue.read(spark, folder)
    return museums.country_rankings(cat)


def fifth_country(spark: SparkSession, folder: str) -> DataFrame:
    """Countries at exactly fifth place."""
    cat = Catalogue.read(spark, folder)
    return museums.fifth_country(cat)


def country_city_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cities per country."""
    cat = Catalogue.read(spark, folder)
    return museums.country_city_lists(cat)


def top_country_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with most distinct valid cities."""
    cat = Catalogue.read(spark, folder)
    return museums.top_country_cities(cat)


def top_country_museums(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with most museums in valid cities."""
    cat = Catalogue.read(spark, folder)
    return museums.top_country_museums(cat)


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists ranked five or better by works."""
    cat = Catalogue.read(spark, folder)
    return artists.top_artists(cat)


def artist_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist id ranked by works."""
    cat = Catalogue.read(spark, folder)
    return artists.artist_rankings(cat)


def multi_country_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Artists by id shown in several countries."""
    cat = Catalogue.read(spark, folder)
    return artists.multi_country_by_id(cat)


def multi_country_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Artist names shown in several countries."""
    cat = Catalogue.read(spark, folder)
    return artists.multi_country_by_name(cat)


def artist_country_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Countries showing each artist."""
    cat = Catalogue.read(spark, folder)
    return artists.artist_country_lists(cat)


def artist_lifespan_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Artists and works per nationality, style and life status."""
    return artists.artist_lifespan_styles(Catalogue.read(spark, folder))


def approx_distinct_artists_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct artists shown per country."""
    cat = Catalogue.read(spark, folder)
    return artists.approx_distinct_artists_per_country(cat)


def style_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every style ranked by works."""
    cat = Catalogue.read(spark, folder)
    return styles.style_counts(cat)


def museum_style_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Styles ranked within each museum."""
    cat = Catalogue.read(spark, folder)
    return styles.museum_style_counts(cat)


def style_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Three most and least popular styles."""
    cat = Catalogue.read(spark, folder)
    return styles.style_extremes(cat)


def top_style_top_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Largest museum-style pair in the top style."""
    cat = Catalogue.read(spark, folder)
    return styles.top_style_top_pair(cat)


def top_style_museum(spark: SparkSession, folder: str) -> DataFrame:
    """Museums with most works of the top style."""
    cat = Catalogue.read(spark, folder)
    return styles.top_style_museum(cat)


def subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject ranked by tagged works."""
    cat = Catalogue.read(spark, folder)
    return subjects.subject_counts(cat)


def top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most common subjects, ties kept."""
    cat = Catalogue.read(spark, folder)
    return subjects.top_subjects(cat)


def frequent_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects tagged on more than 1000 rows."""
    cat = Catalogue.read(spark, folder)
    return subjects.frequent_subjects(cat)


def approx_top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent subjects from a one-pass sketch."""
    cat = Catalogue.read(spark, folder)
    return subjects.approx_top_subjects(cat)


def above_regular_count(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows asking more than the regular price."""
    cat = Catalogue.read(spark, folder)
    return prices.above_regular_count(cat)


def below_half_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows under half the regular price."""
    cat = Catalogue.read(spark, folder)
    return prices.below_half_price(cat)


def priciest_size(spark: SparkSession, folder: str) -> DataFrame:
    """Canvas sizes carrying the highest price."""
    cat = Catalogue.read(spark, folder)
    return prices.priciest_size(cat)


def priciest_size_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Top-priced rows with labels (dense-rank names)."""
    cat = Catalogue.read(spark, folder)
    return prices.priciest_size_dense(cat)


def priciest_size_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top-priced rows with labels (rank names)."""
    cat = Catalogue.read(spark, folder)
    return prices.priciest_size_rank(cat)


def price_extremes_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest priced rows, flagged."""
    cat = Catalogue.read(spark, folder)
    return prices.price_extremes_flagged(cat)


def price_extremes_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Price extremes by ranking, nulls lowest."""
    cat = Catalogue.read(spark, folder)
    return prices.price_extremes_ranked(cat)


def price_extremes_per_size(spark: SparkSession, folder: str) -> DataFrame:
    """Price extremes within each canvas size."""
    cat = Catalogue.read(spark, folder)
    return prices.price_extremes_per_size(cat)


def least_popular_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Three least popular canvas sizes, ties kept."""
    cat = Catalogue.read(spark, folder)
    return prices.least_popular_sizes(cat)


def museum_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Priced displayed works and their price range, per museum."""
    cat = Catalogue.read(spark, folder)
    return prices.museum_price_summary(cat)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Asking prices far outside what is usual for their canvas size."""
    cat = Catalogue.read(spark, folder)
    return prices.price_outliers(cat)


def museum_highlights(spark: SparkSession, folder: str) -> DataFrame:
    """The displayed works at each museum's three highest prices, with artist."""
    cat = Catalogue.read(spark, folder)
    return museums.museum_highlights(cat)


def works_without_price(spark: SparkSession, folder: str) -> DataFrame:
    """Clean works with no price row."""
    cat = Catalogue.read(spark, folder)
    return prices.works_without_price(cat)


def invalid_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hours rows failing a check, with reasons."""
    cat = Catalogue.read(spark, folder)
    return hours.invalid_hours(cat)


def load_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the eight tables; row counts per table."""
    return report.load_catalogue(spark, folder, fresh_folder(spark, "load_catalogue"))


def clean_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Written and published clean snapshot; row counts per table."""
    return report.clean_catalogue(spark, folder, fresh_folder(spark, "clean_catalogue"))


def catalogue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load, clean and run every analysis; result rows per analysis."""
    return report.catalogue_report(spark, folder, fresh_folder(spark, "catalogue_report"))


def standardise_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a label with its standard; the standardised tables are written."""
    return labels.write_standard_catalogue(spark, Catalogue.read(spark, folder), fresh_folder(spark, "standardise_labels"))


def arrange_by_work(spark: SparkSession, folder: str, parts: int = 32) -> DataFrame:
    """Clean works, prices, tags and images stored in matching parts by work; rows per part."""
    return upkeep.arrange_by_work(spark, Catalogue.read(spark, folder), fresh_folder(spark, "arrange_by_work"), parts)


def work_records(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per work, written as packed JSON lines and read back."""
    return records.write_work_records(Catalogue.read(spark, folder), f"{fresh_folder(spark, 'work_records')}/work_records.json", compression="gzip")


def priced_works_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Displayed priced works with artist, museum and canvas, written as a table."""
    target = fresh_folder(spark, "priced_works_enriched")
    path = prices.write_priced_works_enriched(Catalogue.read(spark, folder), target)
    return spark.read.parquet(path)


def quarantined_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours rows failing a check, written to a quarantine table and read back."""
    target = fresh_folder(spark, "invalid_hours")
    paths = hours.quarantine_hours(Catalogue.read(spark, folder), target)
    return spark.read.parquet(paths["quarantine"])


def jdbc_table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the clean tables to an embedded in-process database and read them back.

    The embedded database lives in this JVM only, which suits a local session;
    on a cluster pass a database every executor can reach to
    ``galleria.sources.jdbc.copy_tables``.
    """
    import uuid

    from galleria.schemas import RANGE_COLUMNS
    from galleria.sources.jdbc import copy_tables

    url = f"jdbc:derby:memory:galleria_{uuid.uuid4().hex};create=true"
    clean = Catalogue.read(spark, folder).clean
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return copy_tables(spark, clean.tables, RANGE_COLUMNS, url, props)


# SQL statement (DuckDB, over the raw tables) of the copy's row counts, for tests:
# every clean table is written and read back whole.
JDBC_TABLE_COPY_SQL = over_clean(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read FROM {clean}"
        for name, clean in (
            ("artist", "artist"),
            ("museum", "museum"),
            ("museum_hours", "clean_hours"),
            ("canvas_size", "canvas_size"),
            ("works", "clean_works"),
            ("product_size", "clean_product_size"),
            ("subject", "clean_subject"),
            ("image_link", "clean_image_link"),
        )
    )
)
