"""Laws the cleanup and the rankings keep, checked on the odd table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.plans import artists, cleanup, hours, museums, prices, subjects
from tests.builders import rows


@pytest.fixture(scope="module")
def cat(spark, odd_dir):
    return Catalogue.read(spark, odd_dir)


DEDUPES = {
    "works": cleanup.dedupe_works,
    "product_size": cleanup.dedupe_product_size,
    "subject": cleanup.dedupe_subject,
    "image_link": cleanup.dedupe_image_link,
}


@pytest.mark.parametrize("table", sorted(DEDUPES))
def test_dedupe_is_idempotent_and_order_free(cat, table):
    dedupe = DEDUPES[table]
    once = dedupe(cat[table])
    assert rows(dedupe(once)) == rows(once)
    shuffled = cat[table].repartition(7).orderBy(F.rand(3))
    assert rows(dedupe(shuffled)) == rows(once)


@pytest.mark.parametrize("table", sorted(DEDUPES) + ["museum_hours"])
def test_clean_plus_removed_equals_raw(cat, table):
    report = cleanup.duplicate_report(cat).where(F.col("table_name") == table)
    assert cat.clean[table].count() + report.count() == cat[table].count()


def test_clean_hours_second_pass_removes_former_third_copies(cat):
    once = cleanup.clean_hours(cat.museum_hours)
    twice = cleanup.clean_hours(once)
    removed_again = once.count() - twice.count()
    thirds = cat.museum_hours.groupBy("museum_id", "day").count().where("count >= 3").count()
    assert removed_again == thirds


def test_rank_laws(cat):
    ranked = museums.museum_rankings(cat)
    kept = ranked.where("dense_rnk <= 5").select("museum_id")
    dense_names = rows(kept.join(cat.museum.select("museum_id", "name"), "museum_id").select("name"))
    assert rows(museums.top_museums_dense(cat)) == dense_names
    by_rank = artists.artist_rankings(cat).where("rnk <= 5 AND full_name IS NOT NULL")
    assert rows(artists.top_artists(cat)) == rows(by_rank.select("full_name", "no_of_paints"))
    fifth = museums.country_rankings(cat).where("rnk = 5").select("country", "no_of_paintings")
    assert rows(museums.fifth_country(cat)) == rows(fifth)
    top10 = subjects.subject_counts(cat).where("rnk <= 10").select("subject")
    assert rows(subjects.top_subjects(cat)) == rows(top10)


def test_pairs_of_answers_agree_where_they_should(cat):
    assert rows(prices.priciest_size_dense(cat)) == rows(prices.priciest_size_rank(cat))
    at_least = hours.open_daily_at_least(cat).first()[0]
    exact = hours.open_daily_exact(cat).first()[0]
    assert at_least >= exact
    a = rows(hours.open_sun_mon_in(cat).select("museum_id").distinct())
    b = rows(hours.open_sun_mon_exists(cat).select("museum_id").distinct())
    assert a == b


def test_multi_country_results_are_ordered_descending(cat):
    for df, col in ((artists.multi_country_by_id(cat), "no_of_paintings"), (artists.multi_country_by_name(cat), "no_of_countries")):
        values = [r[col] for r in df.collect()]
        assert values == sorted(values, reverse=True)
        assert all(v >= 2 for v in values)


def test_city_laws(cat):
    both = rows(museums.non_numeric_city(cat).join(museums.city_with_digit(cat), ["museum_name", "city"]))
    lists = museums.country_city_lists(cat)
    assert rows(museums.top_country_cities(cat)) == rows(
        lists.where(F.col("no_of_cities") == lists.agg(F.max("no_of_cities")).first()[0]).select("country", "cities", "no_of_museums")
    )
    for name, city in both:
        assert any(ch.isdigit() for ch in city)


def test_orphans_never_exceed_checked(cat):
    for r in museums.orphan_references(cat).collect():
        assert 0 <= r.orphans <= r.checked


def test_orphan_counts_from_keys_equal_counts_of_a_clean_snapshot(cat):
    from galleria.plans.cleanup import clean_tables

    snapshot = Catalogue(clean_tables(cat.tables), is_clean=True)
    assert rows(museums.orphan_references(cat)) == rows(museums.orphan_references(snapshot))


def test_key_derived_hour_counts_equal_a_clean_snapshot(cat):
    from galleria.plans.cleanup import clean_tables

    snapshot = Catalogue(clean_tables(cat.tables), is_clean=True)
    for query in (hours.open_daily_exact, hours.open_daily_at_least, hours.open_sun_mon_in, prices.least_popular_sizes):
        assert rows(query(cat)) == rows(query(snapshot))
