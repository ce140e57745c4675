"""Hand-worked cases for the traps in the catalogue questions.

Every input is made up for the test; tables a case does not mention are empty.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from galleria.functions.text import clock_minutes, format_clock
from galleria.operators.ranking import at_rank, attach_ranks, top_k
from galleria.plans import artists, cleanup, hours, museums, prices, styles
from tests.builders import catalogue, rows

D = Decimal


def museums_rows(*ids, country="X", city="C"):
    return [{"museum_id": i, "name": f"M{i}", "city": city, "country": country} for i in ids]


def test_not_in_with_a_null_empties_the_result(spark):
    cat = catalogue(
        spark,
        museum=museums_rows(1, 2),
        works=[{"work_id": 10, "museum_id": 1}, {"work_id": 11, "museum_id": None}],
    )
    assert museums.empty_museums_not_in(cat).count() == 0
    assert rows(museums.empty_museums(cat), "museum_id") == [(2,)]


def test_price_boundaries(spark):
    cat = catalogue(
        spark,
        product_size=[(1, 1, s, 100) for s in (101, 100, 50, D("49.99"))] + [(1, 1, None, 100)],
    )
    assert prices.above_regular_count(cat).first()[0] == 1
    assert rows(prices.below_half_price(cat), "sale_price") == [(D("49.99"),)]


def test_tie_at_the_top_price(spark):
    cat = catalogue(
        spark,
        canvas_size=[(1, 1, 1, "one"), (2, 2, 2, "two"), (3, 3, 3, "three")],
        product_size=[(100, 1, 90, 90), (101, 1, 90, 90), (102, 2, 90, 90), (103, 3, 10, 10)],
    )
    assert rows(prices.priciest_size(cat), "size_id") == [(1,), (2,)]
    assert prices.priciest_size_dense(cat).count() == 3
    assert prices.priciest_size_rank(cat).count() == 3


def test_survivor_is_first_in_column_order(spark):
    cat = catalogue(
        spark,
        works=[(1, "b"), (1, "a"), (None, "x"), (None, "y"), (2, "c")],
    )
    assert rows(cleanup.dedupe_works(cat.works), "work_id", "name") == [(1, "a"), (2, "c"), (None, "x")]
    report = cleanup.duplicate_report(cat)
    assert rows(report.where(F.col("table_name") == "works"), "work_id", "copy_no") == [(1, 2), (None, 2)]


def test_triple_copy_keeps_first_and_third(spark):
    cat = catalogue(spark, museum_hours=[(1, "Monday", "09:00:AM", "05:00:PM")] * 3)
    assert cleanup.clean_hours(cat.museum_hours).count() == 2
    assert rows(cleanup.keep_first(cat.museum_hours, ["museum_id", "day"])) == [(1, "Monday", "09:00:AM", "05:00:PM")]


def test_second_copy_in_order_is_the_one_removed(spark):
    # Copies ordered by open, then close: the 08:00 row is second and goes.
    cat = catalogue(
        spark,
        museum_hours=[
            (1, "Monday", "09:00:AM", "05:00:PM"),
            (1, "Monday", "07:00:AM", "05:00:PM"),
            (1, "Monday", "08:00:AM", "05:00:PM"),
        ],
    )
    assert rows(cleanup.clean_hours(cat.museum_hours), "open") == [("07:00:AM",), ("09:00:AM",)]


COUNTS = [9, 9, 7, 5, 5, 5, 3, 1]


@pytest.fixture()
def counted(spark):
    return spark.createDataFrame([(f"g{i}", c) for i, c in enumerate(COUNTS)], "g string, cnt bigint")


def test_three_meanings_of_top(counted):
    assert top_k(counted, "cnt", 5, ties="cut", tiebreak=["g"]).count() == 5
    assert top_k(counted, "cnt", 5, ties="rank").count() == 6
    assert top_k(counted, "cnt", 5, ties="dense").count() == 8
    assert at_rank(counted, "cnt", 5).count() == 0


def test_style_extremes_drop_a_straddling_tie(spark):
    works = []
    for i, c in enumerate(COUNTS):
        works += [{"work_id": 1000 * i + j, "style": f"S{i}"} for j in range(c)]
    result = dict(styles.style_extremes(catalogue(spark, works=works)).collect())
    assert sorted(v for v in result.values()) == ["Least Popular"] * 2 + ["Most Popular"] * 3
    assert result["S6"] == result["S7"] == "Least Popular"


def test_ranked_winner_without_a_name_is_not_replaced(spark):
    works = [{"work_id": 100 + j, "artist_id": None} for j in range(9)]
    for artist, count in zip(range(1, 6), (8, 7, 6, 5, 4)):
        works += [{"work_id": 1000 * artist + j, "artist_id": artist} for j in range(count)]
    cat = catalogue(spark, works=works, artist=[(i, f"A{i}") for i in range(1, 6)])
    assert rows(artists.top_artists(cat), "full_name") == [("A1",), ("A2",), ("A3",), ("A4",)]


def test_city_checks(spark):
    cities = ["Paris", "75001", "12 Oldtown", "$5", None]
    cat = catalogue(spark, museum=[{"museum_id": i, "name": f"M{i}", "city": c} for i, c in enumerate(cities)])
    assert rows(museums.non_numeric_city(cat), "city") == [("12 Oldtown",), ("Paris",), (None,)]
    assert rows(museums.city_with_digit(cat), "city") == [("$5",), ("12 Oldtown",), ("75001",)]


def test_day_spelling_is_folded(spark):
    cat = catalogue(
        spark,
        museum=museums_rows(1, 2),
        museum_hours=[(1, "SUNDAY", "09:00:AM", "05:00:PM"), (1, "monday ", "09:00:AM", "05:00:PM"),
                      (2, "Sunday", "09:00:AM", "05:00:PM")],
    )
    assert rows(hours.open_sun_mon_in(cat), "museum_id", "day") == [(1, "monday ")]
    assert rows(hours.open_sun_mon_exists(cat), "museum_id", "day") == [(1, "SUNDAY")]


def test_seven_rows_whatever_the_day(spark):
    week = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    hours_rows = [(1, d, "09:00:AM", "05:00:PM") for d in week]
    hours_rows += [(2, d, "09:00:AM", "05:00:PM") for d in week[:6]] + [(2, "Thurday", "09:00:AM", "05:00:PM")]
    hours_rows += [(3, d, "09:00:AM", "05:00:PM") for d in week] + [(3, "Fridya", "09:00:AM", "05:00:PM")]
    cat = catalogue(spark, museum_hours=hours_rows)
    assert hours.open_daily_exact(cat).first()[0] == 2
    assert hours.open_daily_at_least(cat).first()[0] == 3


def test_clock_text(spark):
    texts = ["09:30:AM", "12:00:AM", "12:15:PM", "05:00 pm", "9:30:AM", "13:00:PM", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock_minutes("t")).collect()]
    assert got == [570, 0, 735, 1020, None, None, None]
    shown = [r[0] for r in spark.createDataFrame([(570,), (1020,), (None,)], "m int").select(format_clock("m")).collect()]
    assert shown == ["09:30:00", "17:00:00", None]


def test_overnight_span_is_negative(spark):
    cat = catalogue(
        spark,
        museum=[{"museum_id": 1, "name": "Day", "state": "S"}, {"museum_id": 2, "name": "Night"}],
        museum_hours=[(1, "Monday", "10:00:AM", "05:20:PM"), (2, "Monday", "06:00:PM", "03:00:AM")],
    )
    assert rows(hours.opening_spans(cat), "museum_id", "span_minutes") == [(1, 440), (2, -900)]
    best = hours.longest_open_day(cat).collect()
    assert [(r.name, r.hr_open, r.open_time, r.close_time) for r in best] == [("Day", 7.333333, "10:00:00", "17:20:00")]


def _pairs(*specs):
    works, n = [], 0
    for museum, style, times in specs:
        for _ in range(times):
            n += 1
            works.append({"work_id": n, "museum_id": museum, "style": style})
    return works


def test_top_pair_needs_the_top_style(spark):
    cat = catalogue(spark, museum=museums_rows(1, 2, 3), works=_pairs((1, "X", 3), (2, "Y", 2), (3, "Y", 2)))
    assert styles.top_style_top_pair(cat).count() == 0
    assert rows(styles.top_style_museum(cat), "museum_name") == [("M2",), ("M3",)]


def test_null_style_scores_zero(spark):
    cat = catalogue(spark, museum=museums_rows(1, 2), works=_pairs((1, None, 3), (2, "Y", 2)))
    assert rows(styles.top_style_top_pair(cat), "name", "no_of_paintings") == [("M2", 2)]
    assert styles.top_style_museum(cat).count() == 0


def test_namesakes_merge_by_name_only(spark):
    cat = catalogue(
        spark,
        artist=[(1, "Lee"), (2, "Lee"), (3, "Kim")],
        museum=[{"museum_id": 1, "country": "FR"}, {"museum_id": 2, "country": "US"}, {"museum_id": 3, "country": None}],
        works=[{"work_id": 1, "artist_id": 1, "museum_id": 1}, {"work_id": 2, "artist_id": 2, "museum_id": 2},
               {"work_id": 3, "artist_id": 3, "museum_id": 1}, {"work_id": 4, "artist_id": 3, "museum_id": 3}],
    )
    assert rows(artists.multi_country_by_id(cat)) == [("Kim", 2)]
    assert rows(artists.multi_country_by_name(cat)) == [("Kim", 2), ("Lee", 2)]
    lists = {r.artist_id: (r.countries, r.no_of_countries) for r in artists.artist_country_lists(cat).collect()}
    assert lists == {1: ("FR", 1), 2: ("US", 1), 3: ("FR", 1)}


def test_cities_versus_museums(spark):
    cat = catalogue(
        spark,
        museum=[{"museum_id": i, "city": "a", "country": "P"} for i in (1, 2, 3)]
        + [{"museum_id": 4, "city": "c", "country": "Q"}, {"museum_id": 5, "city": "b", "country": "Q"}],
    )
    assert rows(museums.top_country_cities(cat)) == [("Q", "b, c", 2)]
    assert rows(museums.top_country_museums(cat)) == [("P", "a", 3)]


def _priced(spark, prices_and_museums):
    works, ps = [], []
    for i, (price, museum) in enumerate(prices_and_museums, start=1):
        works.append({"work_id": i, "name": f"W{i}", "artist_id": 1, "museum_id": museum})
        ps.append((i, 1, price, 100))
    return catalogue(
        spark, works=works, product_size=ps, artist=[(1, "A")], museum=museums_rows(1), canvas_size=[(1, 1, 1, "L")]
    )


def test_null_price_counts_lowest_only_when_ranking(spark):
    cat = _priced(spark, [(None, 1), (10, 1), (50, 1), (90, 1)])
    flagged = rows(prices.price_extremes_flagged(cat), "sale_price", "cost_flag")
    assert flagged == [(D("10.00"), "INEXPENSIVE"), (D("90.00"), "EXPENSIVE")]
    assert rows(prices.price_extremes_ranked(cat), "sale_price") == [(D("90.00"),), (None,)]


def test_undisplayed_extreme_drops_out(spark):
    cat = _priced(spark, [(10, 1), (50, 1), (90, None)])
    assert rows(prices.price_extremes_flagged(cat), "sale_price") == [(D("10.00"),)]
    assert rows(prices.price_extremes_ranked(cat), "sale_price") == [(D("10.00"),)]


def test_per_size_extremes_flag_equal_bounds_expensive(spark):
    cat = catalogue(spark, product_size=[(1, 1, 5, 5), (2, 1, 5, 5), (3, 2, 7, 9), (4, 2, 3, 9), (5, 2, 4, 9), (6, 3, None, 1)])
    got = rows(prices.price_extremes_per_size(cat), "size_id", "work_id", "cost_flag")
    assert got == [(1, 1, "EXPENSIVE"), (1, 2, "EXPENSIVE"), (2, 3, "EXPENSIVE"), (2, 4, "INEXPENSIVE")]


def test_empty_tables(spark):
    cat = catalogue(spark)
    assert prices.above_regular_count(cat).first()[0] == 0
    assert cleanup.image_link_count(cat.image_link).first()[0] == 0
    assert hours.open_daily_exact(cat).first()[0] == 0
    assert hours.open_daily_at_least(cat).first()[0] == 0
    for empty in (museums.top_museums(cat), artists.top_artists(cat), hours.longest_open_day(cat),
                  prices.price_extremes_flagged(cat), styles.style_extremes(cat), museums.fifth_country(cat)):
        assert empty.count() == 0


def test_invalid_hours_lists_every_failed_check(spark):
    cat = catalogue(
        spark,
        museum=museums_rows(1),
        museum_hours=[
            (1, "Monday", "09:00:AM", "05:00:PM"),
            (1, "Monday", "09:00:AM", "05:00:PM"),
            (1, "Munday", "9:00:AM", "05:00:PM"),
            (2, "Friday", "10:00:AM", None),
            (1, "tuesday ", "10:00 am", "13:00:PM"),
        ],
    )
    got = rows(hours.invalid_hours(cat), "museum_id", "day", "reason")
    assert got == [
        (1, "Monday", "repeated_day"),
        (1, "Munday", "bad_day"),
        (1, "Munday", "bad_open"),
        (1, "tuesday ", "bad_close"),
        (2, "Friday", "bad_close"),
        (2, "Friday", "unknown_museum"),
    ]
    accepted = rows(hours.valid_hours(cat), "museum_id", "day")
    assert accepted == [(1, "Monday")]


def test_week_schedule_summary(spark):
    week = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    hours_rows = [(1, d, "10:00:AM", "05:00:PM") for d in week[:6]] + [(1, "SUNDAY ", "08:30:AM", "09:15:PM")]
    hours_rows += [(2, "Monday", "10:00:AM", "05:00:PM"), (2, "monday", "bad", "06:00:PM"), (2, "Fryday", None, None)]
    hours_rows += [(3, "Monday", None, None)]
    cat = catalogue(spark, museum_hours=hours_rows)
    got = {r.museum_id: r for r in hours.museum_week_schedule(cat).collect()}
    one, two, three = got[1], got[2], got[3]
    assert (one.hour_rows, one.open_days, one.all_week) == (7, 7, True)
    assert (one.earliest_open, one.latest_close, one.longest_span_minutes) == ("08:30:00", "21:15:00", 765)
    assert (two.hour_rows, two.open_days, two.all_week) == (3, 1, False)
    assert (two.earliest_open, two.latest_close, two.longest_span_minutes) == ("10:00:00", "18:00:00", 420)
    assert (three.open_days, three.earliest_open, three.latest_close, three.longest_span_minutes) == (1, None, None, None)


def test_opening_spans_name_the_weekday(spark):
    cat = catalogue(spark, museum_hours=[(1, "monday ", "10:00:AM", "05:00:PM"), (1, "Mon", "10:00:AM", "05:00:PM")])
    got = rows(hours.opening_spans(cat), "day", "weekday", "span_minutes")
    assert got == [("Mon", None, 420), ("monday ", "MONDAY", 420)]


def test_city_lists_skip_null_cities_and_countries(spark):
    cat = catalogue(
        spark,
        museum=[{"museum_id": 1, "city": None, "country": "P"}, {"museum_id": 2, "city": "a", "country": None},
                {"museum_id": 3, "city": "b ", "country": "P"}, {"museum_id": 4, "city": "B", "country": "P"},
                {"museum_id": 5, "city": "b ", "country": "P"}],
    )
    assert rows(museums.country_city_lists(cat)) == [("P", "B, b ", 2, 3)]


def test_frequent_subject_sketch_ignores_null_subjects(spark):
    from galleria.plans import subjects

    tags = [(i, "Portraits") for i in range(50)] + [(100 + i, None) for i in range(60)] + [(300, "Rare")]
    got = rows(subjects.approx_top_subjects(catalogue(spark, subject=tags)))
    assert got == [("Portraits", 50)]


def test_works_without_price_ignores_null_price_ids(spark):
    cat = catalogue(
        spark,
        works=[(1, "a"), (2, "b"), (2, "c")],
        product_size=[(None, 1, 5, 5), (1, 1, 5, 5)],
    )
    assert rows(prices.works_without_price(cat)) == [(2, "b")]


def test_least_popular_sizes_count_zero_for_unpriced_sizes(spark):
    cat = catalogue(
        spark,
        canvas_size=[(i, i, i, f"S{i}") for i in range(1, 6)],
        product_size=[(10, 1, 5, 5), (11, 1, 5, 5), (12, 2, 5, 5), (13, 9, 5, 5)],
    )
    got = rows(prices.least_popular_sizes(cat), "size_id", "no_of_paintings")
    assert got == [(3, 0), (4, 0), (5, 0)]


def test_distinct_artist_estimate_groups_and_zeroes(spark):
    cat = catalogue(
        spark,
        museum=[{"museum_id": 1, "country": "P"}, {"museum_id": 2, "country": None}, {"museum_id": 3, "country": "Q"}],
        works=[{"work_id": 1, "artist_id": 7, "museum_id": 1}, {"work_id": 2, "artist_id": 7, "museum_id": 1},
               {"work_id": 3, "artist_id": 8, "museum_id": 1}, {"work_id": 4, "artist_id": 9, "museum_id": 2},
               {"work_id": 5, "artist_id": None, "museum_id": 3}, {"work_id": 6, "artist_id": 9, "museum_id": None}],
    )
    got = dict(artists.approx_distinct_artists_per_country(cat).collect())
    assert got == {"P": 2, None: 1, "Q": 0}


def test_preview_of_empty_tables_is_empty(spark):
    from galleria.plans import report

    cat = catalogue(spark, artist=[(1, "A")])
    got = [r.table_name for r in report.catalogue_preview(cat).collect()]
    assert got == ["artist"]


def test_museum_price_summary(spark):
    cat = catalogue(
        spark,
        museum=museums_rows(1, 2),
        works=[{"work_id": 1, "museum_id": 1}, {"work_id": 2, "museum_id": 1}, {"work_id": 3, "museum_id": None},
               {"work_id": 4, "museum_id": 9}, {"work_id": 5, "museum_id": 2}],
        product_size=[(1, 1, 10, 20), (1, 2, 30, 40), (2, 1, 5, 9), (3, 1, 1, 1), (4, 1, 2, 2), (5, 1, None, 7)],
    )
    got = rows(prices.museum_price_summary(cat))
    assert got == [(1, "M1", 2, D("5.00"), D("30.00"))]


def test_lifespan_styles_by_hand(spark):
    # Made-up artists: (id, name, nationality, style, birth, death).
    people = [(1, "A", "Dutch", "Cubism", 1900, 1950), (2, "B", "Dutch", "Cubism", 1916, None), (3, "C", "Dutch", "Cubism", 1915, None), (4, "D", None, None, None, None)]
    works = [(10, "w", 1, "x", 5), (11, "w", 1, "x", None), (12, "w", 2, "x", 5), (12, "w", 2, "x", 5), (13, "w", None, "x", 5), (14, "w", 9, "x", 5)]
    got = artists.artist_lifespan_styles(catalogue(spark, artist=people, works=works), as_of=2026)
    assert rows(got) == sorted(
        [("Dutch", "Cubism", "deceased", 1, 2), ("Dutch", "Cubism", "presumed living", 1, 1), ("Dutch", "Cubism", "unknown", 1, 0), (None, None, "unknown", 1, 0)],
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def test_ranks_within_groups_dense_and_gapped(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 2)], "g string, n int")
    got = attach_ranks(df, "n", partition_by=["g"], rank_col="rnk", dense_col="dense")
    assert rows(got) == [("a", 1, 3, 2), ("a", 3, 1, 1), ("a", 3, 1, 1), ("b", 2, 1, 1)]


def test_museum_highlights_keep_ties_and_three_levels(spark):
    cat = catalogue(
        spark,
        artist=[{"artist_id": 7, "full_name": "Ann"}],
        museum=museums_rows(1, 2, 3),
        works=[{"work_id": k, "museum_id": 1, "artist_id": 7 if k == 1 else 99} for k in range(1, 7)]
        + [{"work_id": 10, "museum_id": 2}, {"work_id": 11, "museum_id": 3}, {"work_id": 12, "museum_id": 44}, {"work_id": 13}],
        product_size=[(1, 1, 50, 1), (1, 2, 90, 1), (2, 1, 90, 1), (3, 1, 80, 1), (4, 1, 70, 1), (5, 1, 60, 1), (6, 1, 70, 1)]
        + [(10, 1, 5, 1), (11, 1, None, 1), (12, 1, 5, 1), (13, 1, 5, 1)],
    )
    found = rows(museums.museum_highlights(cat), "museum_id", "work_id", "full_name", "price_level")
    assert found == [(1, 1, "Ann", 1), (1, 2, None, 1), (1, 3, None, 2), (1, 4, None, 3), (1, 6, None, 3), (2, 10, None, 1)]
