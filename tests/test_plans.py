"""Physical plans stay native and distributed.

No Python runs per row, no join pairs every row with every other,
group-limited windows reduce data before their shuffle, filters reach the
Parquet scan, and no fact table is windowed in a single partition.
"""

from __future__ import annotations

import pytest

from galleria import jobs
from galleria.catalogue import Catalogue
from galleria.plans import cleanup, prices


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


QUERIES = [
    name
    for name, value in vars(jobs).items()
    if callable(value) and getattr(value, "__module__", "") == jobs.__name__ and not name.startswith("_")
]
WRITERS = {"load_catalogue", "clean_catalogue", "catalogue_report", "priced_works_enriched",
           "quarantined_hours", "jdbc_table_copy", "standardise_labels", "work_records", "arrange_by_work"}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITERS))
def test_plans_stay_native_and_pair_free(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in text
    for pairing_join in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert pairing_join not in text


def test_dedupe_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(cleanup.dedupe_works(Catalogue.read(spark, small_dir).works))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_limits_before_single_partition(spark, small_dir):
    text = plan(jobs.top_artists(spark, small_dir))
    assert "SinglePartition" in text
    assert "WindowGroupLimit" in text and "Partial" in text


def test_price_extremes_do_not_sort_prices_in_one_partition(spark, small_dir):
    cat = Catalogue.read(spark, small_dir)
    for df in (prices.price_extremes_flagged(cat), prices.price_extremes_ranked(cat), prices.priciest_size_dense(cat)):
        text = optimized(df)
        assert "rank(" not in text


def test_null_filter_reaches_the_scan(spark, small_dir):
    df = jobs.undisplayed_works(spark, small_dir)
    text = plan(df)
    assert "PushedFilters: [IsNull(museum_id)]" in text
    assert "ReadSchema: struct<name:string,museum_id:bigint>" in text


def test_price_extremes_per_size_limit_rows_before_the_size_shuffle(spark, small_dir):
    text = plan(jobs.price_extremes_per_size(spark, small_dir))
    assert text.count("WindowGroupLimit [size_id") >= 4


def test_only_counts_are_shuffled_on_style(spark, small_dir):
    lines = plan(jobs.top_style_museum(spark, small_dir)).splitlines()
    for number, line in enumerate(lines):
        if "hashpartitioning(style" in line:
            assert "HashAggregate" in " ".join(lines[number + 1 : number + 4])


def test_price_outliers_find_quartiles_on_a_histogram(spark, small_dir):
    text = plan(jobs.price_outliers(spark, small_dir))
    window = text[text.index("+- Window [sum(__rows"):]
    assert window.index("HashAggregate(keys=[size_id") < window.index("FileScan")
