"""Whole-catalogue jobs: typed loads, the published snapshot, the report, previews."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.plans import cleanup, report
from galleria.schemas import SCHEMAS, TABLE_NAMES
from galleria.sources.files import MissingColumns, latest_run, manifest, read_table, table_path, write_table


def _csv(folder, name, *files):
    """Writes made-up CSV exports of one table."""
    path = table_path(folder, name, "csv")
    os.makedirs(path)
    for number, text in enumerate(files):
        with open(os.path.join(path, f"part-{number}.csv"), "w") as fh:
            fh.write(text)


def test_load_keeps_extra_columns_and_declared_types(spark, scratch):
    source = os.path.join(scratch, "source")
    # A made-up export: ids as int, an extra column with a dot in its name, a repeated row.
    rows = [(1, 2, 3, "A", "x"), (1, 2, 3, "A", "x"), (2, None, None, None, "y")]
    df = spark.createDataFrame(rows, "size_id int, width int, height int, label string, `src.file` string")
    df.write.parquet(table_path(source, "canvas_size"))
    loaded = read_table(spark, source, "canvas_size")
    types = dict(loaded.dtypes)
    assert types["size_id"] == "bigint" and types["src.file"] == "string"
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(rows, key=str)


def test_missing_declared_column_is_an_error(spark, scratch):
    _csv(scratch, "product_size", "work_id,size_id,saleprice,regular_price\n1,2,10.5,20\n")
    with pytest.raises(MissingColumns, match="sale_price"):
        read_table(spark, scratch, "product_size", fmt="csv")


def test_csv_quotes_are_kept(spark, scratch):
    _csv(scratch, "canvas_size", 'size_id,width,height,label\n1,2,3,"The ""Old"" House, Left"\n')
    assert [tuple(r) for r in read_table(spark, scratch, "canvas_size", fmt="csv").collect()] == [(1, 2, 3, 'The "Old" House, Left')]


def test_csv_line_break_in_quotes_needs_the_option(spark, scratch):
    _csv(scratch, "canvas_size", 'size_id,width,height,label\n1,2,3,"two\nlines"\n')
    with pytest.raises(Exception):
        read_table(spark, scratch, "canvas_size", fmt="csv").collect()
    assert [r.label for r in read_table(spark, scratch, "canvas_size", "csv", {"multiLine": "true"}).collect()] == ["two\nlines"]


@pytest.mark.parametrize("row", ["1x,2,10.50,20.00", "1,2,10.129,20.00", "1,2.5,10.50,20.00", "1,2,99999999999.00,1"])
def test_value_that_would_change_is_an_error(spark, scratch, row):
    _csv(scratch, "product_size", f"work_id,size_id,sale_price,regular_price\n{row}\n")
    with pytest.raises(Exception, match="not a"):
        read_table(spark, scratch, "product_size", fmt="csv").collect()


def test_wider_decimals_are_not_rounded(spark, scratch):
    prices = spark.sql("SELECT 1L AS work_id, 2L AS size_id, CAST(10.129 AS DECIMAL(14,3)) AS sale_price, CAST(5 AS DECIMAL(12,2)) AS regular_price")
    prices.write.parquet(table_path(scratch, "product_size"))
    with pytest.raises(Exception, match="not a"):
        read_table(spark, scratch, "product_size").collect()


def test_csv_files_with_other_column_orders_are_an_error(spark, scratch):
    _csv(scratch, "canvas_size", "size_id,width,height,label\n1,2,3,a\n", "width,size_id,height,label\n2,1,3,a\n")
    with pytest.raises(Exception):
        read_table(spark, scratch, "canvas_size", fmt="csv").collect()


def test_csv_export_is_read_with_declared_schema(spark, scratch):
    folder = os.path.join(scratch, "csv")
    path = table_path(folder, "product_size", "csv")
    os.makedirs(path)
    # Made-up price rows; the extra column must survive as text.
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("work_id,size_id,sale_price,regular_price,currency\n1,2,10.50,20.00,EUR\n,3,,5,USD\n")
    df = read_table(spark, folder, "product_size", fmt="csv")
    assert dict(df.dtypes)["sale_price"] == "decimal(12,2)"
    assert dict(df.dtypes)["currency"] == "string"
    got = sorted(((r.work_id, str(r.sale_price), r.currency) for r in df.collect()), key=str)
    assert got == [(1, "10.50", "EUR"), (None, "None", "USD")]


def test_json_export_keeps_extra_fields(spark, scratch):
    folder = os.path.join(scratch, "json")
    path = table_path(folder, "museum_hours", "json")
    os.makedirs(path)
    # Made-up hours rows with an extra field and a missing one.
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write('{"museum_id": 7, "day": "Monday", "open": "09:00:AM", "close": "05:00:PM", "note": "x"}\n')
        fh.write('{"museum_id": "8", "day": "Sunday", "open": null, "close": null}\n')
    df = read_table(spark, folder, "museum_hours", fmt="json")
    assert dict(df.dtypes)["museum_id"] == "bigint" and dict(df.dtypes)["note"] == "string"
    got = sorted(((r.museum_id, r.day, r.close, r.note) for r in df.collect()), key=str)
    assert got == [(7, "Monday", "05:00:PM", "x"), (8, "Sunday", None, None)]


def test_load_catalogue_counts_every_row(spark, odd_dir, scratch):
    target = os.path.join(scratch, "raw")
    counts = dict(report.load_catalogue(spark, odd_dir, target).collect())
    raw = Catalogue.read(spark, odd_dir)
    assert counts == {name: raw[name].count() for name in TABLE_NAMES}
    loaded = Catalogue.read(spark, latest_run(spark, target))
    assert {name: loaded[name].count() for name in TABLE_NAMES} == counts


def test_clean_snapshot_is_published_after_all_tables(spark, odd_dir, scratch):
    target = os.path.join(scratch, "clean")
    first = {r.table_name: r for r in report.clean_catalogue(spark, odd_dir, target).collect()}
    dup = cleanup.duplicate_report(Catalogue.read(spark, odd_dir)).groupBy("table_name").count()
    removed = {r.table_name: r["count"] for r in dup.collect()}
    for name in TABLE_NAMES:
        assert first[name].removed_rows == removed.get(name, 0)
    snapshot = cleanup.latest_snapshot(spark, target)
    for name in TABLE_NAMES:
        assert os.path.isdir(table_path(snapshot, name))
    # A rerun publishes a new snapshot with the same tables.
    report.clean_catalogue(spark, odd_dir, target)
    again = cleanup.latest_snapshot(spark, target)
    assert again != snapshot
    for name in ("works", "museum_hours"):
        a = spark.read.parquet(table_path(snapshot, name))
        b = spark.read.parquet(table_path(again, name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_snapshot_of_itself_removes_nothing_but_hours(spark, odd_dir, scratch):
    target = os.path.join(scratch, "clean")
    report.clean_catalogue(spark, odd_dir, target)
    snapshot = cleanup.latest_snapshot(spark, target)
    second = {r.table_name: r.removed_rows for r in report.clean_catalogue(spark, snapshot, os.path.join(scratch, "again")).collect()}
    assert all(v == 0 for k, v in second.items() if k != "museum_hours")


def test_catalogue_report_writes_every_analysis(spark, small_dir, scratch):
    target = os.path.join(scratch, "report")
    counts = dict(report.catalogue_report(spark, small_dir, target).collect())
    assert set(counts) == set(report.REPORT_ANALYSES)
    first = latest_run(spark, f"{target}/results")
    for name, n in counts.items():
        assert spark.read.parquet(table_path(first, name)).count() == n
    assert counts["image_link_count"] == 1
    # A rerun publishes identical results as the latest run, leaving the first in place.
    again = dict(report.catalogue_report(spark, small_dir, target).collect())
    assert again == counts
    second = latest_run(spark, f"{target}/results")
    assert second != first and os.path.isdir(first)
    assert manifest(spark, f"{target}/results").select("run").distinct().count() == 2


def test_tables_are_never_replaced_in_place(spark, scratch):
    df = spark.createDataFrame([(1,)], "work_id bigint")
    write_table(df, scratch, "works")
    with pytest.raises(Exception):
        write_table(df, scratch, "works")


def test_preview_rows_are_json_objects(spark, odd_dir):
    cat = Catalogue.read(spark, odd_dir)
    got = report.catalogue_preview(cat).collect()
    per_table = {}
    for r in got:
        obj = json.loads(r.row)
        assert set(obj) == set(cat[r.table_name].columns)
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
    assert per_table == {name: min(10, cat[name].count()) for name in TABLE_NAMES}


def test_preview_writes_nulls_and_decimals(spark):
    from tests.builders import catalogue

    cat = catalogue(spark, product_size=[(1, None, 12.5, None)])
    row = [r for r in report.catalogue_preview(cat).collect() if r.table_name == "product_size"][0]
    assert json.loads(row.row) == {"work_id": 1, "size_id": None, "sale_price": 12.5, "regular_price": None}


def test_written_tables_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "Café"), (None, None)], "work_id bigint, subject string")
    path = write_table(df, scratch, "subject")
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.col("subject") == "Café").count() == 1


def test_previewed_rows_are_rows_of_their_tables(spark, small_dir):
    cat = Catalogue.read(spark, small_dir)
    preview = report.catalogue_preview(cat).collect()
    for name in ("museum", "museum_hours", "canvas_size"):
        table = cat[name]
        stored = [json.loads(r) for r in table.select(F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0]]
        shown = [json.loads(r.row) for r in preview if r.table_name == name]
        for row in shown:
            assert row in stored


def test_text_exports_tell_null_from_empty_text(spark, scratch):
    # Made-up sizes; the other tables are empty.
    sizes = '10,1,,""\n9,,,\n8,2,3,"two\nlines"\n'
    for name in TABLE_NAMES:
        _csv(scratch, name, ",".join(SCHEMAS[name].names) + "\n" + (sizes if name == "canvas_size" else ""))
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in report.load_text_exports(spark, scratch, f"{scratch}/loaded").collect()}
    assert found["canvas_size", "label"] == (3, 2, 9, "", "two\nlines") and found["canvas_size", "size_id"] == (3, 3, None, "8", "10")
    assert found["artist", "full_name"] == (0, 0, 0, None, None) and len(found) == sum(len(SCHEMAS[name]) for name in TABLE_NAMES)


def test_failed_load_publishes_nothing(spark, scratch):
    for name in TABLE_NAMES:
        _csv(scratch, name, ",".join(SCHEMAS[name].names) + "\n" + ("1,2,10.129,5\n" if name == "product_size" else ""))
    with pytest.raises(Exception, match="not a"):
        report.load_text_exports(spark, scratch, f"{scratch}/loaded")
    with pytest.raises(Exception):
        latest_run(spark, f"{scratch}/loaded")
