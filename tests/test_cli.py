"""The command line runs a query into a table and the load job into published runs."""

from __future__ import annotations

import os

from galleria import jobs
from galleria.__main__ import main
from galleria.sources.files import latest_run, table_path


def test_query_is_written_as_a_table(spark, small_dir, scratch):
    main(["query", "top_artists", small_dir, scratch])
    written = spark.read.parquet(table_path(scratch, "top_artists"))
    expected = jobs.top_artists(spark, small_dir)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_load_command_publishes_a_run(spark, small_dir, scratch):
    target = os.path.join(scratch, "raw")
    main(["load", small_dir, target])
    folder = latest_run(spark, target)
    assert spark.read.parquet(table_path(folder, "works")).count() == spark.read.parquet(table_path(small_dir, "works")).count()
