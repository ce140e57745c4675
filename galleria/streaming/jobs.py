"""Streaming job entry points over a folder of raw table files.

Each run streams the table's files from the folder into a fresh sink and
checkpoint below the session's checkpoint folder, waits until every file that
has arrived is processed, and returns the sink table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galleria.streaming.clean import HOURS_TABLE, clean_hours_stream, clean_stream, current_hours, latest_subject_counts, subject_count_stream
from galleria.workspace import fresh_folder


def _run_clean(spark: SparkSession, folder: str, table: str, keys: tuple[str, ...]) -> DataFrame:
    base = fresh_folder(spark, f"stream_clean_{table}")
    target = f"{base}/{table}"
    query = clean_stream(spark, folder, table, keys, target, f"{base}/checkpoint", glob=f"{table}*.parquet")
    query.awaitTermination()
    return spark.read.parquet(target)


def stream_clean_works(spark: SparkSession, folder: str) -> DataFrame:
    """Clean works kept current from arriving works files: one row per work_id."""
    return _run_clean(spark, folder, "works", ("work_id",))


def stream_clean_product_size(spark: SparkSession, folder: str) -> DataFrame:
    """Clean prices kept current from arriving files: one row per (work_id, size_id)."""
    return _run_clean(spark, folder, "product_size", ("work_id", "size_id"))


def stream_subject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (work_id, subject) pairs per subject, from arriving subject files."""
    base = fresh_folder(spark, "stream_subject_counts")
    target = f"{base}/subject_counts"
    query = subject_count_stream(spark, folder, target, f"{base}/checkpoint", glob="subject*.parquet")
    query.awaitTermination()
    return latest_subject_counts(spark, target)


def stream_clean_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Clean opening hours kept current from arriving files."""
    base = fresh_folder(spark, "stream_clean_hours")
    target = f"{base}/hours"
    clean_hours_stream(spark, folder, target, f"{base}/checkpoint", glob=f"{HOURS_TABLE}*.parquet").awaitTermination()
    return current_hours(spark, target)


# Key columns of the tables that ``run_stream`` appends to.
APPENDED = {"works": ("work_id",), "product_size": ("work_id", "size_id")}
# Tables that ``run_stream`` keeps in a form of their own: published counts and a change log.
KEPT = {"subject": subject_count_stream, HOURS_TABLE: clean_hours_stream}


def run_stream(spark: SparkSession, table: str, source: str, target: str, checkpoint: str, interval: str | None = None) -> None:
    """Clean the files of ``table`` that arrive in ``source`` into ``target``, going on where ``checkpoint`` stopped.

    Without ``interval`` the stream ends when all files there are processed.
    """
    options = {"glob": f"{table}*.parquet", "once": interval is None} | ({"interval": interval} if interval else {})
    if table in APPENDED:
        query = clean_stream(spark, source, table, APPENDED[table], target, checkpoint, **options)
    else:
        query = KEPT[table](spark, source, target, checkpoint, **options)
    query.awaitTermination()
