"""Streaming cleanup: append each new key once, count distinct tags, correct opening hours.

Arriving files are read with the declared schema.  De-duplication keeps every
key it has seen in the state store, so a copy arriving in a later batch, or
after a restart, is still dropped; the checkpoint folder records both the
state and the files already read, and the Parquet sink's commit log makes
each batch's output appear exactly once.  For large key sets, run the session
with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import nsmallest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from galleria.operators.cleaning import COUNT
from galleria.operators.multiplicity import repeat_rows
from galleria.plans.cleanup import HOURS_KEYS, over_clean
from galleria.schemas import SCHEMAS
from galleria.sources.files import latest_run, publish, table_path

COUNTS_TABLE = "subject_counts"
HOURS_TABLE = "museum_hours"
HOURS_COLUMNS = SCHEMAS[HOURS_TABLE].names


def arriving_files(
    spark: SparkSession,
    source: str,
    table: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files of ``table`` arriving in ``source``.

    With ``glob`` only the files and table folders of that name are read, so a
    folder of several tables can be streamed whether a table is one file or many.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{source.rstrip('/')}/{glob}" if glob else source)


def clean_stream(
    spark: SparkSession,
    source: str,
    table: str,
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a stream appending the first copy of every new key to ``target``.

    With ``once`` the stream processes what has arrived and stops (an
    incremental batch run); otherwise it keeps running and looks for new files
    every ``interval``.
    """
    rows = arriving_files(spark, source, table, glob, files_per_batch)
    writer = (
        rows.dropDuplicates(list(keys))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start(target)


def subject_count_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a stream keeping per-subject counts of distinct (work_id, subject) pairs.

    Pairs are de-duplicated in state, then counted per subject; after every
    batch the complete counts are published below ``target`` as a new run of
    the table ``subject_counts`` (read the current one with
    ``latest_subject_counts``).  A replayed batch publishes the same counts
    again, so restarts neither lose nor double count.
    """
    pairs = arriving_files(spark, source, "subject", glob, files_per_batch).dropDuplicates(["work_id", "subject"])
    counts = pairs.groupBy("subject").agg(F.count(F.lit(1)).alias("cnt"))

    def publish_batch(batch: DataFrame, epoch: int) -> None:
        publish(batch.sparkSession, {COUNTS_TABLE: batch}, target, tag=f"batch {epoch}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def _copy_place(copy: tuple[str | None, str | None]) -> tuple:
    """Sort key of (open, close) in copy order: text by code point, nulls after values."""
    return tuple((text is None, text or "") for text in copy)


def _hours_changes(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one museum and day that a batch adds to the clean table (``copies`` 1) or takes away (-1).

    The state is the first two copies so far.  All rows that arrive are added; then
    the second copy is taken away, and the former second copy comes back.
    """
    lowest = [state.get[place : place + 2] for place in range(0, 2 * state.get[4], 2)] if state.exists else []
    former = lowest[1:]
    for rows in arrived:
        rows = rows[HOURS_COLUMNS].astype(object).where(rows[HOURS_COLUMNS].notna(), None)
        lowest = nsmallest(2, [*lowest, *zip(rows["open"], rows["close"])], key=_copy_place)
        yield rows.assign(copies=1)
    second = lowest[1:]
    state.update((*lowest[0], *(second[0] if second else (None, None)), len(lowest)))
    if second != former:
        yield pd.DataFrame([(*key, *copy, copies) for found, copies in ((former, 1), (second, -1)) for copy in found], columns=[*HOURS_COLUMNS, "copies"])


def clean_hours_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a stream that keeps clean opening hours current in the change log ``target``.

    State holds the first two copies of each museum and day, whatever the number of
    its rows.  A batch appends its own rows and a correction for each day whose
    second copy is now another one, so its work follows its own size; a late copy
    can bring a removed row back and remove another.  Read the table with
    ``current_hours``.  The state is kept by a Python function, which needs pandas
    and pyarrow on the executors.
    """
    # Ids travel as text: pandas would turn a column of numbers and nulls into floats.
    rows = arriving_files(spark, source, HOURS_TABLE, glob, files_per_batch).withColumn("museum_id", F.col("museum_id").cast("string"))
    changes = rows.groupBy(*HOURS_KEYS).applyInPandasWithState(
        _hours_changes,
        outputStructType="museum_id string, day string, open string, close string, copies long",
        stateStructType="open_1 string, close_1 string, open_2 string, close_2 string, known int",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    writer = changes.withColumn("museum_id", F.col("museum_id").cast("long")).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start(target)


def current_hours(spark: SparkSession, target: str) -> DataFrame:
    """The clean opening hours after the latest batch of ``clean_hours_stream``."""
    changes = spark.read.schema("museum_id long, day string, open string, close string, copies long").parquet(target)
    return repeat_rows(changes.groupBy(*HOURS_COLUMNS).agg(F.sum("copies").alias(COUNT)), COUNT)


def latest_subject_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts published after the latest batch of ``subject_count_stream``."""
    return spark.read.parquet(table_path(latest_run(spark, target), COUNTS_TABLE))


# SQL statement (DuckDB, over the raw tables) of the final counts, for tests.
STREAM_SUBJECT_COUNTS_SQL = over_clean("SELECT subject, count(*)::BIGINT AS cnt FROM clean_subject GROUP BY subject")
