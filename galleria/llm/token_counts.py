"""Exact token counts of every prefix of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts
from galleria.llm.tokens import kept_for_next_task, share, step_encoder


def prefix_token_counts(documents: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stores for each document the number of tokens of every prefix of its text.

    Counts are those of the vocabulary file ``tokenizer`` without added special
    tokens.  They follow from one another along the text: the count of a prefix
    is the count up to the word it ends in and that of the word's own beginning.

    Returns one row per document: the id column, ``n_bytes`` (UTF-8),
    ``n_tokens`` (whole text) and ``steps``, the change of the count at each
    character as little-endian 16-bit integers: the sum of the first k steps is
    the count of the first k characters.  ``count_at`` and ``longest_prefix``
    read it.  A null text counts as empty; repeated rows and null ids are kept;
    other columns are not read.  No rows move between tasks.
    """
    config = share(documents.sparkSession, tokenizer)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def count(batches):
        encode = step_encoder(config.value)
        for batch in slices(kept_for_next_task(batches), "text"):
            steps = [encode(text) for text in texts(batch, "text")]
            totals = [int(np.frombuffer(x, "<i2").sum(dtype=np.int64)) for x in steps]
            sizes = batch.column("text").cast(pa.binary())
            yield pa.record_batch(
                [batch.column("id"), pa.array([len(x or b"") for x in sizes.to_pylist()], pa.int64()), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                ["id", "n_bytes", "n_tokens", "steps"],
            )

    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, steps binary")
    return counted.withColumnRenamed("id", id_column)


def count_at(steps: Column | str, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters, from stored steps."""

    @F.pandas_udf("long")
    def at(stored: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(x, "<i2")[:k].sum(dtype=np.int64)) for x, k in zip(stored, ends)])

    return at(steps, characters)


def longest_prefix(steps: Column | str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from stored steps."""

    @F.pandas_udf("long")
    def longest(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for stored in parts:
            counts = (np.concatenate(([0], np.cumsum(np.frombuffer(x, "<i2"), dtype=np.int64))) for x in stored)
            yield pd.Series([int(np.flatnonzero(c <= budget)[-1]) for c in counts])

    return longest(steps)
