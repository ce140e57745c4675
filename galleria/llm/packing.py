"""Packing by power-of-two decomposition: sequences without padding or mixed documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts
from galleria.llm.tokens import id_encoder, kept_for_next_task, share

#: Bytes of text whose pieces a task holds at a time.
PACKED_BYTES = 1 << 20


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """Powers of two, at most ``max_length`` and falling, that add up to ``tokens``."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    max_length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cuts every document's tokens into pieces whose lengths are powers of two; each piece is a sequence.

    A document's tokens are the ids of its whole text by the vocabulary file
    ``tokenizer`` and then ``end_id``.  Pieces follow the binary form of their
    number, longest first, so a sequence never holds tokens of two documents and
    nothing is padded.  Sequences of equal ``length`` form a bucket to draw
    batches from (``write_buckets``).

    Returns one row per piece: the id column, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned
    32-bit integers), ``sequence_id`` (unique in one result) and ``offset``
    (place in the sequence, always 0).  A null or empty text is one piece that
    holds the end id.  Repeated rows and null ids are packed like any others;
    other columns are not read.  No rows move between tasks.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    config = share(documents.sparkSession, tokenizer)
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = id_encoder(config.value)
        for batch in slices(kept_for_next_task(batches), "text", PACKED_BYTES):
            source, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(texts(batch, "text")):
                encoded = encode(text) + end
                start = 0
                for length in piece_lengths(len(encoded) // 4, max_length):
                    source.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(len(encoded) // 4)
                    ids.append(encoded[4 * start : 4 * (start + length)])
                    start += length
            yield pa.record_batch(
                [batch.column("id").take(pa.array(source)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "start", "length", "doc_tokens", "ids"],
            )

    pieces = rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary")
    return pieces.select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "doc_tokens",
        "ids",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Writes packed pieces as Parquet with one folder per sequence length."""
    pieces.write.partitionBy("length").parquet(path)
