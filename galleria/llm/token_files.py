"""Token ids in files from which single documents can be read."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts
from galleria.llm.seekable import Archive, ArchiveWriter, read_archives, tails, write_archives
from galleria.llm.tables import broadcast_if_small, stored
from galleria.llm.tokens import forget_words, id_encoder, kept_for_next_task, share

#: Bytes of ids, before compression, at which a file is closed; tasks hold whole files in memory.
FILE_BYTES = 16 << 20


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, *, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text", file_bytes: int = FILE_BYTES
) -> None:
    """Writes the ids of every whole text, and then ``end_id``, in ascending order of the id column.

    Each document is an independent Zstandard frame of little-endian unsigned
    32-bit ids in a seekable archive (``galleria.llm.seekable``).  The archive's
    index holds the file's place in the order, then per document whether its id
    is null and the id (64-bit).  Null ids come first, rows with equal ids in any order;
    a null text is empty.  The id column must be an integer; other columns are
    not read.  An empty table gives no documents.
    """
    config = share(documents.sparkSession, tokenizer)
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        encode = id_encoder(config.value)
        place, frames, ids, size = TaskContext.get().partitionId() << 32, ArchiveWriter(), [], 0

        def closed():
            index = struct.pack("<q", place) + np.array([i is None for i in ids], "u1").tobytes() + np.array([i or 0 for i in ids], "<i8").tobytes()
            return pa.record_batch([pa.array([frames.close(index)], pa.binary())], ["archive"])

        for batch in slices(kept_for_next_task(batches), "text"):
            for key, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                content = encode(text) + end
                frames.add(content)
                ids.append(key)
                size += len(content)
                if size >= file_bytes:
                    yield closed()
                    place, frames, ids, size = place + 1, ArchiveWriter(), [], 0
        if ids:
            yield closed()

    write_archives(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, "archive binary"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files below ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Checksums are verified.  The starts of files come from their seek tables
    alone, one small row per file.
    """

    def totals(batches):
        forget_words()
        for batch in batches:
            opened = [Archive(tail) for tail in batch.column("tail").to_pylist()]
            places = [struct.unpack("<q", x.index[:8])[0] for x in opened]
            yield pa.record_batch([batch.column("path"), pa.array(places, pa.int64()), pa.array([int(x.sizes.sum()) // 4 for x in opened], pa.int64())], ["file", "place", "tokens"])

    def unpack(batches):
        forget_words()
        for batch in batches:
            for row in range(batch.num_rows):
                opened = Archive(batch.column("content")[row].as_py())
                keys, nulls = stored_ids(opened)
                counts = opened.sizes // 4
                starts = np.cumsum(counts) - counts
                for first in range(0, len(counts), 1000):
                    some = slice(first, first + 1000)
                    ids = [opened.frame(k) for k in range(first, min(first + 1000, len(counts)))]
                    yield pa.record_batch(
                        [pa.array([batch.column("path")[row].as_py()] * len(ids)), pa.array(keys[some], mask=nulls[some]), pa.array(starts[some]), pa.array(counts[some]), pa.array(ids, pa.binary())],
                        ["file", "doc_id", "within", "n_tokens", "ids"],
                    )

    archives = read_archives(spark, path)
    files = stored(tails(archives).mapInArrow(totals, "file string, place long, tokens long"), "token-file-totals")
    before = F.sum("tokens").over(Window.orderBy("place")) - F.col("tokens")
    starts = broadcast_if_small(files).select("file", before.alias("before"))
    documents = archives.mapInArrow(unpack, "file string, doc_id long, within long, n_tokens long, ids binary")
    return documents.join(starts, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def stored_ids(opened: Archive) -> tuple[np.ndarray, np.ndarray]:
    """The documents' ids in an archive's index, and which of them are null."""
    count = len(opened.sizes)
    return np.frombuffer(opened.index, "<i8", count, 8 + count), np.frombuffer(opened.index, "u1", count, 8).astype(bool)


def read_document(content: bytes, doc_id: int) -> np.ndarray | None:
    """The ids of one document in an archive; only its frame is unpacked. None if it is not there."""
    opened = Archive(content)
    keys, nulls = stored_ids(opened)
    found = np.flatnonzero((keys == doc_id) & ~nulls)
    return np.frombuffer(opened.frame(int(found[0])), "<u4") if len(found) else None
