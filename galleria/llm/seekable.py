"""Archives in the seekable Zstandard format, written and read by Spark.

An archive is a row of independent Zstandard frames, then an index in a
skippable frame and the format's seek table with the sizes and the checksum of
every frame.  Any Zstandard program can unpack it as a whole; ``Archive`` jumps to
single frames.

Layout (all numbers little-endian):

    frame 0 ... frame n-1
    0x184D2A50, size, index                                 index: free bytes
    0x184D2A5E, size, (compressed, plain, checksum) x n+1,  seek table
        n+1, 0x80, 0x8F92EAB1

A checksum is the lower half of the frame's plain content under XXH64.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INDEX, _SEEK_TABLE, _FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class ArchiveWriter:
    """Makes an archive frame by frame; only compressed frames are held."""

    def __init__(self, level: int = 3):
        self._compressor, self._frames, self._entries = zstandard.ZstdCompressor(level=level), bytearray(), []

    def add(self, content: bytes) -> None:
        packed = self._compressor.compress(content)
        self._frames += packed  # a copy, since the compressor's result takes as much memory as the content
        self._entries.append((len(packed), len(content), _checksum(content)))

    def close(self, index: bytes) -> bytes:
        """The archive with all frames so far."""
        skipped = struct.pack("<II", _INDEX, len(index)) + index
        entries = [*self._entries, (len(skipped), 0, _checksum(b""))]
        table = np.array(entries, _ENTRY).tobytes()
        return b"".join([self._frames, skipped, struct.pack("<II", _SEEK_TABLE, len(table) + 9), table, struct.pack("<IBI", len(entries), 0x80, _FOOTER)])


def archive(frames: Iterable[bytes], index: bytes, level: int = 3) -> bytes:
    """The archive that holds each of ``frames`` as a frame of its own."""
    made = ArchiveWriter(level)
    for content in frames:
        made.add(content)
    return made.close(index)


class Archive:
    """Reads an archive, or its tail as ``tails`` gives it, frame by frame."""

    def __init__(self, content: bytes):
        count, flags, magic = struct.unpack("<IBI", content[-9:])
        if magic != _FOOTER or flags != 0x80:
            raise ValueError("not a seekable archive with checksums")
        entries = np.frombuffer(content[-9 - _ENTRY.itemsize * count : -9], _ENTRY)
        self.content, self.sizes = content, entries["plain"][:-1].astype(np.int64)
        self._checksums = entries["checksum"].tolist()
        table_start = len(content) - 17 - _ENTRY.itemsize * count
        self.index = content[table_start - int(entries["compressed"][-1]) + 8 : table_start]
        self._bounds = np.concatenate(([0], np.cumsum(entries["compressed"], dtype=np.int64))).tolist()

    def frame(self, number: int) -> bytes:
        """The plain content of one frame, checked; the others are not unpacked."""
        packed = self.content[self._bounds[number] : self._bounds[number + 1]]
        content = zstandard.ZstdDecompressor().decompress(packed) if self.sizes[number] else b""
        if _checksum(content) != self._checksums[number]:
            raise ValueError(f"frame {number} is damaged")
        return content

    def frames(self) -> Iterator[bytes]:
        return map(self.frame, range(len(self.sizes)))


def write_archives(archives: DataFrame, path: str) -> None:
    """Writes each row's binary column ``archive`` to a file of its own below ``path``.

    Spark's text writer stores a row's bytes as they are and then its line
    separator, which supplies the last four bytes of the archive.  So the files
    go to any storage that Spark can write and appear only if their task succeeds.
    """
    body = F.expr("cast(substring(archive, 1, length(archive) - 4) as string)").alias("value")
    separator = struct.pack("<I", _FOOTER).decode("latin-1")
    archives.select(body).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of the archives below ``path``, one row per file."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def tails(archives: DataFrame) -> DataFrame:
    """``path`` and ``tail``, the end of each archive with the index and the seek table, cut without Python."""

    def number(start: int) -> Column:
        digits = [F.hex(F.substring("content", start + place, 1)) for place in (3, 2, 1, 0)]
        return F.conv(F.concat(*digits), 16, 10).cast("int")

    return (
        archives.withColumn("entries", number(-9))
        .withColumn("index_size", number(-21))
        .select("path", F.expr("substring(content, -(17 + 12 * entries + index_size))").alias("tail"))
    )
