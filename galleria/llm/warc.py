"""WARC archives of web pages, with equal payloads stored once."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts
from galleria.llm.seekable import Archive, archive, read_archives, write_archives
from galleria.llm.tables import broadcast_if_small, stored

#: Smallest payload, in bytes, that is stored once for all pages that have it.
REVISIT_BYTES = 1000
#: Bytes before compression of a frame and of a file.
FRAME_BYTES, FILE_BYTES = 1 << 20, 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACE = np.dtype([("missing", "u1"), ("page", "<i8"), ("frame", "<u4"), ("offset", "<u4")])


def write_warc(
    pages: DataFrame, path: str, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Writes a WARC record per page into seekable Zstandard bundles below ``path``.

    Of the pages with equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest id becomes a response record and the others revisit it; all other
    pages become responses.  Frames hold whole records, about ``FRAME_BYTES``
    each; the bundle's index maps page ids to the frame and the offset within it.

    A null html is an empty payload and a null url ``about:blank``.  Repeated rows
    of the largest id are all responses; a null id counts as smaller than any
    other, and if a payload has null ids only, its pages are responses.  The id
    column must be an integer; other columns are not read.
    """
    rows = pages.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{url_column}`").alias("url"), F.coalesce(F.col(f"`{html_column}`"), F.lit("")).alias("html")
    )
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.col("html").cast("binary")))
    repeated = rows.select("id", digest.alias("digest")).where("digest is not null").groupBy("digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("pages"))
    kept = stored(repeated.where("pages > 1 and kept is not null").select("digest", "kept"), "repeated-payloads")
    marked = rows.withColumn("digest", digest).join(broadcast_if_small(kept), "digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept"))

    def bundle(batches):
        frames, places, open_frame, offset, size = [], [], [], 0, 0

        def closed():
            index = np.array(places, _PLACE).tobytes()
            return pa.record_batch([pa.array([archive([*frames, b"".join(open_frame)] if open_frame else frames, index)], pa.binary())], ["archive"])

        for batch in slices(batches, "html"):
            columns = (batch.column(name).to_pylist() for name in ("id", "url", "refers_to"))
            for page, url, response, html in zip(*columns, texts(batch, "html")):
                record = warc_record(page, url, html.encode(), response, date)
                places.append((page is None, page or 0, len(frames), offset))
                open_frame.append(record)
                offset += len(record)
                size += len(record)
                if size >= FILE_BYTES:
                    yield closed()
                    frames, places, open_frame, offset, size = [], [], [], 0, 0
                elif offset >= FRAME_BYTES:
                    frames.append(b"".join(open_frame))
                    open_frame, offset = [], 0
        if places:
            yield closed()

    write_archives(marked.select("id", "url", "html", refers_to.alias("refers_to")).mapInArrow(bundle, "archive binary"), path)


def warc_record(page: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``response`` names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if response is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {'about:blank' if url is None else re.sub(r'[^!-~]', lambda c: quote(c[0]), url)}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        *([] if response is None else [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(content: bytes):
    """The records in a frame, or from an offset within it: (headers, HTTP headers, payload) each."""
    at = 0
    while at < len(content):
        head, block = content.index(b"\r\n\r\n", at), 0
        headers = _fields(content[at:head])
        block = head + 4
        at = block + int(headers["content-length"])
        body = content.index(b"\r\n\r\n", block) + 4
        yield headers, _fields(content[block : body - 4]), content[body:at]
        at += 4


def _fields(lines: bytes) -> dict[str, str]:
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines.decode().split("\r\n")[1:])}


def _page(record_id: str) -> int | None:
    number = record_id[len("<urn:page:") : -1]
    return int(number) if number else None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (page id of the
    response, for revisits), ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hex) of the full payload, and ``payload``, null for revisits.  A payload that
    does not match its digest raises an error.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                for frame in Archive(batch.column("content")[row].as_py()).frames():
                    found = [_columns(*record) for record in parse_records(frame)]
                    yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*found), types)], names)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return read_archives(spark, path).mapInArrow(unpack, schema)


def _columns(headers: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
    refers_to = _page(headers["warc-refers-to"]) if revisit else None
    return _page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], refers_to, int(http["content-length"]), digest, None if revisit else payload


def read_page(content: bytes, page_id: int) -> tuple | None:
    """One page of a bundle, as ``parse_records`` gives it; only its frame is unpacked. None if it is not there."""
    opened = Archive(content)
    places = np.frombuffer(opened.index, _PLACE)
    found = places[(places["page"] == page_id) & (places["missing"] == 0)]
    return next(parse_records(opened.frame(int(found["frame"][0]))[int(found["offset"][0]) :])) if len(found) else None
