"""Write pages to WARC archives and read archives back, damaged ones included.

Each record is a gzip member of its own, so a reader can start at any of them. When a
member, its headers or its payload digest fail, the reader searches for the next valid
member (or the next version line of an uncompressed archive), goes on there and reports
the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.common import NO_ID, store
from salesmart.sources.files import arrow_fs

#: Bytes after which a task starts a new archive file.
FILE_BYTES = 16 << 20
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
RECORDS = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row) -> bytes:
    """One archive record; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.size}\r\n\r\n"
    kind = "response" if row.refers_to is None else "revisit"
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{row.doc}>", "WARC-Date": row.date,
            "WARC-Target-URI": quote(row.uri, safe="%/:=&?~#+!$,;'@()*[]") if row.uri else None,
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(row.sha1).decode()}",
            "WARC-Refers-To": f"<urn:page:{row.refers_to}>" if kind == "revisit" else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if kind == "revisit" else None,
            "Content-Type": "application/http; msgtype=response"}
    block = http.encode() + (row.payload if kind == "response" else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _write(root: str, file_bytes: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = arrow_fs(root)
        fs.create_dir(base, recursive=True)
        out, name, done = None, "", []
        for batch in batches:
            for row in batch.astype({"refers_to": object}).itertuples(index=False):
                row = row._replace(refers_to=None if pd.isna(row.refers_to) else int(row.refers_to))
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = fs.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(1, wbits=31)
                out.write(packer.compress(_record(row)) + packer.flush())
                if out.tell() >= file_bytes:
                    out.close()
                    out = done.append(name)
        if out is not None:
            out.close()
            done.append(name)
        yield pd.DataFrame({"file": [f"{root}/{x}" for x in done]}, dtype=object)
    return rows


def write_warc(df: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", revisit_bytes: int = 0,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row under the folder ``root``; return the files written, as (file).

    Of rows with equal payloads of ``revisit_bytes`` or more, the one with the smallest id
    becomes a response record and the others refer to it. A null payload is empty; a null
    URL is left out; rows without an id come last among equals. Rows that share the
    smallest id are all responses. Only returned files are part of the archive: a task that
    Spark repeats leaves the files of its first attempt unlisted.
    """
    text = F.coalesce(F.col(payload_col), F.lit(""))
    rows = df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                     F.col(url_col).alias("uri"), text.cast("binary").alias("payload"),
                     F.unhex(F.sha1(text)).alias("sha1"), F.octet_length(text).cast("long").alias("size"))
    first = rows.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.min("doc").alias("first"))
    again = F.col("first") < F.col("doc")
    rows = rows.join(first, "sha1", "left").select(
        "doc", "uri", F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"), "size",
        F.when(again, F.col("first")).alias("refers_to"), F.lit(date).alias("date"), "sha1")
    return store(rows.mapInPandas(_write(root, FILE_BYTES), "file string"), "archives")


def _member(data: memoryview, at: int) -> tuple[bytes, int, str]:
    """Unpack the gzip member at a position: its content, its end, and what is wrong with it."""
    unpacker, out = zlib.decompressobj(31), []
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(out), at, "archive ends within a member"
        try:
            out.append(unpacker.decompress(data[at:at + 65536]))
        except zlib.error as error:
            return b"".join(out), at, str(error)
        at = min(at + 65536, len(data))
    return b"".join(out), at - len(unpacker.unused_data), ""


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The fields of the record at a position and its end; raise if it is not valid."""
    start = data.find(b"\r\n\r\n", at) + 4
    if not data.startswith(_VERSION, at) or start < 4:
        raise ValueError("no record header")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in data[at:start - 4].decode("utf-8", "replace").split("\r\n")[1:])}
    size = int(fields.get("content-length", "-1"))
    end = start + size
    if size < 0 or data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record length does not fit")
    block = data[start:end]
    http, found, payload = block.partition(b"\r\n\r\n")
    payload = payload if found and http.startswith(b"HTTP/") else block
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest and payload_digest(payload) != digest:
        raise ValueError("payload digest does not fit")
    full = re.search(rb"(?i)\ncontent-length: *(\d+)", http) if kind == "revisit" else None
    bare = lambda name: fields.get(name, "").strip("<>") or None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "uri": fields.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": digest or None,
            "payload_bytes": int(full[1]) if full else len(payload), "payload": payload}, end + 4


def _read(data: bytes, at: int, packed: bool) -> tuple[list[dict], int, str]:
    """What a position holds: the records, where they end, and what is wrong there."""
    if not (packed and data.startswith(_MEMBER, at)):
        try:
            fields, end = _parse(data, at)
        except ValueError as error:
            return [], at, str(error)
        return [fields], end, ""
    content, end, problem = _member(memoryview(data), at)
    inside = list(salvage(content, packed=False))
    if problem:  # only what a digest confirms
        return [r for r in inside if r.get("record_type") == "response" and r["payload_digest"]], at, problem
    for row in inside:
        if "problem" in row:
            row["problem"] += f" ({row['length']} bytes at {row['offset']} of an unpacked member)"
    if all("problem" in row for row in inside):
        return [], at, inside[0]["problem"] if inside else "empty member"
    return inside, end, ""


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """All valid records of an archive in order, and a row with ``problem`` for each gap.

    A gzip member may hold one record, several, or a whole archive; its records all have the
    member's offset and length. Of a damaged member, the records before the damage come back,
    if their digests fit, with length 0. ``packed`` says whether there can be members at all.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        found, end, fault = _read(data, at, packed)
        if gap is not None and (found or not fault):
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from ({**row, "offset": at, "length": end - at} for row in found)
        if fault:
            if gap is None:
                gap, problem = at, fault
            starts = [data.find(_VERSION, at + 1), data.find(_MEMBER, at + 1) if packed else -1]
            end = min((x for x in starts if x >= 0), default=len(data))
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_warc(files: DataFrame, file_col: str = "file") -> DataFrame:
    """Read archives named by a column of paths, one row per record or damaged gap.

    Gaps have a ``problem`` and no record fields; ``offset`` and ``length`` are bytes of the
    file. A file is read as a whole by one task. An empty file has no rows.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in filter(None, batch.column("file").to_pylist()):
                fs, inner = arrow_fs(path)
                with fs.open_input_stream(inner, compression=None) as f:
                    data = f.read()
                part, size = [], 0
                for record in salvage(data):
                    part.append({"file": path, **record})
                    size += len(record.get("payload", b""))
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(part, RECORDS)
                        part, size = [], 0
                yield pa.RecordBatch.from_pylist(part, RECORDS)

    listed = files.select(F.col(file_col).alias("file"))
    return listed.repartition(listed.sparkSession.sparkContext.defaultParallelism * 4, "file").mapInArrow(
        rows, from_arrow_schema(RECORDS))


def page_of(record_id: str):
    """Column: the id of the page that a record id of ``write_warc`` names."""
    number = F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1)
    return F.when(number != "", original_id_of(number.cast("long")))


def original_id_of(number):
    return F.when(number != NO_ID, number)
