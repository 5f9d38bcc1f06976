"""WARC archives written by Spark tasks and read back in parts.

Every record is a gzip member of its own. Reading splits files into byte ranges: a task looks for
gzip magic in its range, takes a place for a member only if it decodes to a WARC header, and from
there on goes from member to member. It owns the records that start in its range, and reads the
last one beyond the range's end.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, payload_bytes long"
)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PRINTABLE = "".join(map(chr, range(33, 127)))


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that refers to another page."""
    revisit = refers_to is not None
    block = _HTTP + (b"" if revisit else payload or b"")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe=_PRINTABLE.replace("%", "")),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": size,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with a space continues the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parse(data: bytes) -> dict:
    """The row of `RECORD` that a decompressed record holds, whatever its type and whoever wrote it.

    The payload is the block, without the HTTP header if the block is an HTTP message; a revisit has
    none of its own. What a record does not state is null, but for the length of its payload.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = _number(fields.get("content-length"))
    payload = rest if length is None else rest[:length]
    if fields.get("content-type", "").replace(" ", "").lower().startswith("application/http") or payload.startswith(b"HTTP/"):
        payload = payload.partition(b"\r\n\r\n")[2]
    revisit = fields.get("warc-type") == "revisit"
    stated = _number(fields.get("x-payload-length"))
    return {
        "page_id": _number(fields.get("x-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _number(fields.get("x-refers-to-page-id")),
        "payload": None if revisit else payload,
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:") if "warc-payload-digest" in fields else None,
        "payload_bytes": stated if revisit or stated is not None else len(payload),
    }


def _number(value: str | None) -> int | None:
    """The number, or None if it is missing, no number, or too large for a long."""
    number = int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The WARC record compressed at this byte and the place behind it, or None if there is none."""
    unpack, out, place = zlib.decompressobj(31), [], at
    file.seek(at)
    try:
        while not unpack.eof:
            data = file.read(CHUNK)
            if not data:
                return None
            place += len(data)
            out.append(unpack.decompress(data))
            if len(out) == 1 and not out[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(out), place - len(unpack.unused_data)


def records_in(file: pa.NativeFile, begin: int, end: int) -> Iterator[bytes]:
    """Decompressed records that start at the bytes begin to end - 1."""
    at, known = begin, begin == 0
    while at < end:
        if not known:
            file.seek(at)
            data = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
            found = data.find(MAGIC)
            if found < 0:
                at += max(1, len(data) - len(MAGIC) + 1)
                continue
            at += found
            if at >= end:
                return
        member = _member(file, at)
        if member is None:
            if known:
                raise ValueError(f"no WARC record at byte {at}")
            at += 1
            continue
        known = True
        data, at = member
        yield data


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """The pages with payload_digest, payload_bytes and refers_to behind them.

    Of equal payloads of `least_bytes` or more, the one with the smallest page_id stands for all, and
    the others refer to it. Rows that share that page_id, and groups without any, refer to nothing.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    first = (
        rows.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers = F.expr("CASE WHEN NOT (page_id <=> first) THEN first END").alias("refers_to")
    return rows.join(first, "payload_digest", "left").select("page_id", "url", "html", "payload_digest", "payload_bytes", refers)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of `with_revisits` as archives into a shared folder; (path, bytes, records) of each.

    A task writes a file of a new name, so the files of attempts that failed are never in the result.
    """
    pages = pages.select("page_id", "url", "html", "payload_digest", "payload_bytes", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records, file = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if file is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                file = store.open_output_stream(path, compression=None)
            for i in range(batch.num_rows):
                page_id, url, html, digest, size, refers_to = (column[i].as_py() for column in batch.columns)
                file.write(record(page_id, url, (html or "").encode(), digest, size, refers_to))
                records += 1
        if file is not None:
            size = file.tell()
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    return pages.mapInArrow(run, "path string, bytes long, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, range_bytes: int = 32 << 20, most_tasks: int = 20_000) -> DataFrame:
    """All records (see `RECORD`) of the archives (path, bytes), read in ranges of `range_bytes`.

    The archives may come from elsewhere. Ranges are dealt out evenly to as many tasks as there are
    ranges, but to no more than `most_tasks`.
    """
    ranges = archives.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("begin")
    ).select("path", "begin", F.least("bytes", F.col("begin") + range_bytes).alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload", pa.binary()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
        )
        for batch in batches:
            for path, begin, end in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for data in records_in(file, begin, end):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(ranges.count(), most_tasks))
    return ranges.repartitionByRange(tasks, "path", "begin").mapInArrow(run, RECORD)
