"""Archives written and read back whole, whatever the byte ranges."""

import gzip
import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from ordersmith.llm import jobs, warc


def test_round_trip_keeps_payloads(spark, tmp_path):
    rng = random.Random(8)
    magic = "\x1f\x8b\x08 gzip magic in a payload \r\n\r\nWARC/1.1\r\n\r\n"
    texts = [None, "", "é" * 49, "é" * 50, "é" * 50, "x" * 99, "x" * 99, magic * 9, magic * 9, "".join(map(chr, rng.choices(range(32, 900), k=50_000)))]
    rows = [(100 - i, f"http://h/{i} ü\n%20" if i % 3 else None, t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload_bytes", F.lit("clash")).repartition(3)
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/archives")
    for range_bytes in (1 << 25, 97):
        got = warc.read_archives(archives, f"file://{tmp_path}/archives", range_bytes).collect()
        assert len(got) == len(rows)
        by_id = {r["page_id"]: r for r in got}
        for page_id, _, text in rows:
            payload, own = (text or "").encode(), by_id[page_id]
            equal = [i for i, _, t in rows if (t or "").encode() == payload]
            first = min(equal) if len(payload) >= 100 else page_id
            assert own["payload_digest"] == hashlib.sha256(payload).hexdigest() and own["payload_bytes"] == len(payload)
            assert (own["record_type"], own["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))
            assert own["payload"] == (payload if first == page_id else None)


def test_every_record_has_one_owner():
    records = [warc.record(i, "http://a", b"\x1f\x8b\x08" * i, "d", 3 * i, None) for i in range(40)]
    data = b"".join(records)
    rng = random.Random(9)
    for _ in range(20):
        cuts = sorted({0, len(data), *(rng.randrange(len(data)) for _ in range(rng.randrange(30)))})
        with pa.input_stream(pa.py_buffer(data)) as _, pa.BufferReader(data) as file:
            ids = [warc.parse(r)["page_id"] for a, b in zip(cuts, cuts[1:]) for r in warc.records_in(file, a, b)]
        assert ids == list(range(40))


def test_pages_without_ids_and_repeated_pages(spark, tmp_path):
    rows = [(None, "u", "y" * 200), (7, "u", "y" * 200), (7, "u", "y" * 200), (8, "u", "y" * 200)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in jobs.warc_round_trip(spark, str(tmp_path)).collect()), key=str)
    assert got == [(7, "response", None), (7, "response", None), (8, "revisit", 7), (None, "revisit", 7)]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.warc_round_trip(spark, str(tmp_path)).count() == 0


def test_archives_from_elsewhere(spark, tmp_path):
    """The records are made up in the layout that crawlers write."""
    info, body = b"software: crawler\r\n", b"<html>\r\n\r\nhi</html>"
    blocks = [
        ("WARC-Type: warcinfo\r\nContent-Type: application/warc-fields", info),
        ("WARC-Type: request\r\nwarc-target-uri:http://a/\r\nContent-Type: application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("WARC-Type: response\r\nWARC-Target-URI: http://a/\r\nX-Note: folded\r\n  line\r\nWARC-Payload-Digest: sha1:AB", b"HTTP/1.1 200 OK\r\n\r\n" + body),
        ("WARC-Type: revisit\r\nWARC-Target-URI: http://a/\r\nX-Page-ID: " + "9" * 30, b"HTTP/1.1 200 OK\r\n\r\n"),
    ]
    data = b"".join(gzip.compress(f"WARC/1.0\r\n{head}\r\nContent-Length: {len(b)}\r\n\r\n".encode() + b + b"\r\n\r\n") for head, b in blocks)
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([(f"{tmp_path}/crawl.warc.gz", len(data))], "path string, bytes long")
    found = {r["record_type"]: r for r in warc.read_archives(archives, f"file://{tmp_path}", 50).collect()}
    assert {k: r["payload"] for k, r in found.items()} == {"warcinfo": info, "request": b"", "response": body, "revisit": None}
    assert found["response"]["payload_digest"] == "sha1:AB" and found["response"]["payload_bytes"] == len(body)
    assert found["request"]["url"] == "http://a/" and found["revisit"]["page_id"] is None


def test_each_range_has_its_own_task(spark, tmp_path):
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 300) AS html").repartition(4)
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/archives")
    sizes = [r["bytes"] for r in archives.collect()]
    read = warc.read_archives(archives, f"file://{tmp_path}/archives", 1000)
    tasks = read.select(F.spark_partition_id().alias("task"), "page_id")
    assert read.rdd.getNumPartitions() == sum(-(-size // 1000) for size in sizes)
    assert tasks.count() == 200 and tasks.select("task").distinct().count() > 10
