import base64
import gzip
import hashlib

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In

from pricelab.llm import warc


def test_pages_come_back_whole(spark, tmp_path):
    big, other = "é" * 600, "x" * 999
    rows = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (9, None, big), (3, "u", other),
            (4, "u", other), (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 200)]
    spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, record_type string"
                          ).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in warc.archive_round_trip(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 9) if i in (1, 2) else ("response", None)
        assert tuple(got[i]) == (i, len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_filters_are_checked_on_headers(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(i, f"u{i}", "y" * 2000) for i in range(6)], "page_id long, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "w"))
    read = spark.read.format("warc").load(str(tmp_path / "w"))
    assert [r.target_uri for r in read.filter("record_type = 'response'").collect()] == ["u5"]
    assert read.filter("target_uri IN ('u1', 'u5') AND payload_bytes > 5").count() == 2
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path / "w")).filter(
        "payload IS NOT NULL").count() == 0
    reader = warc.WarcReader(str(tmp_path / "w"), True)
    rest = [GreaterThan(("payload_bytes",), 5)]
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), In(("target_uri",), ("u2",)), *rest])) == rest
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert [row[2] for row in rows] == ["u2"]


# A made-up archive as other writers lay it out: mixed header cases, several kinds of records.
BODY = b"<p>caf\xc3\xa9</p>"
DIGEST = "sha1:" + base64.b32encode(hashlib.sha1(BODY).digest()).decode()
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + BODY
FOREIGN = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n",
    (f"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a/\r\nWARC-Payload-Digest: {DIGEST}\r\n"
     f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(RESPONSE)}\r\n\r\n").encode()
    + RESPONSE + b"\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://a/b\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n"]


@pytest.mark.parametrize("name, data", [
    ("plain.warc", b"".join(FOREIGN)), ("each.warc.gz", b"".join(map(gzip.compress, FOREIGN))),
    ("whole.warc.gz", gzip.compress(b"".join(FOREIGN)))])
def test_archives_of_other_writers(spark, tmp_path, name, data):
    (tmp_path / name).write_bytes(data)
    (tmp_path / "notes.txt").write_text("not an archive")
    warc.register(spark)
    for path in (tmp_path, tmp_path / name):
        read = spark.read.format("warc").load(str(path))
        got = [(r.record_type, r.target_uri, r.payload_bytes, r.payload and bytes(r.payload)) for r in read.collect()]
        assert got == [("warcinfo", None, 6, b"a: b\r\n"), ("response", "http://a/", len(BODY), BODY),
                       ("resource", "http://a/b", 3, b"xyz")]
        assert read.filter("target_uri = 'http://a/b'").first().payload == b"xyz"
        digest = hashlib.sha1(BODY).hexdigest()
        assert read.filter(read.payload_digest == digest).first().target_uri == "http://a/"


def test_archives_are_plain_gzip_with_digests_of_the_stored_payload(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "u", "y" * 2000), (2, "v", "y" * 2000)], "page_id long, url string, html string")
    warc.page_records(pages).coalesce(1).write.format("warc").mode("append").save(str(tmp_path / "w"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "w").glob("*.warc.gz"))
    digest = base64.b32encode(hashlib.sha1(b"y" * 2000).digest())
    assert text.count(b"WARC/1.1\r\n") == 2 and text.count(b"WARC-Payload-Digest: sha1:" + digest) == 2
    assert text.count(b"\r\n\r\n" + b"y" * 2000 + b"\r\n\r\n") == 1


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(1, "a", "x" * 2000), (1, "b", "small"), (2, "c", "x" * 2000)],
                                  "page_id long, url string, html string")
    got = {r.target_uri: (r.record_type, r.payload and len(r.payload)) for r in warc.page_records(pages).collect()}
    assert got == {"a": ("revisit", None), "b": ("response", 5), "c": ("response", 2000)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_round_trip(spark, str(tmp_path)).count() == 0
