"""Derived web-archive records of responses written by hand."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from playlens.llm.warc import derive_records, digest, page_facts, plain_text, record_bytes, split_head

# A made-up page.
PAGE = """<!DOCTYPE html><html lang="en"><head><title>Tea &amp; cake</title><style>p{}</style></head>
<body><script>var x = "<p>no</p>";</script><!-- <p>nor this</p> --><h1>Tea</h1><p>One <b>cup</b> &lt; two.<br>More
<p>Café <a href="/menu?a=1&amp;b=2">menu</a> <a href='/menu?a=1&amp;b=2'>again</a><img alt="" src=pic.png></body></html>"""


def response(body: bytes, kind: str = "text/html; charset=utf-8", record_type: str = "response", more: str = "") -> bytes:
    message = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n\r\n".encode() + body
    return (f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
            f"WARC-Target-URI: http://site.example/a/\r\n{more}Content-Length: {len(message)}\r\n\r\n").encode() + message + b"\r\n\r\n"


def derive(spark, *records):
    df = spark.createDataFrame([(r, "x") for r in records], "record binary, block string")
    return derive_records(df).collect()


def test_page_gives_linked_metadata_and_text(spark):
    rows = {r.record_type: r for r in derive(spark, response(PAGE.encode(), more="WARC-Payload-Digest: sha1:GIVEN\r\n"))}
    assert rows["conversion"].block == "Tea\nOne cup < two.\nMore\nCafé menu again"
    assert rows["metadata"].block.split("\r\n") == [
        "http-status: 200", "http-content-type: text/html; charset=utf-8", "title: Tea & cake", "language: en",
        "outlink: http://site.example/menu?a=1&b=2 a/@href", "outlink: http://site.example/a/pic.png img/@src", ""]
    for r in rows.values():
        assert (r.refers_to, r.target_uri, r.warc_date) == ("<urn:uuid:1>", "http://site.example/a/", "2024-01-02T03:04:05Z")
        assert r.source_payload_digest == "sha1:GIVEN" and r.source_headers["WARC-Type"] == "response"
        version, headers, block = split_head(record_bytes(r.asDict()))
        assert version == "WARC/1.1" and headers["WARC-Refers-To"] == "<urn:uuid:1>"
        block = block[:int(headers["Content-Length"])]
        assert block.decode() == r.block and headers["WARC-Block-Digest"] == digest(block)
    assert rows["metadata"].record_id != rows["conversion"].record_id


def test_links_of_head_and_scripts(spark):
    # A made-up page.
    page = """<html><head><title>T</title><link rel="stylesheet" href="/s.css"><script src="/a.js">x = '<a href="/no">'</script>
<!-- <a href="/nor"> --><style>p { content: '<img src="/none">' }</style></head><body><p>Text<noscript><img src="/n.png"></noscript>"""
    rows = {r.record_type: r.block for r in derive(spark, response(page.encode()))}
    assert [x for x in rows["metadata"].split("\r\n") if x.startswith("outlink")] == [
        f"outlink: http://site.example/{x}" for x in ("s.css link/@href", "a.js script/@src", "n.png img/@src")]
    assert rows["conversion"] == "Text"


def test_head_without_end(spark):
    # Made-up pages.
    for body in ("<body><p>Seen <a href=/b>here</a>", "<p>Seen <a href=/b>here</a>", "Seen <a href=/b>here</a>"):
        page = f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>{body}"
        rows = {r.record_type: r.block for r in derive(spark, response(page.encode()))}
        assert rows["conversion"] == "Seen here"
        assert "outlink: http://site.example/b a/@href" in rows["metadata"]


def test_odd_records(spark):
    latin = response("<html><p>café".encode("latin-1"), "text/html; charset=iso-8859-1")
    rows = derive(spark, None, b"", b"junk", response(b"", record_type="request"), response(b"\x89PNG", "image/png"),
                  latin, response(b"plain <b>", "text/plain"), response(b"", ""), response(b"<p>\xff", "text/html; charset=none"))
    assert [(r.record_type, r.block) for r in rows if r.record_type == "conversion"] == [
        ("conversion", "café"), ("conversion", "plain <b>"), ("conversion", "�")]
    assert sum(r.record_type == "metadata" for r in rows) == 5
    assert rows[0].source_payload_digest == digest(b"\x89PNG")
    assert derive(spark) == []


def test_very_long_page(spark):
    rows = derive(spark, response(b"<p>word</p>" * 200_000))
    assert len(rows[1].block) == 5 * 200_000 - 1


def _packed(headers: str, body: bytes) -> bytes:
    return response(body, f"text/html\r\n{headers}")


def test_bodies_as_they_were_sent(spark):
    page = b"<html><p>Hello world</p>"
    gzipped, raw = gzip.compress(page), zlib.compressobj(wbits=-15)
    deflated = raw.compress(page) + raw.flush()
    chunked = b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in (gzipped[:9], gzipped[9:])) + b"0\r\n\r\n"
    rows = derive(spark, _packed("Content-Encoding: gzip", gzipped), _packed("Content-Encoding: deflate", deflated),
                  _packed("Content-Encoding: deflate", zlib.compress(page)), _packed("Transfer-Encoding: chunked", page),
                  _packed("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked),
                  _packed("Content-Encoding: gzip", page), _packed("Content-Encoding: br", page))
    assert [r.block for r in rows if r.record_type == "conversion"] == ["Hello world"] * 7
    assert "http-header: Content-Encoding: gzip\r\n" in rows[0].block
    assert rows[0].source_payload_digest == digest(gzipped)


def test_written_records_keep_their_source(spark):
    row = derive(spark, response(PAGE.encode(), more="WARC-IP-Address: 192.0.2.1\r\n"))[0]
    _, headers, _ = split_head(record_bytes(row.asDict()))
    assert headers["Source-WARC-IP-Address"] == "192.0.2.1"
    assert headers["Source-WARC-Payload-Digest"] == digest(PAGE.encode())


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<html ", "<title>", "</p", "<!--", "<script ", "<a b=\"", "< a"])
def test_malformed_pages_take_time_in_proportion(part):
    begin = time.monotonic()
    for page in (part * (1_000_000 // len(part)), part * (1_000_000 // len(part)) + ">"):
        plain_text(page)
        page_facts(page, "http://site.example/")
    assert time.monotonic() - begin < 20
