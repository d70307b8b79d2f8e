"""Derived web-archive records: links and facts, and plain text, of archived responses.

From each WARC ``response`` record come a ``metadata`` and a ``conversion``
record that refer to it by id. Both carry its address, date and digests, so the
derived records can be kept, joined and checked without the original.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from playlens.llm.storage import bound_batches

_FIELDS = (
    "record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "content_type string, source_headers map<string,string>, source_payload_digest string, "
    "block_digest string, block string")
_NAMES = [field.strip().split(" ")[0] for field in re.split(r",(?!string>)", _FIELDS)]
_TYPES = [pa.map_(pa.string(), pa.string()) if name == "source_headers" else pa.string() for name in _NAMES]

# A head needs no end tag; of what it may hold, only these elements have text.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_CODE = re.compile(r"<!--.*?(?:-->|\Z)|(<(script|style)\b[^>]*>).*?(?:</\2\s*>|\Z)", re.S | re.I)
_BLOCK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|main|aside|"
                    r"blockquote|pre|form|dl|dt|dd|body|html)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>|<[!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_LINKING = re.compile(r"<(a|area|img|link|iframe|script|html)(?=[\s/])", re.I)
_ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_OPENED = re.compile(r"<[a-zA-Z/!?]")
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_head(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers and body of a WARC record or an HTTP message.

    Names keep their case; a repeated header's values are joined by commas, and
    an indented line continues the header before it.
    """
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    name = None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if colon:
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        else:
            name = None
    return first, headers, body


def _header(headers: dict[str, str], name: str) -> str | None:
    return next((value for key, value in headers.items() if key.lower() == name), None)


def _decoded(body: bytes, content_type: str) -> str:
    found = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _unchunked(body: bytes) -> bytes:
    """The content of a chunked body; a body that isn't in chunks stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts else body


def _unpacked(body: bytes, encodings: str) -> bytes:
    """A compressed body's content, as far as it goes; one that isn't compressed after all stays as it is."""
    for encoding in reversed([x.strip().lower() for x in encodings.split(",")]):
        if encoding not in ("gzip", "x-gzip", "deflate"):
            continue
        for window in (47, -15):  # with a head of either kind, or none
            reader, parts, rest = zlib.decompressobj(window), [], body
            try:
                while rest:
                    parts.append(reader.decompress(rest))
                    rest = reader.unused_data
                    reader = zlib.decompressobj(window)
            except zlib.error:
                pass
            if any(parts):
                body = b"".join(parts)
                break
    return body


def _tags(page: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Tags that can hold a link or the page's language, with their attributes; reads each character once."""
    at = 0
    while tag := _LINKING.search(page, at):
        at, attributes = tag.end(), {}
        while found := _ATTRIBUTE.match(page, at):
            attributes.setdefault(found[1].lower(), found[2] or found[3] or found[4] or "")
            at = found.end()
        yield tag[1].lower(), attributes


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page, a line for each block of text."""
    text = _UNSEEN.sub(" ", page)
    closed = text.rfind(">") + 1  # no tag ends after this, so none is looked for
    text = _TAG.sub("", _BLOCK.sub("\n", text[:closed])) + _OPENED.split(text[closed:], maxsplit=1)[0]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_facts(page: str, address: str) -> list[tuple[str, str]]:
    """Title, language and links of an HTML page; links are absolute, each once."""
    page = page[:page.rfind(">") + 1]
    facts = [("title", " ".join(html.unescape(found[1]).split()))] if (found := _TITLE.search(page)) else []
    links, language = {}, None
    for tag, attributes in _tags(_CODE.sub(r"\1 ", page)):
        if tag == "html":
            language = language or attributes.get("lang")
            continue
        for name in attributes.keys() & {"href", "src"}:
            try:
                link = urljoin(address, html.unescape(attributes[name]).strip())
            except ValueError:  # an address that can't be one
                continue
            links[link, f"{tag}/@{name}"] = None
    return facts + [("language", language)] * bool(language) + [("outlink", f"{link} {at}") for link, at in links]


def derived(record: bytes) -> list[tuple]:
    """The metadata and conversion records of a response; none for other records."""
    version, headers, message = split_head(record)
    if not version.startswith("WARC/") or (_header(headers, "warc-type") or "").lower() != "response":
        return []
    length = _header(headers, "content-length") or ""
    message = message[:int(length)] if length.isdigit() else message
    status, http, body = split_head(message)
    kind, source = _header(http, "content-type") or "", _header(headers, "warc-record-id") or ""
    address = _header(headers, "warc-target-uri") or ""
    content = _unchunked(body) if "chunked" in (_header(http, "transfer-encoding") or "").lower() else body
    content = _unpacked(content, _header(http, "content-encoding") or "")
    is_page = "html" in kind.lower() or not kind and b"<html" in content[:1024].lower()
    text = _decoded(content, kind) if is_page or kind.lower().startswith("text/") else None
    facts = [("http-status", " ".join(status.split()[1:2])), ("http-content-type", kind),
             *(("http-header", f"{name}: {value}") for name, value in http.items()
               if name.lower() != "content-type"), *(page_facts(text, address) if is_page else [])]
    blocks = [("metadata", "application/warc-fields",
               "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in facts if value))]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=UTF-8", plain_text(text) if is_page else text))
    given = _header(headers, "warc-payload-digest") or digest(body)
    return [(name, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>", source, address,
             _header(headers, "warc-date"), content_type, list(headers.items()), given,
             digest(block.encode("utf-8", "replace")), block.encode("utf-8", "replace").decode())
            for name, content_type, block in blocks]


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x for record in batch.column("record") if record.is_valid for x in derived(record.as_py())]
        columns = list(zip(*rows)) or [()] * len(_NAMES)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _TYPES)], names=_NAMES)


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in ``record``, a column of whole WARC records.

    Bodies are taken out of chunks and gzip or deflate compression first.
    ``refers_to`` is the response's id, ``source_headers`` its WARC headers and
    ``source_payload_digest`` the digest it came with, or that of its body.
    Responses that aren't text have a metadata record alone. Null, broken and
    other records give none. The ids depend on the response's alone.
    """
    bound_batches(records.sparkSession)
    return records.select("record").mapInArrow(_derived, _FIELDS)


def record_bytes(row: dict) -> bytes:
    """A derived record as it stands in a WARC file; fields of its source have names with ``Source-``."""
    block = row["block"].encode()
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"],
        "WARC-Target-URI": row["target_uri"], "WARC-Date": row["warc_date"], "Content-Type": row["content_type"],
        "WARC-Block-Digest": row["block_digest"], "Content-Length": str(len(block)),
        **{f"Source-{name}": value for name, value in dict(row["source_headers"]).items()},
        "Source-WARC-Payload-Digest": row["source_payload_digest"],
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
