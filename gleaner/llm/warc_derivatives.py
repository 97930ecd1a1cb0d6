"""Metadata and plain-text records derived from WARC responses.

For every response record two records are made: ``metadata`` (what the server said of the page
and what was read from it) and ``conversion`` (its text). Both name the response that they come
from, keep its address, date and digests, and have digests of their own. Record identifiers
follow from the response's, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.workers import ship

_HIDDEN = re.compile(r"<(script|style|head|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
_BLOCK = re.compile(r"</?(?:p|div|h[1-6]|li|ul|ol|tr|table|br|article|section|nav|header|footer|aside|main|form|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
_SPACE = re.compile(r"[ \t\r\f\v\xa0]*\n\s*|[ \t\r\f\v\xa0]+")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
#: Headers of the response that the metadata record repeats.
_SOURCE = ["WARC-IP-Address", "WARC-Identified-Payload-Type", "WARC-Truncated"]
COLUMNS = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
           "source_block_digest string, source_payload_digest string, block_digest string, content_length long, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(head: bytes) -> dict[str, str]:
    """Header lines below the first line; names in lower case, continued lines joined, the first of equal names."""
    found: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def _split(data: bytes) -> tuple[bytes, bytes]:
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end() :]) if end else (data, b"")


def _body(http: dict[str, str], payload: bytes) -> bytes:
    """The payload without its transfer and content encodings; as it stands where it is damaged."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        parts, rest = [], payload
        while (size := re.match(rb"\s*([0-9a-fA-F]{1,8})[^\n]*\n", rest)) and int(size[1], 16):
            parts.append(rest[size.end() : size.end() + int(size[1], 16)])
            rest = rest[size.end() + int(size[1], 16) :]
        payload = b"".join(parts) or payload
    try:
        if "gzip" in http.get("content-encoding", "").lower():
            return gzip.decompress(payload)
        if "deflate" in http.get("content-encoding", "").lower():
            return zlib.decompress(payload)
    except (OSError, EOFError, zlib.error):
        return payload
    return payload


def plain_text(markup: str) -> str:
    """Text of a page: one line per block, character references decoded, no empty lines."""
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", markup))))
    return _SPACE.sub(lambda m: "\n" if "\n" in m[0] else " ", text).strip()


def _record(kind: str, source: dict[str, str], media: str, block: bytes) -> tuple:
    refers = source.get("warc-record-id", "")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers} {source.get("warc-target-uri", "")}')}>"
    lines = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", refers),
             ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")),
             ("WARC-Block-Digest", digest(block)), ("Content-Type", media), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in lines if v)
    return (name, kind, refers or None, source.get("warc-target-uri"), source.get("warc-date"), source.get("warc-block-digest"),
            source.get("warc-payload-digest"), digest(block), len(block), f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n")


def derive(record: bytes | None) -> list[tuple]:
    """The metadata and conversion records of one response record; nothing for other records."""
    head, rest = _split(record or b"")
    source = _headers(head)
    if source.get("warc-type", "").lower() != "response":
        return []
    size = source.get("content-length", "")
    block = rest[: int(size)] if size.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http_head, payload = _split(block)
    http = _headers(http_head)
    source.setdefault("warc-block-digest", digest(block))
    source.setdefault("warc-payload-digest", digest(payload))
    body = _body(http, payload)
    charset = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        markup = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        markup = body.decode("utf-8", "replace")
    title = _TITLE.search(markup)
    fields = [("http-status", (http_head.split(None, 2)[1:2] or [b""])[0].decode("latin-1")), ("http-content-type", http.get("content-type")),
              ("http-last-modified", http.get("last-modified")), ("title", title and " ".join(html.unescape(title[1]).split())),
              ("source-block-digest", source["warc-block-digest"]), ("source-payload-digest", source["warc-payload-digest"]),
              *((k.lower(), source.get(k.lower())) for k in _SOURCE)]
    notes = "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode()
    kind = http.get("content-type", "text/html").lower()
    records = [_record("metadata", source, "application/warc-fields", notes)]
    if "html" in kind or kind.startswith("text/"):
        text = plain_text(markup) if "html" in kind else markup
        records.append(_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return records


def derivatives(responses: DataFrame, column: str = "record") -> DataFrame:
    """Derived records of ``responses``, one WARC record per row in the binary ``column``.

    Gives a row per derived record: its identifier, type, the identifier it refers to, the source's
    address, date and digests (computed where the source has none), its own digest and length, and
    the record itself, ready to be appended to a WARC file. Null and empty values, and records of
    other types, give no rows; responses that are neither html nor text have metadata only. Other
    columns are ignored, and repeated rows are derived each.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kinds = [pa.string()] * 8 + [pa.int64(), pa.binary()]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = [x for record in batch.column(0)[start : start + 256].to_pylist() for x in derive(record)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return responses.select(F.col(column).cast("binary").alias("record")).mapInArrow(build, COLUMNS)


ship(__name__)
