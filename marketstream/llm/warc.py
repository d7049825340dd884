"""Metadata and plain-text records made from the responses of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = (
    "record_type string, record_id string, refers_to string, target_uri string,"
    " source_digest string, block_digest string, headers string, block string"
)
#: Elements that don't end a head that is left open: those without content, and those whose content isn't shown.
_HEAD_ELEMENT = re.compile(r"<(?:(?:meta|link|base)\b[^<>]*>?|(script|style|noscript|template|title)\b)", re.IGNORECASE)
_HEAD, _HEAD_END = re.compile(r"<head\b[^<>]*>", re.IGNORECASE), re.compile(r"</head\s*>", re.IGNORECASE)
_SKIPPED = re.compile(r"<!--.*?(?:-->|$)|<(?P<c>script|style|noscript|template)\b.*?(?:</(?P=c)\s*>|$)", re.DOTALL | re.IGNORECASE)
# A tag that isn't closed ends where the next begins.
_BREAKS = re.compile(r"<(?:br|hr|/?(?:p|div|li|ul|ol|table|tr|h[1-6]|section|article|nav|header|footer|main|aside|blockquote|pre|body|html))\b[^<>]*>", re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
_GAP = re.compile(r"\s*")
_TITLE = re.compile(r"<title\b[^<>]*>", re.IGNORECASE)
_LINK = re.compile(r"""<a\s[^<>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every archived response.

    ``responses`` has the records' ``record_id``, ``target_uri``, ``date`` and ``content``, the
    HTTP response with its headers, as bytes or text.  Bytes are read in the character set that
    they name, else as UTF-8.  Both records refer to the response by its
    identifier and carry the digest of its payload: the archive's own from the column
    ``payload_digest``, if there is one, else a new one.  The metadata record also holds the HTTP
    status line and headers, the page's title and its links, as JSON.  The conversion record
    is the page's text, one line for each block of it.  ``headers``, an empty line, ``block``
    and two line breaks, written one behind the other, are a WARC file.

    Identifiers are derived from the response's, so a second run gives the same records.  A
    null or empty content gives an empty text and no headers; null fields are left out of the
    headers.  Repeated responses give repeated records; other columns are ignored.
    """
    own = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select("record_id", "target_uri", "date", F.col("content").cast("binary"), own.cast("string").alias("digest")).mapInArrow(_derived, DERIVED)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, without empty lines."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _SKIPPED.sub(" ", _without_head(page)).replace("\n", " "))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _without_head(page: str) -> str:
    """The page without its head, which ends at its end tag or at the first text or element that can't be in it."""
    head = _HEAD.search(page)
    if not head:
        return page
    at = head.end()
    while True:
        at = _GAP.match(page, at).end()
        if page.startswith("<!--", at):
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        elif element := _HEAD_ELEMENT.match(page, at):
            at = _end_of(element[1], page, element.end()) if element[1] else element.end()
        else:
            end = _HEAD_END.match(page, at)
            return page[: head.start()] + " " + page[end.end() if end else at :]


def _end_of(element: str, page: str, at: int) -> int:
    end = re.compile(rf"</{element}\s*>", re.IGNORECASE).search(page, at)
    return end.end() if end else len(page)


def _title(page: str) -> str | None:
    if not (begin := _TITLE.search(page)):
        return None
    text = page[begin.end() : _end_of("title", page, begin.end())]
    return " ".join(html.unescape(re.sub(r"</title\s*>$", "", text, flags=re.IGNORECASE)).split())


def _read(content: bytes) -> tuple[str, str, bytes]:
    """HTTP headers, page and payload of a response."""
    ends = [(content.find(gap), len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if gap in content]
    at, size = min(ends, default=(len(content), 0))
    payload = content[at + size :]
    named = _CHARSET.search(content[:at]) or _CHARSET.search(payload[:1024])
    try:
        page = payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:  # an unknown character set
        page = payload.decode("utf-8", "replace")
    return content[:at].decode("utf-8", "replace").replace("\r\n", "\n"), page.replace("\r\n", "\n"), payload


def digest(data: bytes) -> str:
    """A SHA-1 digest as WARC headers spell it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DERIVED.split(", ")]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for source, uri, date, content, own_digest in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                head, page, payload = _read(content or b"")
                status, *fields = head.split("\n")
                metadata = {
                    "status": status,
                    "headers": [[k.strip(), v.strip()] for k, _, v in (f.partition(":") for f in fields)],
                    "title": _title(page),
                    "links": [html.unescape("".join(found)) for found in _LINK.findall(page)],
                }
                for kind, form, block in (
                    ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
                    ("conversion", "text/plain; charset=utf-8", plain_text(page)),
                ):
                    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}')}>"
                    data = block.encode()
                    headers = {
                        "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": uri, "WARC-Date": date,
                        "WARC-Payload-Digest": own_digest or digest(payload), "WARC-Block-Digest": digest(data), "Content-Type": form, "Content-Length": len(data),
                    }
                    text = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in headers.items() if v is not None)
                    rows.append((kind, own, source, uri, headers["WARC-Payload-Digest"], headers["WARC-Block-Digest"], text, block))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names)
