"""Metadata and plain-text records derived from WARC responses.

Each HTTP response gives two WARC records: ``metadata``, with the response's status line,
headers and payload digest, and ``conversion``, with the page's text.  Both refer to the
response by its record id, and the metadata names the conversion as its companion.
"""

from __future__ import annotations

import re
from base64 import b32encode
from hashlib import sha1
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.texts import text_function

DERIVED = "source_digest string, fields string, fields_digest string, text string, text_digest string"

_LINE = "\r\n"
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|title)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_TITLE = re.compile(r"<title\b", re.IGNORECASE)
_TITLE_END = re.compile(r"</title\s*>", re.IGNORECASE)
_REST = r"""(?:(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>|[^<>]*+>)"""  # of a tag, whose quotes may hold ">"
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
                    r"pre|section|table|td|th|tr|ul)\b" + _REST, re.IGNORECASE)
_TAG = re.compile("<[/!?a-zA-Z]" + _REST)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def page_text(html: str) -> str:
    """What a reader sees of a page: a line for each block, with single spaces."""
    text = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", html.replace("\n", " "))))
    return "\n".join(" ".join(line.split()) for line in unescape(text).split("\n") if line.strip())


def page_title(html: str) -> str:
    """The text of a page's first title, or nothing if no end follows it."""
    if (tag := _TITLE.search(html)) and (start := html.find(">", tag.end()) + 1) and (end := _TITLE_END.search(html, start)):
        return " ".join(unescape(html[start:end.start()]).split())
    return ""


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def _decoded(body: bytes, head: bytes) -> str:
    named = _CHARSET.search(head) or _CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derive(response: bytes) -> tuple[str, ...]:
    head, found, body = response.partition(b"\r\n\r\n")
    if not found:
        head, body = b"", response
    status, *headers = head.decode("latin-1").split(_LINE)
    html = _decoded(body, head)
    fields = [f"http-status: {status}", *(f"http-header: {line}" for line in headers), f"payload-digest: {_digest(body)}",
              f"title: {page_title(html)}"]
    block = _LINE.join(fields) + _LINE
    text = page_text(html)
    return _digest(body), block, _digest(block.encode()), text, _digest(text.encode())


def _identifier(source: Column, kind: str) -> Column:
    """The same id for the same source and kind each time, so that a repeated run adds no new ones."""
    h = F.md5(F.concat_ws("|", source, F.lit(kind)).cast("binary"))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows, ``metadata`` and ``conversion``, for each row of ``responses``.

    ``responses`` have ``record_id``, ``target_uri``, ``date`` (strings as in their WARC
    headers) and ``response`` (binary: status line, headers, empty line, decoded body).  All
    its other columns are kept, unless they have the name of a new one.  A response without
    an empty line is all body; a null one is empty.  Records keep their response's date.
    """
    made = text_function(lambda: _derive, DERIVED)(F.col("response"))
    own = ["warc_type", "refers_to", "concurrent_to", "content_type", "block", "block_digest", "source_digest"]
    kept = [c for c in responses.columns if c not in ("response", "record_id", *own)]
    rows = responses.select(*kept, F.col("record_id").alias("refers_to"), made.alias("source_digest"))
    d, text_id = F.col("source_digest"), _identifier(F.col("refers_to"), "conversion")
    none = F.lit(None).cast("string")

    def record(kind: str, record_id: Column, companion: Column, content: str, block: Column, digest: Column) -> Column:
        return F.struct(F.lit(kind).alias("warc_type"), record_id.alias("record_id"), companion.alias("concurrent_to"),
                        F.lit(content).alias("content_type"), block.alias("block"), digest.alias("block_digest"),
                        d["source_digest"].alias("source_digest"))

    both = F.array(record("metadata", _identifier(F.col("refers_to"), "metadata"), text_id, "application/warc-fields",
                          d["fields"], d["fields_digest"]),
                   record("conversion", text_id, none, "text/plain; charset=utf-8", d["text"], d["text_digest"]))
    return rows.select(*kept, "refers_to", F.explode(both).alias("block")).select(*kept, "refers_to", "block.*")


def serialized(records: DataFrame) -> DataFrame:
    """One column, ``record``: each derived record as it stands in a WARC file, but for the last line end."""

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))

    lines = [F.lit("WARC/1.1"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("record_id")),
             header("WARC-Date", F.col("date")), header("WARC-Refers-To", F.col("refers_to")),
             header("WARC-Concurrent-To", F.col("concurrent_to")), header("WARC-Target-URI", F.col("target_uri")),
             header("WARC-Block-Digest", F.col("block_digest")), header("Content-Type", F.col("content_type")),
             header("Content-Length", F.octet_length("block").cast("string"))]
    return records.select(F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2), F.col("block"), F.lit(_LINE)).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    serialized(records).write.option("lineSep", _LINE).option("compression", "gzip").text(path)
