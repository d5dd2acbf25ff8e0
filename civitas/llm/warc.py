"""Derived web-archive records: metadata and plain text of archived responses.

Each response record yields a ``metadata`` record with the source's headers, digest and title, and a ``conversion``
record with its visible text.  Both refer to the response by its record id and carry digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_END = b"\r\n"
# Markup whose content is no text, by how it opens, and how each kind closes.
_OPENS = re.compile(r"<(?:(!--)|(script|style|noscript|template)\b)", re.I)
_CLOSES = {kind: re.compile(rf"</{kind}\s*>", re.I) for kind in ("script", "style", "noscript", "template")} | {"!--": re.compile("-->")}
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav"
    r"|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"<[^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;|\Z)")
_TEXT_TYPE = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|xhtml|json|javascript)\b", re.I)
_MARKUP_TYPE = re.compile(r"[^;]*(?:html|xml)", re.I)

DERIVED_SCHEMA = (
    "source_id string, record_id string, warc_type string, target_uri string, warc_date string, "
    "payload_digest string, block_digest string, text string, record binary, error string"
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, named fields in order and the rest of a record or an HTTP message; folded lines are joined."""
    head, _, body = data.partition(_END + _END)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return first, fields, body


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in fields if n.lower() == name.lower()), None)


def build_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A whole record; fields without a value are left out."""
    lines = ["WARC/1.1", *(f"{n}: {v}" for n, v in fields if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + _END + block + _END + _END


def without_chunks(body: bytes) -> bytes:
    """A body sent in chunks, put together; one that is not in chunks, as many archives store them, stays as it is."""
    parts, at = [], 0
    while True:
        end = body.find(_END, at)
        size = _CHUNK_SIZE.match(body, at, max(end, at))
        if size is None:
            return body
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2


def uncompressed(body: bytes, encodings: str) -> bytes | None:
    """A body without the compression that its headers name; None if it is of a kind not known here or broken."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",")]):
        if encoding in ("", "identity"):
            continue
        if encoding not in ("gzip", "x-gzip", "deflate"):
            return None
        for bits in (47, -15):  # with a header of either kind, or none
            try:
                body = zlib.decompressobj(bits).decompress(body)
                break
            except zlib.error:
                continue
        else:
            return None
    return body


def without_hidden(page: str) -> str:
    """A page without comments, scripts and the like, in one pass; what never closes stays."""
    pieces, at, unclosed = [], 0, set()
    for opening in _OPENS.finditer(page):
        kind = (opening[1] or opening[2]).lower()
        if opening.start() < at or kind in unclosed:
            continue
        closing = _CLOSES[kind].search(page, opening.end())
        if closing is None:  # nor does any later one of its kind
            unclosed.add(kind)
            continue
        pieces += [page[at : opening.start()], "\n"]
        at = closing.end()
    return "".join([*pieces, page[at:]])


def html_text(page: str) -> str:
    """Visible text of a page, one line for each block."""
    page = without_hidden(page)
    tags = page.rfind(">") + 1  # no tag ends after this, so none has to be looked for
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:tags])) + page[tags:])
    lines = (line.strip() for line in _SPACES.sub(" ", text).split("\n"))
    return "\n".join(line for line in lines if line)


def _decoded(body: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The records derived from a response, or one row that says why there are none.

    Bodies that are no text, or compressed in a way not known here, yield a metadata record only.
    """
    empty = dict.fromkeys(n.split()[0] for n in DERIVED_SCHEMA.split(", "))
    if not record:
        return [empty | {"error": "empty record"}]
    version, fields, rest = parse_headers(record)
    source = {"source_id": field(fields, "WARC-Record-ID"), "target_uri": field(fields, "WARC-Target-URI")}
    length = field(fields, "Content-Length") or ""
    if not version.startswith("WARC/"):
        return [empty | source | {"error": "no archive record"}]
    if field(fields, "WARC-Type") != "response" or source["source_id"] is None:
        return [empty | source | {"error": "no response with an id"}]
    if not length.isascii() or not length.isdigit() or int(length) > len(rest):
        return [empty | source | {"error": "cut short"}]
    status, headers, payload = parse_headers(rest[: int(length)])
    payload_digest = digest(payload)
    stated = field(fields, "WARC-Payload-Digest")
    body = without_chunks(payload) if "chunked" in (field(headers, "Transfer-Encoding") or "").lower() else payload
    matches = stated == payload_digest or body is not payload and stated == digest(body)
    kind = field(headers, "Content-Type") or "text/html"
    plain = uncompressed(body, field(headers, "Content-Encoding") or "") if _TEXT_TYPE.match(kind) else None
    page = _decoded(plain, kind) if plain is not None else ""
    markup = _MARKUP_TYPE.match(kind) is not None
    title = _TITLE.search(page[: page.lower().rfind("</title") + 7]) if markup else None  # after that, none closes
    about = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers)]
    about += [("source-payload-digest", stated or payload_digest)]
    about += [("digest-matches", str(matches).lower())] if stated else []
    about += [("title", html_text(title[1]).replace("\n", " "))] if title else []
    text = html_text(page) if markup else page
    blocks = {"metadata": ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about).encode("utf-8", "replace"))}
    if plain is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text.encode("utf-8", "replace"))
    out = []
    for kind, (content_type, block) in blocks.items():
        row = source | {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['source_id'] + kind)}>",
            "warc_type": kind,
            "warc_date": field(fields, "WARC-Date"),
            "payload_digest": payload_digest,
            "block_digest": digest(block),
            "text": text if kind == "conversion" else None,
        }
        whole = build_record(
            [
                ("WARC-Type", kind),
                ("WARC-Record-ID", row["record_id"]),
                ("WARC-Refers-To", row["source_id"]),
                ("WARC-Target-URI", row["target_uri"]),
                ("WARC-Date", row["warc_date"]),
                ("WARC-Block-Digest", row["block_digest"]),
                ("Content-Type", content_type),
            ],
            block,
        )
        out.append(empty | row | {"record": whole})
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response in the binary column ``record``; other columns are ignored.

    Returns the derived records whole, in ``record``, with their main fields beside them.  A row that holds no
    complete response with an id gives one row with ``error`` set, so nothing is lost silently.  Images and other
    responses that are no text have a metadata record only.  Record ids depend on the
    source's id, so repeated runs agree, and repeated responses give repeated records.
    """
    types = {"string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in DERIVED_SCHEMA.split(", "))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for value in batch.column("record"):
                rows += derive(value.as_py())
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select("record").mapInArrow(convert, DERIVED_SCHEMA)
