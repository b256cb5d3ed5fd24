"""Parse an HTTP response into its header section and the page's title, text and links."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

# Maximum decompressed size. Larger payloads are skipped and reported as "not_unpacked".
MAX_UNPACKED_BYTES = 256 << 20

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FIELD = re.compile(
    r"^(content-type|content-encoding|transfer-encoding)[ \t]*:(.*)", re.MULTILINE
)
_CHUNK = re.compile(rb"\r?\n?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Every branch can match to the end of a truncated page, which prevents backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title)\b[^>]*>? (?P<inside>.*?) (?:</(?P=raw)\s*>|\Z)
           | [/!?]?(?P<tag>[a-z][a-z0-9]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*) >?
        )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE)
# Inline elements, which do not start a new line in the extracted text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code del em font i ins kbd mark q s samp small span strong sub sup time "
    "u var wbr".split()
)


class Response(NamedTuple):
    """A parsed HTTP response.

    ``head`` holds everything before the payload, decoded as one character per byte. ``problem``
    gives the reason when no text could be extracted.
    """

    head: str
    problem: str | None = None
    text: str | None = None
    title: str | None = None
    links: tuple[str, ...] = ()


def read_response(block: bytes) -> Response:
    """Parse a response: dechunk, decompress and decode the payload, then strip any HTML markup."""
    if not block.startswith(b"HTTP/"):
        return Response("", "not_http")
    head_end = _HEAD_END.search(block)
    head = block[: head_end.end() if head_end else None].decode("latin-1")
    headers = dict(_FIELD.findall(head.lower()))
    payload = block[len(head) :]
    content_type = headers.get("content-type", "text/html")
    if "html" not in content_type and "text/plain" not in content_type:
        return Response(head, "not_text")
    if "chunked" in headers.get("transfer-encoding", ""):
        payload = _decode_chunked(payload)
    if headers.get("content-encoding", "").strip() not in ("", "identity"):
        if (payload := _decompress(payload)) is None:
            return Response(head, "not_unpacked")
    text = _decode(payload, content_type)
    content = _strip_markup(text) if "html" in content_type else [text]
    return Response(head, None, *content)


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the payload unchanged if it has no chunks.

    Some crawlers keep the Transfer-Encoding header but store the payload already dechunked.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK.match(payload, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(payload[chunk_header.end() : position])
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes) -> bytes | None:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(payload, MAX_UNPACKED_BYTES)
        except zlib.error:
            continue
        return None if decompressor.unconsumed_tail else decompressed
    return None


def _decode(payload: bytes, content_type: str) -> str:
    """Decode using the byte order mark, header charset or page charset, in order of precedence."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    if charset and charset[1] != "utf-8" and not payload.startswith(codecs.BOM_UTF8):
        try:
            payload = payload.decode(charset[1], "replace").encode("utf-8", "replace")
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")


def _strip_markup(page: str) -> tuple[str, str | None, tuple[str, ...]]:
    lines, title, links, position = [[]], None, [], 0
    for markup in _MARKUP.finditer(page):
        lines[-1].append(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or markup["raw"] or "").lower()
        if tag == "a" and (href := _HREF.search(markup["attributes"])):
            links.append(_normalize_whitespace(href[href.lastindex]))
        elif tag == "title" and title is None:
            title = _normalize_whitespace(markup["inside"])
        elif tag and tag not in _INLINE_TAGS:
            lines.append([])
    lines[-1].append(page[position:])
    normalized_lines = (
        _normalize_whitespace(line) for line in map("".join, lines) if line
    )
    return "\n".join(filter(None, (title, *normalized_lines))), title, tuple(links)


def _normalize_whitespace(text: str) -> str:
    try:
        text = html.unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        pass
    return " ".join(text.split())
