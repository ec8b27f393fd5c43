"""Extract the text, title and links of a web page from an HTTP response body."""

import contextlib
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from tidewatt.llm.warc import Message

# The elements that start a new line of text.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr li main nav ol option p pre section table td th title tr ul"
).split()
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed markup extends to the end of the page, as in a browser. This also keeps matching linear-time.
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|[!?][^>]*+>?"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE,
)
_LINE_BREAK_TAGS = frozenset([*_BLOCK_TAGS, *(f"/{name}" for name in _BLOCK_TAGS)])
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_PAGE_CHARSET = re.compile(rf"<meta\b[^<>]*?{_CHARSET.pattern}", re.IGNORECASE)
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_DECOMPRESS_CHUNK_BYTES = 1 << 22
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,12})(?:[ ;][^\n]*)?\r?\n")


class Page(NamedTuple):
    """A parsed page: its visible ``text`` (one line per block element), ``title``, ``metas`` and ``links``."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


class UndecodableBody(ValueError):
    """Raised when a body has an unknown content encoding or corrupt data."""


class OversizedBody(ValueError):
    """Raised when a decompressed body exceeds the caller's size limit."""


def read_page(
    response: Message, max_decompressed_bytes: int | None = None
) -> Page | None:
    """Parse an HTML or plain-text response into a page. Return ``None`` for other media types."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    source = _decode_body(
        _decompress_body(response, max_decompressed_bytes), content_type
    )
    return (
        Page(source, None, [], []) if media_type == "text/plain" else parse_html(source)
    )


def parse_html(source: str) -> Page:
    """Parse HTML in one pass, tolerating malformed nesting. Comments, scripts and styles are excluded from the text."""
    leading_text, *parts = _MARKUP.split(source)
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    for tag, tag_body, text in zip(parts[1::4], parts[2::4], parts[3::4], strict=True):
        name = (tag or "").lower()
        if name in _LINE_BREAK_TAGS:
            lines.append([])
        lines[-1].append(text)
        if name == "title" and title is None:
            title = _normalize_text(text)
        elif name == "meta":
            metas.append(_parse_attributes(tag_body))
        elif tag_body and name in ("a", "link", "img", "iframe"):
            attrs = _parse_attributes(tag_body)
            url_attr = "href" if name in ("a", "link") else "src"
            if url_attr in attrs:
                links.append(
                    {"path": f"{name.upper()}@/{url_attr}", "url": attrs[url_attr]}
                )
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines))),
        title,
        metas,
        links,
    )


def dechunk_body(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed. Some crawlers dechunk it but keep the header."""
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not _CHUNK_HEADER.match(response.body):
        return response.body
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(response.body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(response.body[header.end() : offset])
    return b"".join(chunks)


def _decompress_body(response: Message, max_bytes: int | None) -> bytes:
    body = dechunk_body(response)
    encodings = re.findall(r"[^\s,]+", (response.get("Content-Encoding") or "").lower())
    for encoding in reversed(
        [encoding for encoding in encodings if encoding != "identity"]
    ):
        compressed, body = body, bytearray()
        try:
            for chunk in _decompress_chunks(compressed, encoding):
                body += chunk
                if max_bytes is not None and len(body) > max_bytes:
                    raise OversizedBody(f"more than {max_bytes} bytes")
        except (zlib.error, OSError) as error:
            raise UndecodableBody(encoding) from error
    return body


def _decompress_chunks(compressed: bytes, encoding: str) -> Iterator[bytes]:
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(compressed), _ARROW_CODECS[encoding]
        )
        yield from iter(lambda: stream.read(_DECOMPRESS_CHUNK_BYTES), b"")
    elif encoding in ("gzip", "x-gzip", "deflate"):
        # Servers send deflate data with a gzip header, a zlib header or no header, regardless of the declared encoding.
        magic = int.from_bytes(compressed[:2])
        has_header = magic == 0x1F8B or (magic & 0x0F00 == 0x0800 and magic % 31 == 0)
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof and (
            chunk := decompressor.decompress(compressed, _DECOMPRESS_CHUNK_BYTES)
        ):
            compressed = decompressor.unconsumed_tail
            yield chunk
    else:
        raise UndecodableBody(encoding)


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body using the ``Content-Type`` charset, falling back to the page's meta charset and then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _PAGE_CHARSET.search(
        body.decode("latin-1")
    )
    if charset_match and charset_match[1].lower() != "utf-8":
        with contextlib.suppress(LookupError, UnicodeError):
            body = body.decode(charset_match[1], errors="replace").encode(
                errors="replace"
            )
    return body.decode("utf-8-sig", errors="replace")


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
    with contextlib.suppress(ValueError):
        return html.unescape(text)
    return text


def _parse_attributes(tag_body: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities("".join(values))
        for name, *values in _ATTRIBUTE.findall(tag_body)
    }
