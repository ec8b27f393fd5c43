"""Tests that derived WARC records reference their source and round-trip through files. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib
from email.parser import BytesHeaderParser
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from tests.llm.corpus import index_by_key, generate_text, with_conflicting_columns
from tests.support import create_df
from tidewatt.llm import warc
from tidewatt.llm.__main__ import main
from tidewatt.llm.derivatives import build_derivatives
from tidewatt.llm.queries import archive_derivatives, read_table
from tidewatt.llm.warc import (
    Message,
    build_record,
    digest_matches,
    parse_record,
    read_warc,
    sha1_digest,
    write_warc,
)
from tidewatt.llm.web_pages import parse_html, read_page

RECORD_SCHEMA = "number bigint, record binary"
HTML = (
    '<!DOCTYPE html><HTML><head><meta name="k" content="a>b"><title>Caf&eacute;</title><style>p{}</style>'
    '<script>var t="</p>";</script></head><body><!-- <p>hidden --><p>One <b>bo</b>ld\n word<br>1 < 2 &amp; 3'
    "<ul><li><A HREF=/a?x=1&amp;y>Link</a></ul><img src='i.png'>"
)
TEXT = "Café\nOne bold word\n1 < 2 & 3\nLink"


def response(
    number: int,
    body: bytes,
    *headers: str,
    kind: str = "response",
    digest: str | None = None,
) -> bytes:
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{number}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", f"https://example.test/{number}"),
        ("WARC-Payload-Digest", digest or sha1_digest(body)),
    ]
    return build_record(
        fields, "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    )


@pytest.fixture(scope="module")
def sources() -> list[bytes | None]:
    compressed = gzip.compress("<p>Ré".encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    headers = [
        "Content-Type: text/html; charset=ISO-8859-1",
        "Transfer-Encoding: chunked",
        "content-encoding: gzip",
    ]
    return [
        response(
            0,
            HTML.encode(),
            "Content-Type: text/html",
            "Set-Cookie: a",
            "Set-Cookie: b",
            "X-Long: one\r\n two",
        ),
        response(1, chunked, *headers),
        response(2, b"\x89PNG\r\n\r\nWARC/1.1\r\n", "Content-Type: image/png"),
        response(3, b"", digest="sha256:" + hashlib.sha256(b"other").hexdigest()),
        response(4, generate_text(4, 200_000).encode(), "Content-Type: text/plain"),
        response(5, b"", kind="request"),
        response(6, HTML.encode())[:-50],
        b"",
        None,
    ]


def test_derivatives_reference_source_and_preserve_headers(spark, sources):
    derived = index_by_key(
        build_derivatives(
            with_conflicting_columns(
                create_df(spark, list(enumerate(sources)), RECORD_SCHEMA)
            )
        ),
        "number",
    )
    statuses = [
        "converted",
        "converted",
        "no_text",
        "converted",
        "converted",
        "not_response",
        *["malformed"] * 3,
    ]
    assert [derived[number].status for number in range(9)] == statuses
    assert [derived[number].digests_valid for number in range(6)] == [
        True,
        True,
        True,
        False,
        True,
        None,
    ]
    texts = [
        parse_record(derived[number].conversion_record).body.decode()
        for number in (0, 1, 3, 4)
    ]
    assert texts == [TEXT, "Ré", "", generate_text(4, 200_000)]
    assert (
        derived[2].conversion_record is None
        and derived[2].metadata_record
        and derived[0].digest == "mine"
    )

    source, metadata, conversion = map(
        parse_record,
        [sources[0], derived[0].metadata_record, derived[0].conversion_record],
    )
    for record, kind in ((metadata, "metadata"), (conversion, "conversion")):
        assert (record.get("WARC-Type"), record.get("WARC-Refers-To")) == (
            kind,
            "<urn:test:0>",
        )
        assert all(
            record.get(name) == source.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert digest_matches(record.get("WARC-Block-Digest"), record.body)
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Long": "one two",
    }
    assert (
        http["Entity-Digest"] == derived[0].payload_digest == sha1_digest(HTML.encode())
    )
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "k", "content": "a>b"}]},
        "Links": [
            {"path": "A@/href", "url": "/a?x=1&y"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_build_derivatives_is_deterministic_and_handles_empty_input(spark, sources):
    first, second = build_derivatives(
        create_df(spark, [(sources[0],)] * 2, "record binary")
    ).collect()
    assert first == second and first.status == "converted"
    assert build_derivatives(create_df(spark, [], RECORD_SCHEMA)).isEmpty()


def test_records_round_trip_through_warc_files(spark, sources, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources[:3]))
    )
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(sources[3:7]))
    (tmp_path / "in" / "torn.warc.gz").write_bytes(gzip.compress(sources[0])[:-60])
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert [row.record for row in sorted(records_df.collect())] == [*sources[:7], None]

    derived_df = build_derivatives(records_df)
    for column in ("metadata_record", "conversion_record"):
        write_warc(derived_df, column, str(tmp_path / column))
        expected = sorted(row[column] for row in derived_df.collect() if row[column])
        assert (
            sorted(
                row.record for row in read_warc(spark, str(tmp_path / column)).collect()
            )
            == expected
        )


def test_cli_derives_linked_archives_from_crawl(spark, sources, tmp_path, capsys):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        sources[0] + response(1, b"", kind="request")
    )
    (tmp_path / "crawl" / "torn.warc.gz").write_bytes(gzip.compress(sources[0])[:-60])
    main(["derive_archives", str(tmp_path / "crawl"), str(tmp_path)])
    index = (
        spark.read.parquet(capsys.readouterr().out.strip())
        .orderBy("file", "record_no")
        .collect()
    )
    assert [row.status for row in index] == ["converted", "not_response", "malformed"]

    archives = (
        read_warc(spark, str(tmp_path / name)).collect()
        for name in ("metadata", "text")
    )
    metadata, text = (parse_record(row.record) for [row] in archives)
    assert [record.get("WARC-Record-ID") for record in (metadata, text)] == [
        index[0].metadata_id,
        index[0].conversion_id,
    ]
    assert (
        metadata.get("WARC-Refers-To") == text.get("WARC-Refers-To") == "<urn:test:0>"
    )
    assert text.body.decode() == TEXT


def test_writes_one_gzip_member_per_record(spark, sources, tmp_path):
    records = [sources[0], response(7, bytes(1 << 24)), None, sources[2]]
    write_warc(
        create_df(spark, list(enumerate(records)), RECORD_SCHEMA).coalesce(1),
        "record",
        str(tmp_path / "out"),
    )
    [file] = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == list(filter(None, records))


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<!--", "<script>", '<a b="', "<a b='\"", "&#9", "<a b= "]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 100_000)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("charset", ["no-such-set", "hex", "idna", "utf-8"])
def test_unusable_charset_uses_fallback_decoding(charset):
    assert (
        read_page(
            Message("", [("Content-Type", f"text/html; charset={charset}")], b"a\xffb")
        ).text
        == "a\ufffdb"
    )


@pytest.mark.parametrize("length", [b"9", b"99999", b"400", b"many"])
@pytest.mark.parametrize("layout", ["plain", "members", "one member", "blocks"])
def test_invalid_content_length_affects_only_one_record(monkeypatch, layout, length):
    monkeypatch.setattr(warc, "_READ_BYTES", 97)
    records = [response(number, HTML.encode()) for number in range(100)]
    corrupted = records.copy()
    corrupted[2] = records[2].replace(
        b"Content-Length: ", b"Content-Length: %s\r\nTrue-Length: " % length
    )
    archive = b"".join(corrupted)
    blocks = [archive[start : start + 1000] for start in range(0, len(archive), 1000)]
    members = {"members": corrupted, "one member": [archive], "blocks": blocks}.get(
        layout
    )
    actual = list(
        warc.split_records(
            b"".join(map(gzip.compress, members)) if members else archive
        )
    )
    assert parse_record(actual.pop(2)) is None and actual == records[:2] + records[3:]


@pytest.mark.parametrize(
    ("number", "place"), [(0, 0), (2, 1), (2, 40), (2, -6), (99, 200)]
)
def test_corrupt_gzip_member_affects_only_one_record(number, place):
    records = [response(i, HTML.encode()) for i in range(100)]
    members = [bytearray(gzip.compress(record)) for record in records]
    members[number][place] ^= 0xFF
    assert list(warc.split_records(b"".join(members) + bytes(9))) == [
        *records[:number],
        None,
        *records[number + 1 :],
    ]


def test_decodes_content_encodings_or_reports_error_status(spark):
    page = HTML.encode()
    cases = [
        ("br", pa.compress(page, "brotli", asbytes=True), "converted"),
        ("zstd", pa.compress(page, "zstd", asbytes=True), "converted"),
        ("deflate", zlib.compress(page, wbits=-15), "converted"),
        ("deflate, gzip", gzip.compress(zlib.compress(page)), "converted"),
        ("gzip", gzip.compress(page + b" "), "too_large"),
        ("br", b"\xff" * 20, "undecodable"),
        ("compress", page, "undecodable"),
    ]
    rows = [
        (i, response(i, body, f"Content-Encoding: {encoding}"))
        for i, (encoding, body, _) in enumerate(cases)
    ]
    derived = sorted(
        build_derivatives(
            create_df(spark, rows, RECORD_SCHEMA), max_inflated_bytes=len(page)
        ).collect()
    )
    assert [row.status for row in derived] == [status for *_, status in cases]
    assert all(row.metadata_record for row in derived)
    assert {
        parse_record(row.conversion_record).body.decode() for row in derived[:4]
    } == {TEXT}


def test_read_page_handles_large_bodies_and_late_charset_declarations():
    fields = [("Content-Type", "text/plain"), ("Content-Encoding", "gzip")]
    assert (
        len(read_page(Message("", fields, gzip.compress(b"a" * (2**28 + 1), 1))).text)
        == 2**28 + 1
    )
    late_charset_html = (
        f"<head><!--{' ' * 5000}--><meta charset=latin-1></head>café".encode("latin-1")
    )
    assert read_page(Message("", [], late_charset_html)).text == "café"


def test_job_matches_stdlib_parsers(spark, data_dir, tmp_path):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data: str) -> None:
            self.text += "" if self.cdata_elem in ("script", "style") else data

    pages = dict(
        read_table(spark, str(data_dir / "sf0.01"), "pages")
        .select("page_id", "html")
        .collect()
    )
    rows = [(number, response(number, html.encode())) for number, html in pages.items()]
    create_df(spark, rows, RECORD_SCHEMA).write.parquet(
        str(tmp_path / "warc_records.parquet")
    )
    derived = index_by_key(archive_derivatives(spark, str(tmp_path)), "number")
    for number, html in pages.items():
        header, _, rest = bytes(derived[number].conversion_record).partition(
            b"\r\n\r\n"
        )
        fields = BytesHeaderParser().parsebytes(header.partition(b"\n")[2])
        block = rest[:-4]
        parser = VisibleTextParser()
        parser.feed(html)
        assert (fields["WARC-Refers-To"], fields["Content-Length"]) == (
            f"<urn:test:{number}>",
            str(len(block)),
        )
        assert (
            base64.b32decode(fields["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )
        assert "".join(block.decode().split()) == "".join(parser.text.split())
