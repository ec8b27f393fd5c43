"""Read, parse, build and write WARC records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatt.llm.batches import split_batches_by_bytes
from tidewatt.sources.tables import get_file_system

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_START = re.compile(rb"WARC/[01]\.\d\d?\r?\n")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_NOT_SPACE = re.compile(rb"\S")
_PADDING = re.compile(rb"\0*")
_BATCH_BYTES, _READ_BYTES = 1 << 23, 1 << 14
_GZIP_LEVEL, _MEMBER_END = 6, b"\0"


class Message(NamedTuple):
    """The structure shared by WARC records and HTTP responses: a first line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split header and body at the first blank line. Folded lines are joined, and lines without a colon skipped."""
        separator = _BLANK_LINE.search(data)
        header, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in parts if colon],
            body,
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )

    def declared_length(self) -> int | None:
        """The ``Content-Length``, if it is a number."""
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def parse_record(data: bytes | None) -> Message | None:
    """Parse a WARC record, with its content block as the body. Return ``None`` if it is invalid or truncated."""
    record = Message.parse(data or b"")
    length = record.declared_length()
    if (
        not record.first_line.startswith("WARC/")
        or length is None
        or length > len(record.body)
    ):
        return None
    return record._replace(body=record.body[:length])


def build_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to ``None`` and adding the block digest and length."""
    all_fields = [
        *fields,
        ("WARC-Block-Digest", sha1_digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in all_fields if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END + block + RECORD_END


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify ``data`` against a hex or base32 ``algorithm:value`` digest. Return ``None`` for an unknown algorithm."""
    label, _, value = (declared_digest or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each into ``file``, ``record_no`` and ``record`` columns.

    Each corrupt segment of a file produces one null or incomplete record. Reading resumes at the next gzip member or
    at the next line that starts a record.
    """
    schema = pa.schema(
        {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
    )

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, n_bytes = [], 0
                for record_no, record in enumerate(
                    split_records(memoryview(content.as_buffer()).cast("B"))
                ):
                    rows.append(
                        {"file": file_path, "record_no": record_no, "record": record}
                    )
                    n_bytes += len(record or b"")
                    if n_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record_no bigint, record binary")


def write_warc(df: DataFrame, record_col: str, output_dir: str) -> None:
    """Write the non-null records in ``record_col`` to a new directory, as one ``.warc.gz`` file per partition.

    Each record is a separate gzip member, as archive tools expect, so it can be read independently from its offset.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "member": pa.array(
                        map(_gzip_without_last_byte, batch["text"].to_pylist()),
                        pa.binary(),
                    )
                }
            )

    records = df.select(col(record_col).alias("text")).dropna()
    members = records.mapInArrow(compress, "member binary")
    members.select(col("member").cast("string")).write.text(
        output_dir, lineSep=_MEMBER_END.decode()
    )
    fs, output_path = get_file_system(df.sparkSession, output_dir)
    for path in (status.getPath() for status in fs.listStatus(output_path)):
        _, target_path = get_file_system(
            df.sparkSession, re.sub(r"\.txt$", ".warc.gz", path.toString())
        )
        if path.getName().endswith(".txt") and not fs.rename(path, target_path):
            raise OSError(f"could not rename {path}")


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero for records under 16 MB. If it is
    non-zero, an empty gzip member is appended first.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (
        member if member.endswith(_MEMBER_END) else member + gzip.compress(b"", mtime=0)
    )[:-1]


def split_records(content: memoryview | bytes) -> Iterator[bytes | None]:
    """Yield the records of one file, as described in :func:`read_warc`. Runs inside a Spark task."""
    gzip_header = (
        _MEMBER_START.search(content) if not _RECORD_START.match(content) else None
    )
    if gzip_header and not _RECORD_START.search(content, 0, gzip_header.start()):
        segments = (
            map(itemgetter(1), group)
            for _, group in groupby(_decompress_segments(content), itemgetter(0))
        )
    else:
        segments = [
            (
                content[start : start + _READ_BYTES]
                for start in range(0, len(content), _READ_BYTES)
            )
        ]
    for chunks in segments:
        yield from _RecordSplitter(chunks)


def _decompress_segments(
    content: memoryview | bytes,
) -> Iterator[tuple[int, bytes | None]]:
    """Decompress a gzipped file into ``(segment_id, chunk)`` pairs.

    A segment ends at corrupt data, yielded as a ``None`` chunk, or where a gzip member starts a new record.
    """
    segment_id, start, is_resyncing = 0, 0, False
    while (start := _PADDING.match(content, start).end()) < len(content):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        offset = start
        is_first_chunk = True
        try:
            while not decompressor.eof:
                if offset >= len(content):
                    raise zlib.error("the file ends within a member")
                chunk = decompressor.decompress(
                    content[
                        offset : (offset := min(offset + _READ_BYTES, len(content)))
                    ]
                )
                if chunk:
                    segment_id += is_first_chunk and (
                        is_resyncing or chunk.startswith(b"WARC/")
                    )
                    is_first_chunk = is_resyncing = False
                    yield segment_id, chunk
            start = offset - len(decompressor.unused_data)
        except zlib.error:
            if not is_resyncing:
                yield segment_id, None
            next_member = _MEMBER_START.search(content, start + 1)
            start, is_resyncing = (
                next_member.start() if next_member else len(content)
            ), True


class _RecordSplitter:
    """Splits a byte stream into records. A declared length is only trusted if it ends on a record boundary."""

    def __init__(self, chunks: Iterator[bytes | None]):
        self.chunks = chunks
        self.held = bytearray()
        self.is_damaged = False

    def __iter__(self) -> Iterator[bytes | None]:
        while first_non_space := self._find(_NOT_SPACE, 0):
            del self.held[: first_non_space.start()]
            if end := self._block_end():
                yield bytes(self.held[:end]) + RECORD_END
            else:
                next_record = self._find(_RECORD_START, 1)
                end = next_record.start() if next_record else len(self.held)
                if next_record or not self.is_damaged:
                    yield (
                        None
                        if parse_record(corrupt_record := bytes(self.held[:end]))
                        else corrupt_record
                    )
            del self.held[:end]
        if self.is_damaged:
            yield None

    def _block_end(self) -> int | None:
        separator = self._find(_BLANK_LINE, 0)
        length = (
            Message.parse(bytes(self.held[: separator.end()])).declared_length()
            if separator
            else None
        )
        if length is None or not self.held.startswith(b"WARC/"):
            return None
        next_non_space = self._find(_NOT_SPACE, end := separator.end() + length)
        if not next_non_space:
            return end if end <= len(self.held) else None
        if len(self.held) < next_non_space.start() + len(b"WARC/"):
            self._read_on()
        is_boundary = self.held.startswith(RECORD_END, end) or self.held.startswith(
            b"WARC/", next_non_space.start()
        )
        return end if is_boundary else None

    def _find(self, pattern: re.Pattern, start: int) -> re.Match | None:
        """Return the first match of a short pattern, buffering more chunks as needed."""
        while not (match := pattern.search(self.held, start)):
            start = max(start, len(self.held) - 16)
            if not self._read_on():
                break
        return match

    def _read_on(self) -> bool:
        chunk = next(self.chunks, b"")
        self.held += chunk or b""
        self.is_damaged |= chunk is None
        return bool(chunk)
