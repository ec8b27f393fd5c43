"""Derive metadata and plain-text records from WARC response records, as in WAT and WET files."""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatt.llm.batches import split_batches_by_bytes
from tidewatt.llm.warc import (
    Message,
    build_record,
    digest_matches,
    parse_record,
    sha1_digest,
)
from tidewatt.llm.web_pages import (
    OversizedBody,
    Page,
    UndecodableBody,
    read_page,
    dechunk_body,
)

DERIVED_SCHEMA = (
    "status string, refers_to string, target_uri string, payload_digest string, digests_valid boolean, "
    "metadata_id string, conversion_id string, metadata_record binary, conversion_record binary"
)


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int | None = None
) -> DataFrame:
    """Build a WARC ``metadata_record`` and ``conversion_record`` from each row's response ``record``.

    Both reference the response's id (``refers_to``) and keep its target URI and date. The conversion record contains
    the page text. The metadata record links to it through ``WARC-Concurrent-To`` and contains, as JSON, all WARC and
    HTTP headers of the source, its digests, and the page title and links. Ids are derived from the source id, so they
    are stable across reruns; a source without an id is identified by its content hash. ``digests_valid`` indicates
    whether the source's declared digests match, and is null if it declares none. ``status`` is one of:

    - ``converted``: both records were built, even if the page is empty
    - ``no_text``: metadata only, because the payload is not HTML or plain text
    - ``undecodable``: metadata only, because the content encoding is corrupt, or not gzip, deflate, Brotli or Zstandard
    - ``too_large``: metadata only, because the payload inflates past ``max_inflated_bytes`` (decompression bomb guard)
    - ``not_response``: another record type, from which nothing is derived
    - ``malformed``: null, or not a complete WARC record

    Returns one row per input row, including duplicates, without a shuffle. Other columns pass through unless their
    names collide with output columns. Without ``max_inflated_bytes``, pages of any length are converted in full. Empty
    input produces an empty result.
    """
    schema = StructType.fromDDL(DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches_by_bytes(batches):
            derived_rows = [
                _derive(record, max_inflated_bytes)
                for record in rows["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(derived_rows, arrow_schema).append_column(
                "others", rows["others"]
            )

    passthrough = struct("*").withField("record", lit(0)).alias("others")
    sources = records.drop(*schema.names).select(
        coalesce("record", lit(b"")).alias("text"), passthrough
    )
    derived = sources.mapInArrow(
        derive_batches, StructType([*schema, sources.schema["others"]])
    )
    return derived.select("others.*", *schema.names).drop("record")


def _derive(data: bytes, max_inflated_bytes: int | None) -> dict:
    source = parse_record(data)
    if source is None:
        return {"status": "malformed"}
    source_id = source.get("WARC-Record-ID") or _record_id(
        hashlib.sha256(data).hexdigest(), "response"
    )
    target_uri = source.get("WARC-Target-URI")
    if (source.get("WARC-Type") or "").lower() != "response":
        return {
            "status": "not_response",
            "refers_to": source_id,
            "target_uri": target_uri,
        }

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    page, status = (
        _convert(response, max_inflated_bytes) if is_http else (None, "no_text")
    )
    payload_digest = source.get("WARC-Payload-Digest") or sha1_digest(
        dechunk_body(response)
    )
    metadata_id = _record_id(source_id, "metadata")
    conversion_id = page and _record_id(source_id, "conversion")

    def make_record(
        warc_type: str,
        record_id: str,
        extra_headers: list[tuple[str, str | None]],
        block: str,
    ) -> bytes:
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", source.get("WARC-Date")),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", source_id),
        ]
        return build_record(headers + extra_headers, block.encode())

    metadata_json = json.dumps(
        _build_envelope(source, response, payload_digest, page), ensure_ascii=False
    )
    metadata_headers = [
        ("WARC-Concurrent-To", conversion_id),
        ("Content-Type", "application/json"),
    ]
    conversion_headers = [("Content-Type", "text/plain; charset=utf-8")]
    return {
        "status": status,
        "refers_to": source_id,
        "target_uri": target_uri,
        "payload_digest": payload_digest,
        "digests_valid": _digests_valid(source, response),
        "metadata_id": metadata_id,
        "conversion_id": conversion_id,
        "metadata_record": make_record(
            "metadata", metadata_id, metadata_headers, metadata_json
        ),
        "conversion_record": page
        and make_record("conversion", conversion_id, conversion_headers, page.text),
    }


def _convert(
    response: Message, max_inflated_bytes: int | None
) -> tuple[Page | None, str]:
    try:
        page = read_page(response, max_inflated_bytes)
    except UndecodableBody:
        return None, "undecodable"
    except OversizedBody:
        return None, "too_large"
    return page, "converted" if page else "no_text"


def _record_id(source_id: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"


def _digests_valid(source: Message, response: Message) -> bool | None:
    """Validate the declared block and payload digests.

    Crawlers differ on whether the payload digest covers the transfer encoding, so both forms are accepted.
    """
    payload_digest = source.get("WARC-Payload-Digest")
    results = {
        digest_matches(source.get("WARC-Block-Digest"), source.body),
        digest_matches(payload_digest, response.body)
        or digest_matches(payload_digest, dechunk_body(response)),
    }
    return None if results == {None} else False not in results


def _build_envelope(
    source: Message, response: Message, payload_digest: str, page: Page | None
) -> dict:
    response_metadata = {
        "Response-Message": dict(
            zip(["Version", "Status", "Reason"], response.first_line.split(None, 2))
        ),
        "Headers": _group_fields_by_name(response),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        response_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload = {"HTTP-Response-Metadata": response_metadata}
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": _group_fields_by_name(source),
            "Payload-Metadata": payload,
        }
    }


def _group_fields_by_name(message: Message) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    values_by_name = defaultdict(list)
    for name, value in message.fields:
        values_by_name[name].append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
