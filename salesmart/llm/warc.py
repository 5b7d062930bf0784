"""Write pages as WARC files and read them back, reassembling segmented records.

I/O uses Spark's built-in text writer and binary file reader, so any Hadoop file system is supported
and a failed task leaves no partial output. A record's segments may span multiple files.
"""

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.functions.expressions import aggregate, literal, with_columns
from salesmart.llm.batches import slice_batches
from salesmart.llm.warc_format import (
    HTTP_HEAD,
    RECORD_END,
    build_chunked_response,
    format_record,
    parse_archive,
    parse_response,
)
from salesmart.operators.combine import union_all
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
ARCHIVE_BYTES = 64 * 1024 * 1024

# The standard WARC profile for a revisit record whose payload is unchanged.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 1024 * 1024

# Maps each column name to the WARC header it is read from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RAW_SCHEMA = pa.schema(
    [
        ("head", pa.struct([(name, pa.string()) for name in ("archive", *_HEADERS)])),
        ("block", pa.binary()),
        ("fault", pa.string()),
    ]
)
_DECODED_SCHEMA = pa.schema(
    [
        _RAW_SCHEMA.field("head"),
        ("segments", pa.int32()),
        ("http_status", pa.int32()),
        ("payload", pa.binary()),
        ("fault", pa.string()),
    ]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads are deduplicated: the row with the largest ID is written as a chunked HTTP response,
    and the others, including exact duplicate rows, as revisit records. The URL breaks ties and null
    IDs sort first. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded. Other columns are ignored. A response larger than
    ``segment_bytes`` is split into continuation records, and each gzipped file holds at most
    ``archive_bytes`` of content blocks. Records are dated ``captured_at``, which defaults to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialise = partial(
        _serialise_records,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    records = _deduplicate_payloads(pages).mapInArrow(serialise, "record binary")
    records.selectExpr("CAST(record AS string)").write.options(
        maxRecordsPerFile=max(archive_bytes // segment_bytes, 1),
        **{"zlib.compress.level": "BEST_SPEED"},
    ).text(folder, compression="gzip", lineSep=RECORD_END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped archives (up to 2 GB each), one row per logical record.

    Continuation records are grouped by origin ID and concatenated in segment order; duplicate
    segments count once. ``payload`` is the dechunked body for an HTTP response, null for a revisit,
    and the content block for any other record.

    Corrupt input is never dropped. Truncated records, records with a missing segment or a total
    length or SHA-1 mismatch, and unparseable bytes are returned with a ``fault`` and no payload.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def read_records(segmented: bool) -> DataFrame:
        return files.mapInArrow(
            partial(_parse_archives, segmented=segmented),
            from_arrow_schema(_RAW_SCHEMA),
        )

    # Read the files twice to avoid shuffling the unsegmented records.
    unsegmented = with_columns(read_records(segmented=False), segments="1")
    logical_records = unsegmented.unionByName(
        _reassemble_segments(read_records(segmented=True))
    )
    decoded = logical_records.mapInArrow(
        _decode_records, from_arrow_schema(_DECODED_SCHEMA)
    )
    decoded = with_columns(
        with_columns(decoded, sha="sha1(payload)"), digest=_hex_to_base32("sha")
    )
    has_digest_mismatch = (
        "head.stated_digest ILIKE 'sha1:%' "
        "AND upper(substr(head.stated_digest, 6)) NOT IN (digest, upper(sha))"
    )
    validated = with_columns(
        decoded, fault=f"if({has_digest_mismatch}, 'wrong payload digest', fault)"
    )
    return validated.selectExpr(
        "head.archive",
        "head.record_id",
        "head.record_type",
        "try_cast(head.page_id AS bigint) AS page_id",
        "head.url",
        "try_cast(head.captured_at AS timestamp) AS captured_at",
        "head.refers_to_id",
        "segments",
        "http_status",
        "if(fault IS NULL, payload, NULL) AS payload",
        "if(fault IS NULL, digest, NULL) AS payload_digest",
        "fault",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the response a revisit refers to, or null."""
    originals = aggregate(
        records.where("record_type = 'response'"),
        ["record_id"],
        original=f"max(struct({', '.join(columns)}))",
    ).withColumnRenamed("record_id", "refers_to_id")
    is_revisit = "record_type <=> 'revisit'"
    revisits = skew_join(
        records.where(is_revisit),
        originals,
        ["refers_to_id"],
        "left",
        spread_by=["record_id"],
    )
    return union_all([records.where(f"NOT {is_revisit}"), revisits])


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return one row per page, with either its ``payload`` or a reference to the ``original``."""
    pages = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "coalesce(CAST(url AS string), 'about:blank') AS url",
        "CAST(coalesce(CAST(html AS string), '') AS binary) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    with_capture_ids = with_columns(
        pages.drop("payload"), capture="monotonically_increasing_id()"
    )
    captures = materialize(with_capture_ids, "captures")
    latest_capture = "max(struct(page_id, url, capture))"
    payload_counts = aggregate(
        captures, ["content"], original=latest_capture, captures="count(*)"
    )
    duplicates = materialize(
        payload_counts.where("captures > 1").drop("captures"), "repeated"
    )

    with_original = skew_join(
        pages, duplicates, ["content"], "left", spread_by=["page_id", "url"]
    )
    originals = with_original.where("(page_id, url) = (original.page_id, original.url)")
    originals = originals.dropDuplicates(["content"])
    digests = originals.selectExpr("content", "original", "sha1(payload) AS sha")
    is_revisit = "capture <> original.capture"
    revisits = skew_join(
        captures, digests, ["content"], "inner", is_revisit, spread_by=["capture"]
    )
    responses = (
        with_original.where("original IS NULL").unionByName(originals).drop("original")
    )
    return union_all(
        [
            with_columns(responses, sha="sha1(payload)"),
            with_columns(revisits, payload="X''"),
        ]
    ).drop("content")


def _serialise_records(
    batches: Iterable[pa.RecordBatch], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload", _BATCH_BYTES):
        records = []
        for page in batch.to_pylist():
            original = page["original"] or page
            response_id = _make_record_id(
                date, page["sha"], original["page_id"], original["url"]
            )
            digest = base64.b32encode(bytes.fromhex(page["sha"])).decode()
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": response_id,
                "WARC-Date": date,
                "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": f"sha1:{digest}",
                "Content-Type": "application/http; msgtype=response",
            }
            if page["original"]:
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Record-ID": _make_record_id(
                        response_id, "revisit", page["capture"]
                    ),
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": response_id,
                }
                records.append(format_record(headers, HTTP_HEAD))
            else:
                block = build_chunked_response(page["payload"], chunk_bytes)
                records.extend(_split_into_segments(headers, block, segment_bytes))
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _split_into_segments(
    headers: dict, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    offsets = range(0, len(block), segment_bytes)
    first_segment_number = 1 if len(offsets) > 1 else None
    yield format_record(
        headers | {"WARC-Segment-Number": first_segment_number}, block[:segment_bytes]
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(
                headers["WARC-Record-ID"], segment_number
            ),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield format_record(
            continuation_headers, block[offset : offset + segment_bytes]
        )


def _make_record_id(*parts: object) -> str:
    """Return a deterministic record ID, so that it is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _parse_archives(
    files: Iterable[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for headers, block, fault in parse_archive(content.as_py()):
                if (_HEADERS["segment"] in headers) != segmented:
                    continue
                header_fields = {
                    column: headers.get(name) for column, name in _HEADERS.items()
                }
                rows.append(
                    {
                        "head": {"archive": path, **header_fields},
                        "block": block,
                        "fault": fault,
                    }
                )
                buffered_bytes += (
                    len(block) + len(path) + sum(map(len, headers.values()))
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RAW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate the segments of each record. Each group holds at most one record's data."""
    keyed_segments = segments.selectExpr(
        "coalesce(head.origin_id, head.record_id, head.archive) AS origin",
        "try_cast(head.segment AS int) AS number",
        "*",
    ).repartition("origin")
    deduplicated = aggregate(
        keyed_segments,
        ["origin", "number", "block"],
        head="min(head)",
        fault="max(fault)",
    )
    grouped = aggregate(
        deduplicated,
        ["origin"],
        head="min(struct(number, head)).head",
        parts="sort_array(collect_list(struct(number, CAST(block AS string) AS bytes)))",
        total_length="max(try_cast(head.total_length AS bigint))",
        fault="max(fault)",
    )
    reassembled = with_columns(
        grouped, block="CAST(array_join(parts.bytes, '') AS binary)"
    )
    fault_expr = """CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
        WHEN total_length IS NULL OR parts.number <> sequence(1, size(parts)) THEN 'missing segment'
        WHEN total_length <> octet_length(block) THEN 'wrong total length' END"""
    return reassembled.selectExpr(
        "head", "block", f"{fault_expr} AS fault", "size(parts) AS segments"
    )


def _decode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "block", _BATCH_BYTES):
        headers, block = batch["head"], batch["block"]
        input_columns = (
            headers.field("record_type"),
            headers.field("content_type"),
            block,
            batch["fault"],
        )
        decoded = zip(
            *map(_decode_block, *(column.to_pylist() for column in input_columns))
        )
        yield pa.record_batch(
            [headers, batch["segments"], *map(list, decoded)], schema=_DECODED_SCHEMA
        )


def _decode_block(
    record_type: str | None, content_type: str | None, block: bytes, fault: str | None
) -> tuple[int | None, bytes | None, str | None]:
    """Return a record's HTTP status, payload and error message."""
    if fault or record_type == "revisit":
        return None, None, fault
    if record_type != "response" or not (content_type or "").lower().startswith(
        "application/http"
    ):
        return None, block, None
    try:
        return *parse_response(block), None
    except ValueError as error:
        return None, None, str(error)


def _hex_to_base32(hex_digest: str) -> str:
    """Build SQL that converts 40 hex digits to RFC 4648 base32, 10 digits per 8 characters."""
    groups = (
        f"lpad(conv(substr({hex_digest}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    alphabets = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return (
        f"translate(concat({', '.join(groups)}), {', '.join(map(literal, alphabets))})"
    )
