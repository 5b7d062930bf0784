import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.cross_checks import PAGE_REVISITS
from salesmart.llm.queries import archived_pages
from salesmart.llm.warc import read_warc, resolve_revisits, write_warc
from salesmart.llm.warc_format import build_chunked_response, parse_response
from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_df, sort_rows, generate_text

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, original string"
)

# Synthetic pages; one mimics record and chunk framing, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, "https://a.example/", "é😀漢" * 500),
    (
        2,
        "https://a.example/\r\nWARC-Type: x y",
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (3, None, None),
    (4, "https://b.example/", ""),
    (5, "https://c.example/", generate_text(5, 60_000)),
    (6, "https://d.example/", generate_text(6, 300)),
    (6, "https://d.example/", generate_text(6, 300)),
    (None, "https://e.example/", generate_text(6, 300)),
    (None, None, "alone"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, **headers):
    fields = "".join(f"WARC-{k.replace('_', '-')}: {v}\r\n" for k, v in headers.items())
    header = f"WARC/1.0\r\n{fields}content-type: application/http\r\nContent-Length: {len(block)}"
    return f"{header}\r\n\r\n".encode() + block + b"\r\n\r\n"


def segments(name, message, total=None):
    headers = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        record(message[:20], Type="response", Record_ID=name, Segment_Number=1),
        record(message[20:52], **headers, Segment_Number=2),
        record(
            message[52:],
            **headers,
            Segment_Number=3,
            Segment_Total_Length=total or len(message),
        ),
    ]


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    result = archived_pages(spark, corpus_dir)
    assert_matches_sql(
        result, corpus_dir, PAGE_REVISITS, ["payload_digest", "segments", "fault"]
    )
    pages = (
        spark.read.parquet(f"{corpus_dir}/pages.parquet")
        .join(result, "page_id")
        .collect()
    )
    assert all(page.payload_digest == digest(page.html.encode()) for page in pages)
    assert max(page.segments for page in pages) > 1


def test_edge_case_pages_round_trip_across_files(spark, tmp_path):
    output_dir = tmp_path / "archives"
    size_limits = {"segment_bytes": 700, "chunk_bytes": 101, "archive_bytes": 30_000}
    write_warc(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), str(output_dir), **size_limits
    )
    assert len(list(output_dir.glob("*.gz"))) > 10
    rows = resolve_revisits(
        read_warc(spark, str(output_dir)), "page_id", "payload"
    ).collect()
    actual = sort_rows(
        (row.page_id, bytes((row.original or row).payload)) for row in rows
    )
    assert actual == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    revisits = [
        (row.page_id, row.original.page_id)
        for row in rows
        if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == [(3, 4), (6, 6), (None, 6)]
    assert len({row.record_id for row in rows}) == len(rows)
    assert not any(row.fault for row in rows)


def test_reassembles_external_segments_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    message = (
        b"HTTP/1.1 404 No\r\ntransfer-encoding: Chunked\r\n\r\n"
        b"5;x=1\r\nhello\r\nA\r\n, wide web\r\n0\r\nExpires: never\r\n\r\n"
    )
    valid = segments("good", message)
    gap = segments("gap", message)
    plain_records = [
        valid[2],
        gap[0],
        gap[2],
        *segments("short", message, total=999),
        b"noise\n",
        valid[1],
    ]
    gzip_records = [
        valid[1],
        valid[0],
        *segments("headless", message)[1:],
        *segments("endless", message)[:2],
        *segments("twofold", message),
        segments("twofold", message.upper())[1],
        record(message[:60], Type="response", Record_ID="cut"),
        record(
            message, Type="response", Record_ID="altered", Payload_Digest="sha1:AAAA"
        ),
        record(b"HTTP/1.0 200 OK\n\nplain", Type="response", Record_ID="plain"),
        record(message, Type="response", Record_ID="torn")[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(valid[0])[:30])
    rows = read_warc(spark, str(tmp_path)).collect()
    assert {
        row.record_id: (row.http_status, row.payload) for row in rows if not row.fault
    } == {
        "good": (404, b"hello, wide web"),
        "plain": (200, b"plain"),
    }
    assert sort_rows(
        (row.record_id, row.fault) for row in rows if row.payload is None
    ) == [
        ("altered", "wrong payload digest"),
        ("cut", "bad chunk framing"),
        ("endless", "missing segment"),
        ("gap", "missing segment"),
        ("short", "wrong total length"),
        ("torn", "truncated record"),
        ("twofold", "conflicting segments"),
        (None, "damaged compression"),
        (None, "missing segment"),
        (None, "not a record"),
    ]


@settings(database=None, deadline=None)
@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_response(build_chunked_response(payload, chunk_bytes)) == (
        200,
        payload,
    )


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "archives")
    write_warc(make_df(spark, PAGES_SCHEMA, []), output_dir)
    assert read_warc(spark, output_dir).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_warc(make_df(spark, PAGES_SCHEMA, []), output_dir)
