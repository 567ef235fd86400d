"""WARC archives round-trip byte for byte, and revisit records resolve to their payloads. All pages are synthetic."""

import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql.functions import md5

from blotter.llm.revisits import (
    archived_pages,
    deduplicated_archives,
    pages_as_responses,
    with_originals,
)
from blotter.llm.warc import (
    CorruptArchiveError,
    parse_records,
    read_archives,
    write_archives,
)
from tests.llm.corpus import make_df, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, sample_dir, to_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_warc_record(record_type, record_number, block, *extra_headers):
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:x:{record_number}>",
        f"warc-date: 202{record_number}-01-01T00:00:00Z",
    ]
    lines = [
        "WARC/1.0",
        *headers,
        "Content-Type: application/http",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def expected_report_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_job_archives_sample_pages(spark):
    expected = [
        expected_report_row(page["page_id"], page["html"])
        for page in read_sample_rows("sf0.01", "pages")
    ]
    assert_rows(
        archived_pages(spark, sample_dir("sf0.01")).select(REPORT_COLUMNS), expected
    )


def test_only_large_duplicates_become_revisits_of_last_page(
    spark, as_if_large, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "<p>\r\n\r\nWARC/1.1\r\n" * 100
    large_duplicates = [
        (page_id, f"http://example.org/{page_id}", large_html)
        for page_id in range(1, 101)
    ]
    edge_cases = [
        (None, None, large_html),
        (200, "http://example.org/\r\nWARC-Type: evil", None),
        (201, "", ""),
    ]
    repeated_rows = [
        (300, "u", small_html),
        (301, "u", small_html),
        (301, "u", small_html),
        (400, "u", warc_like_html),
        (400, "u", warc_like_html),
    ]
    with_conflicting_columns(
        make_df(spark, [*large_duplicates, *edge_cases, *repeated_rows], PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        archived_pages(spark, str(tmp_path), output_dir=f"{tmp_path}/out").select(
            REPORT_COLUMNS
        ),
        [
            *(
                expected_report_row(page_id, large_html, 100)
                for page_id in [None, *range(1, 100)]
            ),
            *(
                expected_report_row(page_id, html)
                for page_id, _, html in [
                    large_duplicates[-1],
                    *edge_cases[1:],
                    *repeated_rows[:4],
                ]
            ),
            expected_report_row(400, warc_like_html, 400),
        ],
    )

    members = []
    for archive in (tmp_path / "out/archives").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            member = zlib.decompressobj(31)
            members.append(member.decompress(remaining))
            remaining = member.unused_data
    assert len({member.split(b"\r\n")[2] for member in members}) == len(members) == 108
    assert sum(large_html.encode() in member for member in members) == 1
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert header.count(b"\r\nWARC-Type:") == 1


def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path):
    rng = random.Random(1)
    newline_payloads = [bytes(rng.choices(b"\r\n", k=size % 12)) for size in range(200)]
    payloads = [
        *newline_payloads,
        bytes(rng.choices(b"\r\n", k=500_000)),
        rng.randbytes(100_000),
        b"\xff" * 2**24,
    ]
    responses_df = pages_as_responses(
        make_df(
            spark,
            [(n, "u", p) for n, p in enumerate(payloads)],
            PAGES_SCHEMA[:-6] + "binary",
        )
    )
    write_archives(responses_df, f"{tmp_path}/out")
    columns = [
        "record_id",
        "payload_digest",
        "other_fields",
        "http_head",
        md5("payload"),
    ]
    assert_rows(
        read_archives(spark, f"{tmp_path}/out").select(columns),
        to_tuples(responses_df.select(columns)),
    )


def test_repoints_existing_revisits_when_original_is_deduplicated(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = b"body " * 300
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}"
    first_records = [
        make_warc_record("request", 0, b"GET /\r\n\r\n", "X-Note: folded\r\n  line"),
        make_warc_record("response", 1, http_header + body),
    ]
    second_records = [
        make_warc_record(
            "revisit", 2, http_header, digest, "WARC-Refers-To: <urn:x:1>"
        ),
        make_warc_record("response", 3, http_header + body),
        make_warc_record(
            "revisit",
            4,
            b"",
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
            "WARC-Refers-To: <urn:x:lost>",
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/first.warc.gz").write_bytes(gzip.compress(b"".join(first_records)))
    (tmp_path / "in/second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )

    totals_df = deduplicated_archives(spark, f"{tmp_path}/in", output_dir=str(tmp_path))
    assert_rows(
        totals_df, [("request", 1, 0), ("response", 1, len(body)), ("revisit", 3, 0)]
    )
    resolved_df = with_originals(
        read_archives(spark, f"{tmp_path}/archives"), "payload"
    )
    assert_rows(
        resolved_df.select(
            "record_id",
            "record_type",
            "refers_to",
            "payload",
            "original.payload",
            "other_fields.value",
        ),
        [
            ("<urn:x:0>", "request", None, b"", None, ["folded line"]),
            ("<urn:x:1>", "revisit", "<urn:x:3>", b"", body, []),
            ("<urn:x:2>", "revisit", "<urn:x:3>", b"", body, []),
            ("<urn:x:3>", "response", None, body, None, []),
            ("<urn:x:4>", "revisit", "<urn:x:lost>", b"", None, []),
        ],
    )


@pytest.mark.parametrize(
    ("cut_at", "added"), [(0, b"<html>"), (-30, b""), (-4, b"more")]
)
def test_corrupt_archive_error_includes_filename(cut_at, added):
    # The corruption is synthetic.
    corrupt_record = make_warc_record("response", 1, b"x" * 50)[:cut_at] + added
    with pytest.raises(CorruptArchiveError, match="broken.warc.gz"):
        list(
            parse_records(
                ("broken.warc.gz", chunk) for chunk in corrupt_record.split(b"\r\n\r\n")
            )
        )


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()
