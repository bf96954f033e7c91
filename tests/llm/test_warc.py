"""Test WARC reading and writing. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest

from plyflow.llm.warc import list_pages, read_warc, write_warc
from plyflow.llm.warc_format import CorruptArchiveError, compress_record, read_records
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def listing(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "s" * 99
    huge_html = "h" * (17 << 20)
    pages = [
        (3, large_html, 2),
        (2, large_html, None),
        (2, large_html, None),
        (None, large_html, 2),
        (4, small_html, None),
        (5, small_html, None),
    ]
    pages += [
        (6, None, None),
        (7, "", None),
        (8, FAKE_WARC_RECORD, None),
        (9, huge_html, None),
        (None, "n" * 200, None),
    ]
    url = "x://a/é b\r\nWARC-Type: x"
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, page_id and url, html) for page_id, html, _ in pages],
    )
    write_warc(with_conflicting_columns(pages_df, "record_id"), str(tmp_path / "out"))
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert Counter(collect_sorted_rows(list_pages(records_df))) == Counter(
        listing(*page) for page in pages
    )
    assert set(collect_sorted_rows(records_df, "url", "verified")) == {
        ("", True),
        ("x://a/é%20b%0D%0AWARC-Type:%20x", True),
    }
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "payload"
    ) == [(b"",), (b"",)]


def test_files_are_split_by_size_with_one_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (page_id, f"x://a/{page_id}", generate_text(rng, 200)) for page_id in range(200)
    ]
    write_warc(
        make_df(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(tmp_path / "two words"),
        file_bytes=40_000,
    )
    files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "two words").glob("*.warc.gz")
    }
    assert (
        len(files) > 2
        and sum(
            gzip.decompress(content).count(b"WARC/1.1\r\n")
            for content in files.values()
        )
        == 200
    )
    for streaming_threshold in (0, 1 << 20):
        records = read_warc(
            spark, str(tmp_path / "two words"), streaming_threshold
        ).collect()
        assert (
            sorted((row.page_id, row.url, row.payload.decode()) for row in records)
            == pages
        )
    for row in records:
        member = zlib.decompressobj(31).decompress(
            files[row.file.rpartition("/")[2]][row.offset :]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_truncated_archive_returns_valid_records_and_reports_error(spark, tmp_path):
    valid_record = compress_record({"WARC-Type": "response"}, b"body", 6)
    (tmp_path / "cut.warc.gz").write_bytes(valid_record + valid_record[:-30])
    records_df = read_warc(spark, str(tmp_path))
    expected_error = f"the gzip member at offset {len(valid_record)} is cut short"
    assert collect_sorted_rows(records_df, "payload", "error") == [
        (None, expected_error),
        (b"body", None),
    ]
    with pytest.raises(Exception, match="cut short"):
        list_pages(records_df)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"plain text", "corrupt"),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 2\r\n\r\nbody\r\n\r\n"),
            "doesn't end where",
        ),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nbody\r\n\r\n"),
            "cut short",
        ),
        (gzip.compress(b"WARC/1.0\r\n\r\n"), "no record"),
    ],
    ids=["not gzip", "too long", "too short", "no length"],
)
def test_invalid_framing_raises_corrupt_archive_error(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(read_records(io.BytesIO(content)))


def test_verifies_third_party_digests_with_short_reads():
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(3)

    digest_header = (
        b"warc-block-digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"body").digest())
        + b"\r\n"
    )
    members = [
        gzip.compress(
            b"WARC/1.0\r\n"
            + header
            + b"Content-Length: 4\r\n\r\n"
            + block
            + b"\r\n\r\n"
        )
        for header, block in [
            (digest_header, b"body"),
            (digest_header, b"bodY"),
            (b"", b"body"),
        ]
    ]
    assert [
        record.digests_match()
        for record in read_records(ShortReadStream(b"".join(members)))
    ] == [True, False, None]
