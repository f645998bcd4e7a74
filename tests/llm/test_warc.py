"""Test WARC reading and writing with synthetic pages and archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from pairsync.llm.queries import warc_round_trip
from pairsync.llm.warc import read_warc, resolve_revisits, write_warc
from pairsync.llm.warc_records import decode_records, encode_record, sha1_digest
from tests.llm.support import (
    assert_same_rows,
    create_df,
    generate_prose,
    read_sample_rows,
    write_corpus,
)

FIRST, LAST = (
    encode_record({"WARC-Type": "resource"}, block) for block in (b"first", b"last")
)


def decode_archive(archive):
    return [
        (record.get("payload"), record["error"])
        for record in decode_records(io.BytesIO(archive))
    ]


def test_round_trip_matches_brute_force(spark, samples, tmp_path):
    pages = [
        (903, "c", "same"),
        (901, "a", "same"),
        (901, "a", "same"),
        (None, "b", "same"),
        (904, None, None),
    ]
    pages += [
        (905, "x\r\nWARC-Type: request", ""),
        (906, "é", "😀\r\n\r\nWARC/1.1\r\n"),
        (None, None, "alone"),
    ]
    pages += read_sample_rows(samples, "pages")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original_id,
                None,
            )
        )
    assert_same_rows(
        warc_round_trip(spark, write_corpus(tmp_path, pages=pages)), expected
    )


def test_archives_are_standard_gzip_and_readable_with_or_without_streaming(
    spark, tmp_path
):
    large_html = "x" * (2**24 + 5)
    archive_dir = tmp_path / "web archive"
    pages = create_df(
        spark,
        [
            (1, "a", "ab"),
            (2, "b", "ab"),
            (3, "c", large_html),
            (4, "d", "abc"),
            (5, "e", "abc"),
        ],
        "pages",
    )
    write_warc(pages, str(archive_dir), min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC-Type: response\r\n"),
        content.count(b"WARC-Type: revisit\r\n"),
    ) == (4, 1)
    for streamed in (True, False):
        records = resolve_revisits(
            read_warc(spark, str(archive_dir), streamed=streamed)
        )
        actual = records.selectExpr(
            "fields['warc-target-uri']",
            "md5(coalesce(original.payload, payload))",
            "error",
        )
        expected = zip("abcde", ["ab", "ab", large_html, "abc", "abc"])
        assert_same_rows(
            actual,
            [
                (url, hashlib.md5(html.encode()).hexdigest(), None)
                for url, html in expected
            ],
        )


def test_archives_respect_max_file_size(spark, tmp_path):
    write_warc(
        create_df(
            spark, [(i, "url", generate_prose(60, i)) for i in range(40)], "pages"
        ),
        str(tmp_path),
        None,
        0,
        3000,
    )
    sizes = [path.stat().st_size for path in tmp_path.iterdir()]
    assert len(sizes) > 5 and max(sizes) <= 3000
    assert read_warc(spark, str(tmp_path)).filter("error IS NULL").count() == 40


def test_corrupt_data_and_orphan_revisits_produce_error_rows(spark, tmp_path):
    orphan = encode_record(
        {
            "WARC-Type": "revisit",
            "WARC-Refers-To": "<urn:x>",
            "WARC-Payload-Digest": "sha1:A",
        },
        b"",
    )
    (tmp_path / "crawl.warc.gz").write_bytes(FIRST + b"noise" + orphan)
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    records = resolve_revisits(read_warc(spark, str(tmp_path))).selectExpr(
        "offset", "error IS NOT NULL"
    )
    assert_same_rows(records, [(0, False), (len(FIRST), True), (len(FIRST) + 5, True)])


@pytest.mark.parametrize(
    ("member", "error"),
    [
        (gzip.compress(b"not a record"), "no WARC header"),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n"),
            "does not end",
        ),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nabc\r\n\r\n"),
            "does not end",
        ),
        (
            gzip.compress(gzip.decompress(FIRST).replace(b"first", b"frost")),
            "block digest",
        ),
        (
            encode_record({"WARC-Payload-Digest": sha1_digest(b"other")}, b"abc"),
            "payload digest",
        ),
        (FIRST[:-8] + b"\0\0\0\0" + FIRST[-4:], "data check"),
        (FIRST[:40], ""),
    ],
    ids=[
        "no_header",
        "long_block",
        "short_block",
        "block_digest",
        "payload_digest",
        "checksum",
        "cut_member",
    ],
)
def test_reader_continues_after_corrupt_record(member, error):
    first, corrupt, last = decode_archive(FIRST + member + LAST)
    assert (first, last) == ((b"first", None), (b"last", None)) and error in corrupt[1]


def test_reads_complete_records_from_truncated_file():
    for length in range(1, len(LAST)):
        assert decode_archive(FIRST + LAST[:length]) == [
            (b"first", None),
            (None, "the file ends within a gzip member"),
        ]


def test_parses_format_variants_from_other_writers():
    block = b"HTTP/1.0 200 OK\nA: b\n\nbody"
    record = (
        "WARC/1.0\r\ncontent-type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    ).encode() + block
    assert (
        decode_archive(gzip.compress((record + b"\r\n\r\n") * 2))
        == [(b"body", None)] * 2
    )


def test_records_are_decoded_lazily():
    blocks = [random.Random(size).randbytes(size) for size in (0, 50_000, 3_000_000)]
    stream = io.BytesIO(b"".join(encode_record({}, block) for block in blocks))
    records = decode_records(stream)
    assert [next(records)["payload"] for _ in range(2)] == blocks[
        :2
    ] and stream.tell() < 100_000
    assert next(records)["payload"] == blocks[2]
