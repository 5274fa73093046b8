"""Round-trip tests for WARC archives, using synthetic pages."""

import base64
import datetime
import hashlib
import io
import struct

import pytest
import zstandard

from firmbook.llm.seekable import BundleReader, BundleWriter
from firmbook.llm.warc import read_archive, read_index, restore_pages, write_archive
from firmbook.llm.warc_records import decode_record, encode_record
from firmbook.operators.frames import create_small_dataframe
from tests.llm.support import generate_text, table
from tests.support import collect_by_key

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (i, f"https://example.org/{i}", f"<p>{generate_text(80, i % 45)}")
    for i in range(60)
]


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, tmp_path):
    archive_dir = str(tmp_path / "archive 100% [1]")
    write_archive(
        table(spark, PAGES, SCHEMA), archive_dir, frame_bytes=1500, bundle_bytes=2000
    )

    records = collect_by_key(read_archive(spark, archive_dir))
    for page_id, _, html in PAGES:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id < 45 else ("revisit", page_id - 45)
        )
        assert records[page_id][1:5] == (
            len(html.encode()),
            digest,
            *type_and_reference,
        )
    assert sorted(map(tuple, restore_pages(spark, archive_dir).collect())) == PAGES


def test_record_lookup_reads_only_its_own_frame(spark, tmp_path):
    captured_at = datetime.datetime(2025, 1, 2, tzinfo=datetime.UTC)
    pages_df = table(spark, PAGES, SCHEMA).coalesce(1)
    write_archive(pages_df, str(tmp_path), captured_at, frame_bytes=4000)
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    compressed = bundle_path.read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"2025-01-02T00:00:00Z")
        == len(PAGES)
    )
    frames = {row.frame for row in read_index(spark, str(tmp_path)).collect()}
    assert struct.unpack("<IBI", compressed[-9:]) == (len(frames), 0x80, 0x8F92EAB1)

    # Deliberately corrupt the first frame.
    bundle_path.write_bytes(compressed[:50] + bytes(20) + compressed[70:])
    record_ids_df = create_small_dataframe(
        spark, [("urn:x-page:30",), ("urn:x-page:999",)], "id string"
    )
    (record,) = read_archive(spark, str(tmp_path), record_ids_df).collect()
    assert record.payload.decode() == PAGES[30][2]
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é" * 30_000
    rows = [
        (-1, None, None),
        (1, "", ""),
        (2, "http://a/é b\r\nX: y", warc_like_payload),
        (None, "u", ""),
    ]
    rows += [
        (3, "u", "tiny"),
        (3, "u", "tiny"),
        (4, "u", "tiny"),
        (5, "u", warc_like_payload),
    ]
    write_archive(table(spark, rows, SCHEMA), str(tmp_path), min_revisit_bytes=5)

    records = collect_by_key(read_archive(spark, str(tmp_path)))
    references = {page_id: record.refers_to for page_id, record in records.items()}
    assert references == {-1: None, 1: None, 2: None, 3: None, 4: None, 5: 2}
    assert (records[-1].url, records[-1].payload) == (None, b"")
    assert records[2].url == "http://a/%C3%A9%20b%0D%0AX:%20y"
    assert records[2].payload.decode() == warc_like_payload


def test_empty_input(spark, tmp_path):
    write_archive(table(spark, [], SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_rejects_truncated_bundles_and_modified_payloads():
    record = encode_record(1, None, b"payload", None, "2025-01-02T00:00:00Z")
    writer = BundleWriter(frame_bytes=10)
    writer.add(record)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(writer.finish()[:-1]))
    with pytest.raises(ValueError, match="stated payload"):
        decode_record(record.replace(b"payload", b"PAYLOAD"))
