"""Test WARC round trips and the normalisation of hand-built archives."""

import gzip
import hashlib
import json
from pathlib import Path

from boutframe.llm import warc
from tests.helpers import to_records, values
from tests.llm.made_up_text import generate_text


def make_warc_record(record_id, block):
    fields = f"warc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nContent-Length: {len(block)}"
    header = f"WARC/1.0\r\n{fields}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_page_id(
    pages_of, tmp_path
):
    large_page, small_page = "é" * 500, "x" * 999
    sources = [
        large_page,
        small_page,
        None,
        large_page,
        small_page,
        "",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        large_page,
        generate_text(300_000, 1),
    ]
    archives_df = warc.write_archives(
        pages_of(sources), str(tmp_path / "one stream"), archive_bytes=2_000
    )
    seekable_df = warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    metadata_df = warc.describe_pages(
        warc.read_records(warc.read_index(seekable_df), split_bytes=500)
    )

    payloads = [(source or "").encode() for source in sources]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 7) if page_id in (0, 3) else ("response", None)),
        )
        for page_id, payload in enumerate(payloads)
    ]
    assert (
        values(
            metadata_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
    assert archives_df.count() > 2


def test_normalise_writes_indexed_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, bytes(range(256)) * 9),
        make_warc_record(2, make_warc_record(9, b"inner")),
    ]
    warc_bytes = b"".join(records)
    files = {
        "stream.warc.gz": gzip.compress(warc_bytes),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
    }
    # The last two files are intentionally corrupt.
    files |= {
        "plain.warc": warc_bytes,
        "cut.warc": warc_bytes[:-20],
        "foreign.warc.gz": gzip.compress(records[0] + b"junk\r\n"),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    report = to_records(
        warc.normalise_archives(archives_df.union(archives_df), str(tmp_path / "out"))
    )
    outcomes = {
        Path(row["source"]).name: (row["records"], row["error"] is None)
        for row in report
    }
    assert outcomes == dict.fromkeys(files, (3, True)) | {
        "cut.warc": (2, False),
        "foreign.warc.gz": (1, False),
    }
    assert len(report) == len(files)
    for row in report:
        path = tmp_path / "out" / Path(row["path"]).name
        index = map(
            json.loads, Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines()
        )
        members = [
            path.read_bytes()[entry["offset"] :][: entry["length"]] for entry in index
        ]
        assert list(map(gzip.decompress, members)) == records[: row["records"]]


def test_empty_input_writes_no_archives(pages_of, tmp_path):
    seekable_df = warc.normalise_archives(
        warc.write_archives(pages_of([]), str(tmp_path / "a")), str(tmp_path / "b")
    )
    assert (
        warc.describe_pages(warc.read_records(warc.read_index(seekable_df))).collect()
        == []
    )
    assert not list(tmp_path.rglob("*.gz"))
