"""Tests for reading and writing WARC archives. All pages and URLs are synthetic test data."""

import base64
import hashlib
import random
import shutil
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from peerlake.llm import seekable, warc
from tests.llm.support import random_text
from tests.support import collect_multiset, frame

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGE_ROWS = [
    *(
        (n, f"https://example.org/{n}", random_text(random.Random(n % 30), 100))
        for n in range(50)
    ),
    (50, None, None),
    (51, "https://example.org/é\r\nPage-ID: 1", ""),
    (52, "https://example.org/a", EMBEDDED_WARC_HEADER),
    (52, "https://example.org/a", EMBEDDED_WARC_HEADER),
    (None, "https://example.org/b", EMBEDDED_WARC_HEADER),
    (None, "https://example.org/c", "alone"),
    (53, "https://example.org/long", "long " * 600_000),
]


def compute_expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    records = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        refers_to = (
            min(matching_ids)
            if matching_ids
            and min(matching_ids) != page_id
            and len(payload) >= min_revisit_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        records[page_id, len(payload), digest, record_type, refers_to] += 1
    return records


def collect_record_metadata(records_df) -> Counter:
    return collect_multiset(
        records_df[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ]
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages") / "the archive"
    pages_df = frame(spark, PAGE_ROWS, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "first": lit(2)}
    )
    warc.write_archive(
        pages_df, str(folder), CAPTURE_TIME, frame_bytes=4000, bundle_bytes=20_000
    )
    return folder


def test_round_trip(spark, archive):
    records_df = warc.read_archive(spark, str(archive))
    assert collect_record_metadata(records_df) == compute_expected_records(PAGE_ROWS)
    records_by_id = {row.record_id: row for row in records_df.collect()}
    payloads = {
        (r.page_id, records_by_id[r.refers_to_record or record_id].payload)
        for record_id, r in records_by_id.items()
    }
    assert payloads == {
        (page_id, (html or "").encode()) for page_id, _, html in PAGE_ROWS
    }


def test_bundles_are_valid_zstandard_and_index_offsets_locate_records(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert (
        len({row.bundle for row in index}) > 1 and max(row.frame for row in index) > 1
    )
    for row in index:
        path = archive / "bundles" / row.bundle
        with pa.OSFile(str(path)) as file:
            frames = [
                seekable.read_frame(file, entry)
                for entry in seekable.read_seek_table(file)
            ]
        with zstandard.open(path, "rb") as stream:
            assert stream.readall() == b"".join(frames)
        header = (
            frames[row.frame][row.offset :]
            .partition(b"\r\n\r\n")[0]
            .decode()
            .split("\r\n")
        )
        assert (
            header[0] == "WARC/1.1" and f"WARC-Record-ID: <{row.record_id}>" in header
        )


def test_fetch_records_reads_only_required_frames(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    requested_df = warc.read_index(spark, str(archive_copy)).filter("frame > 0")
    for path in (archive_copy / "bundles").iterdir():
        # Deliberately corrupt the first frame.
        path.write_bytes(path.read_bytes()[:20] + b"damage" + path.read_bytes()[26:])
    fetched_df = warc.fetch_records(requested_df, str(archive_copy))
    assert collect_multiset(fetched_df["record_id", "page_id"]) == collect_multiset(
        requested_df["record_id", "page_id"]
    )
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(archive_copy)).collect()


def test_ignores_orphaned_bundle_from_failed_task(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    shutil.copy(
        next((archive_copy / "bundles").iterdir()),
        archive_copy / "bundles" / "lost.warc.zst",
    )
    assert warc.read_archive(spark, str(archive_copy)).count() == len(PAGE_ROWS)


@pytest.mark.parametrize("rows", [PAGE_ROWS[:-1], []])
def test_small_payloads_are_never_revisits(spark, tmp_path, rows):
    warc.write_archive(
        frame(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        CAPTURE_TIME,
        min_revisit_bytes=100,
    )
    assert collect_record_metadata(
        warc.read_archive(spark, str(tmp_path))
    ) == compute_expected_records(rows, 100)
