"""Tests for streaming jobs across micro-batches: late rows, early rows and batch retries."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peerlake.errors import PreflightError
from peerlake.operators.window import CourseWindow
from peerlake.schemas import BUCKET_OBJECTS, SOURCE_SCHEMAS
from peerlake.sources.tables import ParquetTable
from peerlake.streaming import comments, objects
from peerlake.streaming.arrivals import read_file_stream, run_available_now
from peerlake.streaming.feed import CommentFeed
from peerlake.streaming.totals import read_totals
from tests.campus import (
    AS_OF,
    TICK,
    flatten,
    make_simple_campus,
    make_warehouse_row,
    tsv_text,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    files_written,
    frame,
    make_sources,
    collect_tuples,
)

NOON = datetime(2025, 2, 1, 12)


class FileStreamSource:
    """An input directory that tests append rows to, and the file stream that reads it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_file_stream(spark, self.folder, schema)

    def drop(self, *rows: tuple) -> None:
        frame(self.spark, rows, self.schema).write.parquet(self.folder, mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "comments", SOURCE_SCHEMAS["peer_review_comments"]
    )


@pytest.fixture
def sources(spark, inbox):
    static_sources = make_sources(spark, **make_simple_campus({1: 0, 2: 0}))
    return static_sources.with_tables(peer_review_comments=inbox.stream)


@pytest.fixture
def table_of(spark, tmp_path):
    return lambda spec: ParquetTable(spark, str(tmp_path / "table"), spec)


@pytest.fixture
def run(tmp_path):
    return lambda job: run_available_now(job, str(tmp_path / "checkpoint"))


def minutes_after_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_comment(
    comment_id: int, commented_at: datetime | None, review_id: int = 1
) -> tuple:
    return (comment_id, review_id, 1, "text", commented_at)


def test_early_comments_are_appended_once_course_is_active_and_review_exists(
    spark, inbox, run, tmp_path
):
    tables = make_simple_campus({1: 2, 2: 2}) | {"rubrics": [(1, 1), (2, 1)]}
    comment_rows = tables["peer_review_comments"]
    expected_rows = flatten(tables)

    def run_feed(as_of: datetime, num_reviews: int) -> Counter:
        static_sources = make_sources(
            spark, **tables | {"peer_reviews": tables["peer_reviews"][:num_reviews]}
        )
        sources = static_sources.with_tables(peer_review_comments=inbox.stream)
        feed = CommentFeed(sources, CourseWindow(as_of), str(tmp_path / "flat"))
        run(feed.job())
        feed.release()
        return collect_multiset(feed.read())

    inbox.drop(comment_rows[0], comment_rows[2])
    assert not run_feed(NOON, num_reviews=1)
    inbox.drop(comment_rows[1], comment_rows[3])
    assert run_feed(AS_OF, num_reviews=1) == Counter(
        row for row in expected_rows if row[1] == 1
    )
    for _ in range(2):
        assert run_feed(AS_OF, num_reviews=2) == Counter(expected_rows)


def test_table_rejects_mismatched_checkpoint(sources, inbox, table_of, tmp_path):
    table = table_of(comments.HOURLY_ACTIVITY)
    feed = CommentFeed(sources, CourseWindow(AS_OF), str(tmp_path / "flat"))
    inbox.drop(make_comment(1, minutes_after_noon(0)))
    for index, job in enumerate([comments.count_by_hour(sources, table), feed.job()]):
        run_available_now(job, f"{tmp_path}/own-{index}")
        with pytest.raises(PreflightError, match="belongs to another checkpoint"):
            run_available_now(job, f"{tmp_path}/other-{index}")
    assert (
        collect_tuples(read_totals(table)) == [(1, NOON, 1, 4)]
        and feed.read().count() == 1
    )


def test_small_batch_write_amplification_stays_bounded_as_table_grows(
    spark, sources, inbox, run, tmp_path
):
    table = ParquetTable(
        spark, str(tmp_path / "table"), comments.SESSION_SLOTS, block_bytes=20_000
    )
    job = comments.track_sessions(sources, table)
    for start, end in ((0, 3000), (3000, 30_000)):
        inbox.drop(
            *[make_comment(n, minutes_after_noon(60 * n)) for n in range(start, end)]
        )
        run(job)
        inbox.drop(make_comment(-end, minutes_after_noon(60 * end - 55)))
        with files_written(tmp_path / "table") as new_files:
            run(job)
        assert sum(pq.read_metadata(path).num_rows for path in new_files) < 1500
        assert comments.read_sessions(table).count() == end


def test_late_comment_merges_two_sessions(sources, inbox, table_of, run):
    table = table_of(comments.SESSION_SLOTS)
    job = comments.track_sessions(sources, table)
    after_gap_ts = minutes_after_noon(120) + TICK
    inbox.drop(
        make_comment(1, minutes_after_noon(0)),
        make_comment(2, minutes_after_noon(60)),
        make_comment(3, minutes_after_noon(90), 2),
        make_comment(4, after_gap_ts),
    )
    run(job)
    assert comments.read_sessions(table).count() == 3

    inbox.drop(
        make_comment(5, minutes_after_noon(30), 2),
        make_comment(6, minutes_after_noon(70)),
        make_comment(7, None),
    )
    run(job)
    sessions = sorted(collect_tuples(comments.read_sessions(table)))
    assert sessions == [
        (2, minutes_after_noon(0), minutes_after_noon(90), 5, 2),
        (2, after_gap_ts, after_gap_ts, 1, 1),
    ]


@pytest.mark.parametrize("failing_batch", [0, 1])
def test_batch_retry_after_post_write_failure_is_idempotent(
    sources, inbox, table_of, run, monkeypatch, failing_batch
):
    table = table_of(comments.HOURLY_ACTIVITY)
    job = comments.count_by_hour(sources, table)
    method_name = ["create", "rewrite"][failing_batch]
    original_write = getattr(table, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made-up fault")

    for batch_id in range(2):
        inbox.drop(make_comment(batch_id, minutes_after_noon(59 - batch_id)))
        if batch_id == failing_batch:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(table, method_name, write_then_fail)
                run(job)
        run(job)
    assert collect_tuples(read_totals(table)) == [(1, NOON, 2, 8)]


def test_review_progress_excludes_comments_until_review_arrives(
    spark, sources, inbox, table_of, run, tmp_path
):
    review_source = FileStreamSource(
        spark, tmp_path / "reviews", SOURCE_SCHEMAS["peer_reviews"]
    )
    table = table_of(comments.REVIEW_PROGRESS)
    job = comments.track_review_progress(
        sources.with_tables(peer_reviews=review_source.stream), table
    )
    inbox.drop(
        make_comment(1, minutes_after_noon(5)),
        make_comment(2, None),
        make_comment(3, minutes_after_noon(0), review_id=404),
    )
    run(job)
    assert comments.read_review_progress(table).isEmpty()

    review_source.drop((1, 7, None), (2, None, 8))
    run(job)
    progress = sorted(collect_tuples(comments.read_review_progress(table)))
    assert progress == [
        (1, 7, None, 2, minutes_after_noon(5), minutes_after_noon(5)),
        (2, None, 8, 0, None, None),
    ]


def test_only_newer_object_version_replaces_course_rows(spark, table_of, run, tmp_path):
    object_source = FileStreamSource(spark, tmp_path / "objects", BUCKET_OBJECTS)
    table = table_of(objects.INGESTED_RECORDS)
    job = objects.ingest_objects(object_source.stream, table)

    def make_object(course_id: int, version: int) -> tuple:
        text = tsv_text([(0, *make_warehouse_row(course_id, version))])
        return (f"{course_id} - v{version}.tsv", None, AS_OF + TICK * version, text)

    object_source.drop(make_object(1, 5), make_object(2, 5), make_object(3, 5))
    run(job)
    object_source.drop(
        make_object(1, 4), make_object(2, 6), (*make_object(3, 6)[:3], "unreadable")
    )
    run(job)
    assert collect_dict(table.read(), "course_id", "comment_id") == {1: 5, 2: 6}
