"""Queries that replay a snapshot's full history through the streaming jobs, with two restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col

from peerlake.operators.records import RECORD_COLUMNS
from peerlake.operators.window import CourseWindow
from peerlake.queries.snapshot import AS_OF, Snapshot
from peerlake.sources.review_data import Sources
from peerlake.streaming import comments, objects
from peerlake.streaming.arrivals import Replay
from peerlake.streaming.feed import CommentFeed
from peerlake.streaming.totals import read_totals


def _build_streaming_sources(snapshot: Snapshot, replay: Replay) -> Sources:
    """Return the sources with the comments table replaced by a stream in arrival order."""
    comment_stream = replay.stream_of(
        snapshot.sources.table("peer_review_comments"), col("id")
    )
    return snapshot.sources.with_tables(peer_review_comments=comment_stream)


def stream_comments_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Append flattened comments from the stream to a table exactly once, and return the table."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    feed = CommentFeed(
        _build_streaming_sources(snapshot, replay),
        CourseWindow(AS_OF),
        snapshot.new_path("table"),
    )
    replay.run(feed.job())
    feed.release()
    return feed.read()


def stream_course_change_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track each active course's running row count and the action the next sync would take."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(comments.COURSE_CHANGES)
    sources = _build_streaming_sources(snapshot, replay)
    replay.run(
        comments.monitor_course_changes(
            sources, snapshot.state, CourseWindow(AS_OF), table
        )
    )
    return read_totals(table)


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per course and event-time hour, including all late-arriving data."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(comments.HOURLY_ACTIVITY)
    replay.run(
        comments.count_by_hour(_build_streaming_sources(snapshot, replay), table)
    )
    return read_totals(table)


def stream_reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each reviewer's streamed comments into sessions."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(comments.SESSION_SLOTS)
    replay.run(
        comments.track_sessions(_build_streaming_sources(snapshot, replay), table)
    )
    return comments.read_sessions(table)


def stream_latest_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest comment per review and criterion, handling out-of-order updates."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(comments.LATEST_COMMENTS)
    replay.run(
        comments.track_latest_comments(
            _build_streaming_sources(snapshot, replay), table
        )
    )
    return read_totals(table)


def stream_review_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track which reviews have been started, even when comments arrive before their review."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(comments.REVIEW_PROGRESS)
    # Replay reviews newest first, so that each stream is sometimes ahead of the other.
    review_stream = replay.stream_of(
        snapshot.sources.table("peer_reviews"), bitwise_not("id")
    )
    sources = _build_streaming_sources(snapshot, replay).with_tables(
        peer_reviews=review_stream
    )
    replay.run(comments.track_review_progress(sources, table))
    return comments.read_review_progress(table)


def stream_bucket_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the records of each course's latest object, regardless of arrival order."""
    snapshot = Snapshot(spark, folder)
    replay = Replay(spark)
    table = snapshot.new_table(objects.INGESTED_RECORDS)
    object_stream = replay.stream_of(snapshot.bucket.rows, F.hash("object_name"))
    replay.run(objects.ingest_objects(object_stream, table))
    return table.read_or_empty().select(*RECORD_COLUMNS)
