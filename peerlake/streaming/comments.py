"""Streaming aggregations over review comments.

Each job takes ``Sources`` with a streaming comments table and returns a writer ready to start.
Static tables are read once, when the job is built, so rebuild the job for each scheduled run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag, struct, when
from pyspark.sql.streaming import DataStreamWriter

from peerlake.operators import extract, links
from peerlake.operators.rows import join_summary
from peerlake.operators.state import classify_courses, get_current_state
from peerlake.operators.window import CourseWindow, get_latest_deadlines
from peerlake.schemas import FLAG, LONG, TEXT, TIME
from peerlake.sources.review_data import Sources
from peerlake.sources.tables import ParquetTable
from peerlake.streaming.totals import maintain_totals, read_totals, totals_spec
from peerlake.workspace import stage

_TIME_RANGE_FIELDS = {"first_comment_utc": TIME, "last_comment_utc": TIME}

COURSE_CHANGES = totals_spec(
    course_id=LONG, comment_count=LONG, last_comment_utc=TIME, action=TEXT
)
HOURLY_ACTIVITY = totals_spec(
    course_id=LONG, hour_start=TIME, comment_count=LONG, char_count=LONG
)
LATEST_COMMENTS = totals_spec(
    peer_review_id=LONG,
    criterion_id=LONG,
    comment_id=LONG,
    comment=TEXT,
    commented_at_utc=TIME,
    versions=LONG,
)
REVIEW_PROGRESS = totals_spec(
    review_id=LONG,
    submission_id=LONG,
    reviewer_id=LONG,
    comment_count=LONG,
    **_TIME_RANGE_FIELDS,
    assigned=FLAG,
)
# Comment activity per time slot, reviewer and review. The slot is the leading column so that a
# micro-batch rewrites only the blocks covering its own time range.
SESSION_SLOTS = totals_spec(
    slot=LONG,
    reviewer_id=LONG,
    review_id=LONG,
    **_TIME_RANGE_FIELDS,
    comment_count=LONG,
)
SESSION_GAP_MINUTES = 30


def _sums(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def _max_aggregates(*column_names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in column_names]


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_comment_utc").alias("first_comment_utc"),
        *_max_aggregates("last_comment_utc"),
    ]


def _to_review_activity(comments_df: DataFrame) -> DataFrame:
    """Map each comment to a partial review aggregate: count 1, equal first and last timestamps."""
    return comments_df.filter("review_id IS NOT NULL").selectExpr(
        "review_id",
        "1L AS comment_count",
        "comment_time_utc AS first_comment_utc",
        "comment_time_utc AS last_comment_utc",
    )


def monitor_course_changes(
    sources: Sources, state_df: DataFrame, window: CourseWindow, table: ParquetTable
) -> DataStreamWriter:
    """Maintain ``COURSE_CHANGES``: the row count and pending sync action for each active course."""
    reviews_df = extract.get_reviews_with_copy_counts(
        sources, get_latest_deadlines(sources, window)
    )
    reviews_df = stage(reviews_df.select("review_id", "course_id", "copies"))
    aggregates = [*_sums("comment_count"), *_max_aggregates("last_comment_utc")]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = (
            batch_df.groupBy("review_id").agg(*aggregates).join(reviews_df, "review_id")
        )
        counts_df = counts_df.withColumn(
            "comment_count", expr("comment_count * copies")
        )
        return counts_df.groupBy("course_id").agg(*aggregates)

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return classify_courses(
            df.groupBy("course_id").agg(*aggregates), get_current_state(state_df)
        )

    return maintain_totals(
        _to_review_activity(sources.comments), table, aggregate_batch, merge_aggregates
    )


def count_by_hour(sources: Sources, table: ParquetTable) -> DataStreamWriter:
    """Maintain ``HOURLY_ACTIVITY``: comment and character counts per course and event-time hour."""
    reviews_df = stage(
        links.get_linked_reviews(sources).select("review_id", "course_id")
    )
    aggregates = _sums("comment_count", "char_count")
    comments_df = sources.comments.filter("comment_time_utc IS NOT NULL").select(
        "review_id",
        F.window("comment_time_utc", "1 hour")["start"].alias("hour_start"),
        expr("1L AS comment_count"),
        expr("coalesce(length(comment), 0) AS char_count"),
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("course_id", "hour_start").agg(*aggregates)

    return maintain_totals(
        comments_df,
        table,
        lambda batch_df: merge_aggregates(batch_df.join(reviews_df, "review_id")),
        merge_aggregates,
    )


def track_latest_comments(sources: Sources, table: ParquetTable) -> DataStreamWriter:
    """Maintain ``LATEST_COMMENTS`` per review and criterion, treating null timestamps as oldest."""
    comments_df = sources.comments.filter(
        "review_id IS NOT NULL AND criterion_id IS NOT NULL"
    )
    comments_df = comments_df.withColumn("versions", expr("1L")).withColumnsRenamed(
        {"review_id": "peer_review_id", "comment_time_utc": "commented_at_utc"}
    )
    key_columns = ["peer_review_id", "criterion_id"]
    latest_comment = F.max(struct("commented_at_utc", "comment_id", "comment")).alias(
        "newest"
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*key_columns).agg(latest_comment, *_sums("versions"))
        return aggregated_df.select(*key_columns, "newest.*", "versions")

    return maintain_totals(comments_df, table, None, merge_aggregates)


def track_review_progress(sources: Sources, table: ParquetTable) -> DataStreamWriter:
    """Maintain ``REVIEW_PROGRESS`` from the review and comment streams.

    A stream-stream join would keep every comment in state indefinitely. Aggregating the union of
    both streams keeps one row per review instead, marked ``assigned`` once the review arrives.
    """
    assigned_df = sources.reviews.selectExpr(
        "*", "true AS assigned", "0L AS comment_count"
    )
    events_df = assigned_df.unionByName(
        _to_review_activity(sources.comments), allowMissingColumns=True
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        review_attributes = _max_aggregates("assigned", "submission_id", "reviewer_id")
        return df.groupBy("review_id").agg(
            *review_attributes, *_sums("comment_count"), *_time_range_aggregates()
        )

    return maintain_totals(events_df, table, None, merge_aggregates)


def read_review_progress(table: ParquetTable) -> DataFrame:
    """Return progress per review, excluding comments whose review has not arrived yet."""
    return read_totals(table).filter("assigned").drop("assigned")


def track_sessions(
    sources: Sources, table: ParquetTable, slot_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain ``SESSION_SLOTS``, from which ``read_sessions`` derives each reviewer's sessions.

    Spark's session windows need a watermark to update a table, and one late comment can merge
    sessions of any length. Comments are therefore aggregated into tumbling windows (slots) no longer
    than the session gap, so a slot never spans two sessions. A micro-batch updates only its own slots.
    """
    reviews_df = sources.reviews.filter("reviewer_id IS NOT NULL").select(
        "review_id", "reviewer_id"
    )
    aggregates = [*_sums("comment_count"), *_time_range_aggregates()]
    elapsed_sql = "(first_comment_utc - TIMESTAMP_NTZ '0001-01-01')"
    slot = expr(f"{elapsed_sql} div INTERVAL {slot_minutes} MINUTES")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        slots_df = (
            batch_df.withColumn("slot", slot)
            .groupBy("slot", "review_id")
            .agg(*aggregates)
        )
        return slots_df.join(reviews_df, "review_id")

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("slot", "reviewer_id", "review_id").agg(*aggregates)

    activity_df = _to_review_activity(
        sources.comments.filter("comment_time_utc IS NOT NULL")
    )
    return maintain_totals(activity_df, table, aggregate_batch, merge_aggregates)


def read_sessions(
    table: ParquetTable, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per reviewer session, splitting on inactivity longer than ``gap_minutes``.

    The gap must be at least the table's slot duration. Each window partition has one row per slot,
    so its size is bounded by elapsed time regardless of comment volume.
    """
    slots_df = read_totals(table)
    first_ts = col("first_comment_utc")
    last_ts = col("last_comment_utc")
    reviewer_window = Window.partitionBy("reviewer_id").orderBy("slot")
    is_same_session = first_ts - lag(last_ts).over(reviewer_window) <= expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    sessions_df = (
        slots_df.groupBy("reviewer_id", "slot")
        .agg(*_time_range_aggregates())
        .withColumn("opens", when(is_same_session, None).otherwise(col("slot")))
        .select(
            "reviewer_id", "slot", F.max("opens").over(reviewer_window).alias("session")
        )
    )
    review_count = count_distinct("review_id").alias("review_count")
    return (
        join_summary(slots_df, sessions_df, ["reviewer_id", "slot"])
        .groupBy("reviewer_id", "session")
        .agg(*_time_range_aggregates(), *_sums("comment_count"), review_count)
        .drop("session")
    )
