"""Sync state: read what earlier runs recorded, plan this run, and build the next state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from peerlake.functions.times import format_iso_timestamp
from peerlake.operators.extract import Extractor
from peerlake.operators.window import CourseWindow

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

# If a course has several state rows, the one that sorts last by these columns is current.
STATE_ORDER_COLUMNS = ("course_upload_time", "comment_count", "is_predicted", "course")


def get_current_state(state: DataFrame) -> DataFrame:
    """Return the latest state row for each course as the struct ``recorded``."""
    return state.groupBy("course_id").agg(
        F.max(struct(*STATE_ORDER_COLUMNS)).alias("recorded")
    )


def classify_courses(courses: DataFrame, current_state: DataFrame) -> DataFrame:
    """Add ``recorded`` and ``action`` to courses that have a ``comment_count``.

    Only row counts are compared, so renames and edits are not detected as changes.
    """
    action = (
        when(col("recorded").isNull(), NEW)
        .when(col("recorded.comment_count") == col("comment_count"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return courses.join(current_state, "course_id", "left").withColumn("action", action)


def plan_sync(
    extractor: Extractor, window: CourseWindow, state: DataFrame
) -> DataFrame:
    """Return the courses in the window with their row counts, classified against the state."""
    return classify_courses(
        extractor.counted(extractor.courses(window)), get_current_state(state)
    )


def build_next_state(plan: DataFrame, run_time: datetime) -> DataFrame:
    """Build the state to record after a sync. Unchanged courses keep their existing state row."""
    new_values = {
        "course": col("course"),
        "comment_count": col("comment_count"),
        "course_upload_time": format_iso_timestamp(run_time),
        "is_predicted": lit(False),
    }
    is_unchanged = col("action") == UNCHANGED
    state_cols = [
        when(is_unchanged, col("recorded")[name]).otherwise(value).alias(name)
        for name, value in new_values.items()
    ]
    return plan.select("course_id", *state_cols)
