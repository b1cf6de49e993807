"""The rolling window that determines which courses a run processes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from peerlake.functions.times import add_calendar_months, time_literal
from peerlake.operators.ordering import with_global_row_number
from peerlake.sources.review_data import Sources

DEFAULT_MONTHS = 4


@dataclass(frozen=True)
class CourseWindow:
    """A lookback of ``months`` calendar months from ``as_of``, in UTC, with inclusive bounds."""

    as_of: datetime
    months: int = DEFAULT_MONTHS

    def __post_init__(self):
        if type(self.months) is not int or self.months < 1:
            raise ValueError(
                f"months must be a whole number of at least 1, not {self.months!r}"
            )

    def contains(self, timestamp: Column) -> Column:
        end = time_literal(self.as_of)
        return timestamp.between(add_calendar_months(end, -self.months), end)


def get_review_deadlines(sources: Sources) -> DataFrame:
    """Return ``course_id`` and ``due_utc`` for peer-review assignments where both are non-null."""
    return sources.assignments.filter(
        "is_deadline AND course_id IS NOT NULL AND due_utc IS NOT NULL"
    ).select("course_id", "due_utc")


def get_latest_deadlines(sources: Sources, window: CourseWindow) -> DataFrame:
    """Return each course's latest review deadline within the window as ``last_due_utc``."""
    deadlines = get_review_deadlines(sources).filter(window.contains(col("due_utc")))
    return deadlines.groupBy("course_id").agg(F.max("due_utc").alias("last_due_utc"))


def get_active_courses(sources: Sources, window: CourseWindow) -> DataFrame:
    """Return the courses in the window with their names, including any without a course row."""
    courses = get_latest_deadlines(sources, window).join(
        sources.courses, "course_id", "left"
    )
    return courses.select("course_id", "course", "last_due_utc")


def rank_by_latest_deadline(courses: DataFrame) -> DataFrame:
    """Add ``position``, ranking active courses from the latest deadline to the earliest."""
    return with_global_row_number(
        courses, [desc("last_due_utc"), "course_id"], "position"
    )
