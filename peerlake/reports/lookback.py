"""Reports on how the lookback window length affects sync volume and missed comments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from peerlake.functions.times import add_calendar_months, time_literal
from peerlake.operators import links
from peerlake.operators.extract import count_flat_rows, with_row_counts
from peerlake.operators.rows import join_summary
from peerlake.operators.window import (
    DEFAULT_MONTHS,
    CourseWindow,
    get_latest_deadlines,
    get_review_deadlines,
)
from peerlake.sources.review_data import Sources


def find_active_periods(
    sources: Sources, first_run: datetime, last_window: CourseWindow
) -> DataFrame:
    """Return the contiguous date ranges in which a daily run would have found each course active.

    Runs span ``first_run`` to ``last_window.as_of``, at the latter's time of day. A course with
    a second period re-entered the window and was appended again.

    Each deadline maps directly to a date range, which avoids enumerating individual runs.
    """
    last_run = last_window.as_of
    months = last_window.months
    time_of_day = last_run - last_run.replace(hour=0, minute=0, second=0, microsecond=0)
    run_at_or_before = to_date(col("due_utc") - time_of_day)
    run_at_or_after = (
        to_date(col("due_utc") - time_of_day - timedelta(microseconds=1)) + 1
    )
    # A window start is clamped to month end when that day does not exist in the month.
    last_active_day = when(
        run_at_or_before == last_day(run_at_or_before),
        last_day(add_months(run_at_or_before, months)),
    ).otherwise(add_months(run_at_or_before, months))

    # At most one row per course and day, which bounds the size of the window partitions below.
    date_ranges = (
        get_review_deadlines(sources)
        .withColumn("first_day", greatest(run_at_or_after, lit(first_run.date())))
        .groupBy("course_id", "first_day")
        .agg(least(F.max(last_active_day), lit(last_run.date())).alias("last_day"))
        .filter("first_day <= last_day")
    )
    window_spec = Window.partitionBy("course_id").orderBy("first_day")
    covered_until = F.max("last_day").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_period_start = coalesce(col("first_day") > covered_until + 1, lit(True))
    return (
        date_ranges.withColumn("opens_spell", is_period_start)
        .withColumn("spell_no", count_if("opens_spell").over(window_spec).cast("int"))
        .groupBy("course_id", "spell_no")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .withColumn("days", datediff("last_day", "first_day") + 1)
    )


def compute_sizes_by_lookback(sources: Sources, max_window: CourseWindow) -> DataFrame:
    """Count the courses and rows a sync would process for each lookback up to ``max_window``."""
    courses = get_latest_deadlines(sources, max_window)
    courses = with_row_counts(courses, count_flat_rows(sources, courses, "course_id"))

    as_of = time_literal(max_window.as_of)
    lookbacks = sequence(lit(1), lit(max_window.months))
    matching_lookbacks = F.filter(
        lookbacks, lambda n: add_calendar_months(as_of, -n) <= col("last_due_utc")
    )
    # Add a placeholder row per lookback so those that match no course still appear in the report.
    placeholder_rows = courses.sparkSession.range(1).select(
        explode(lookbacks).alias("months")
    )
    return (
        courses.select(explode(matching_lookbacks).alias("months"), "comment_count")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(
            "months", add_calendar_months(as_of, -col("months")).alias("window_start")
        )
        .agg(
            expr("count(comment_count) AS course_count"),
            expr("coalesce(sum(comment_count), 0) AS flat_rows"),
            expr("coalesce(max(comment_count), 0) AS largest_course_rows"),
        )
    )


def find_missed_comments(sources: Sources, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Find comments that scheduled syncs miss as their course is permanently outside the window."""
    cutoffs = (
        get_review_deadlines(sources)
        .groupBy("course_id")
        .agg(add_calendar_months(F.max("due_utc"), months).alias("cutoff_utc"))
    )
    prompts = join_summary(
        links.get_linked_prompts(sources), cutoffs, "course_id", "left"
    )
    return (
        sources.comments.join(links.get_linked_reviews(sources, prompts), "review_id")
        .filter("cutoff_utc IS NULL OR comment_time_utc > cutoff_utc")
        .selectExpr(
            "comment_id",
            "course_id",
            "comment_time_utc AS commented_at_utc",
            "cutoff_utc",
        )
    )
