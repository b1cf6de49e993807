"""Queries for active courses and their flattened comments."""

from datetime import datetime
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators import extract, window
from peerlake.operators.window import DEFAULT_MONTHS, CourseWindow
from peerlake.queries.snapshot import AS_OF, Snapshot
from peerlake.sources import templates


def active_courses(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Return courses with a peer-review deadline in the lookback window, most recent first."""
    course_window = CourseWindow(as_of, months)
    return window.rank_by_latest_deadline(
        window.get_active_courses(Snapshot(spark, folder).sources, course_window)
    )


def _extract_active_comments(
    spark: SparkSession, folder: str, course_window: CourseWindow
) -> DataFrame:
    sources = Snapshot(spark, folder).sources
    return extract.denormalise_comments(
        sources, window.get_latest_deadlines(sources, course_window)
    )


def review_comments_extract(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Return all comments for active courses, flattened into the 13-column research table."""
    return extract.flat_rows(
        _extract_active_comments(spark, folder, CourseWindow(as_of, months))
    )


def review_comments_ordered(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Return the extract with each row's index in export order."""
    return extract.build_indexed_rows(
        _extract_active_comments(spark, folder, CourseWindow(as_of, months))
    )


def templated_sql_extract(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = 12,
    query_folder: str | Traversable = templates.DEFAULT_FOLDER,
    course_template: str = templates.COURSE_TEMPLATE,
    comments_template: str = templates.COMMENTS_TEMPLATE,
) -> DataFrame:
    """Run the extract from two configurable SQL templates. The lookback defaults to 12 months."""
    course_window = CourseWindow(as_of, months)
    sql_templates = templates.SqlTemplates(
        query_folder, course_template, comments_template
    )
    extractor = templates.TemplateExtractor(
        Snapshot(spark, folder).sources, sql_templates
    )
    return extractor.rows(extractor.courses(course_window))
