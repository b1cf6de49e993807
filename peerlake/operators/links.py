"""The join chain from a comment to its course: comment > review > submission > prompt > course.

A row is *linked* if every foreign key in its chain resolves. Joins run from the course down, so a
course filter shrinks each step and the comments, by far the largest table, are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit

from peerlake.operators.rows import join_summary
from peerlake.sources.review_data import Sources


def get_linked_prompts(
    sources: Sources, courses: DataFrame | None = None, prompts: DataFrame | None = None
) -> DataFrame:
    """Return the ``prompts`` (default: all assignments) whose course exists, with the course name.

    If ``courses`` is given, restrict the result to those courses.
    """
    prompts = sources.assignments if prompts is None else prompts
    if courses is None:
        return prompts.join(sources.courses, "course_id")
    selected_courses = sources.courses.join(
        courses.select("course_id"), "course_id", "left_semi"
    )
    return join_summary(prompts, selected_courses, "course_id")


def get_linked_reviews(sources: Sources, prompts: DataFrame | None = None) -> DataFrame:
    """Join reviews to their submissions and ``prompts`` (default: all linked prompts)."""
    prompts = get_linked_prompts(sources) if prompts is None else prompts
    return sources.reviews.join(
        sources.submissions.join(prompts, "prompt_id"), "submission_id"
    )


def join_linked_reviews(sources: Sources, df: DataFrame) -> DataFrame:
    """Keep the rows whose ``review_id`` is linked, and add the columns from the join chain.

    Reduce comments to what is needed first, for instance to lengths or to one row per review, so
    that their text is not shuffled.
    """
    return df.join(get_linked_reviews(sources), "review_id")


def aggregate_by_review(
    comments: DataFrame, *aggregates: Column, by: tuple[Column, ...] = ()
) -> DataFrame:
    """Group comments by review and ``by``, computing ``comment_count`` and any ``aggregates``."""
    return comments.groupBy("review_id", *by).agg(
        count("*").alias("comment_count"), *aggregates
    )


def count_rubrics(sources: Sources) -> DataFrame:
    return sources.rubrics.groupBy("prompt_id").agg(count("*").alias("rubric_count"))


def with_copy_counts(sources: Sources, prompts: DataFrame) -> DataFrame:
    """Add ``rubric_count`` and ``copies``: a comment is stored once per rubric, at least once."""
    return prompts.join(count_rubrics(sources), "prompt_id", "left").withColumns(
        {
            "rubric_count": coalesce("rubric_count", lit(0)),
            "copies": coalesce("rubric_count", lit(1)),
        }
    )
