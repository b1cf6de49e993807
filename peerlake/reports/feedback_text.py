"""Reports on the text of peer review comments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    length,
    lit,
    ln,
    row_number,
    sort_array,
    struct,
)

from peerlake.functions.text import has_text, normalise_text
from peerlake.operators import links
from peerlake.operators.ordering import with_preceding_aggregates
from peerlake.operators.rows import with_pushdown_barrier, join_summary
from peerlake.operators.vocabulary import count_words
from peerlake.sources.review_data import Sources
from peerlake.workspace import stage

SUBMISSION_COLUMNS = ["submission_id", "course_id", "prompt_id", "author_id"]
FEEDBACK_ORDER = ["reviewer_id", "criterion_id", "comment_id"]


def _select_feedback(sources: Sources) -> DataFrame:
    non_blank_comments = links.join_linked_reviews(
        sources, sources.comments.filter(has_text("comment"))
    )
    return non_blank_comments.select(*SUBMISSION_COLUMNS, *FEEDBACK_ORDER, "comment")


def _collect_feedback(feedback: DataFrame, *group_columns: str) -> DataFrame:
    return feedback.groupBy(*group_columns).agg(
        count("*").alias("comment_count"),
        sort_array(collect_list(struct(*FEEDBACK_ORDER, "comment"))).alias("feedback"),
    )


def bundle_feedback(sources: Sources) -> DataFrame:
    """Collect all feedback on each submission into one sorted array.

    A submission's feedback must fit in one row. If it might not, use ``paginate_feedback``.
    """
    return _collect_feedback(_select_feedback(sources), *SUBMISSION_COLUMNS)


def paginate_feedback(sources: Sources, page_size: int = 20) -> DataFrame:
    """Collect feedback like ``bundle_feedback``, but in numbered pages to bound the array size."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    numbered = with_preceding_aggregates(
        _select_feedback(sources),
        ["submission_id"],
        FEEDBACK_ORDER,
        before=(F.sum, lit(1)),
    )
    page_no = expr(f"coalesce(before, 0) div {page_size} + 1")
    return _collect_feedback(
        numbered.withColumn("page_no", page_no), *SUBMISSION_COLUMNS, "page_no"
    )


def summarise_lengths_by_criterion(sources: Sources) -> DataFrame:
    """Compute exact comment length statistics for each criterion.

    Percentiles are derived from a histogram, so each window partition holds only one row per
    distinct length, regardless of how many comments the criterion has.
    """
    histogram = (
        sources.comments.filter("comment IS NOT NULL")
        .groupBy("criterion_id", length("comment").cast("long").alias("length"))
        .count()
    )
    criterion_window = Window.partitionBy("criterion_id")
    histogram = histogram.withColumns(
        {
            "up_to": F.sum("count").over(criterion_window.orderBy("length")),
            "total": F.sum("count").over(criterion_window),
        }
    )
    stats = histogram.groupBy("criterion_id").agg(
        expr("sum(count) AS comment_count"),
        expr("sum(length * count) / sum(count) AS mean_length"),
        expr("min(IF(2 * up_to >= total, length, NULL)) AS median_length"),
        expr("min(IF(10 * up_to >= 9 * total, length, NULL)) AS p90_length"),
        expr("max(length) AS max_length"),
    )
    enriched_stats = stats.join(sources.criteria, "criterion_id", "left")
    return enriched_stats.select("criterion_id", "criterion", *stats.columns[1:])


def find_pasted_texts(sources: Sources, min_length: int = 20) -> DataFrame:
    """Find texts a reviewer repeated across submissions in a course, ignoring case and spacing."""
    texts = sources.comments.filter(length("comment") >= min_length).select(
        "review_id",
        "comment_id",
        with_pushdown_barrier(normalise_text("comment").alias("feedback_text")),
    )
    return (
        links.join_linked_reviews(
            sources, texts.filter(length("feedback_text") >= min_length)
        )
        .filter("reviewer_id IS NOT NULL")
        .groupBy("course_id", "reviewer_id", "feedback_text")
        .agg(
            expr("count(DISTINCT submission_id) AS submission_count"),
            expr("count(*) AS comment_count"),
            expr("min(comment_id) AS first_comment_id"),
        )
        .filter("submission_count >= 2")
    )


def find_distinctive_terms(sources: Sources, top_n: int = 10) -> DataFrame:
    """Return each course's top terms by TF-IDF, treating all of its comments as one document."""
    term_counts = stage(
        count_words(sources, "course_id").toDF("course_id", "term", "term_count")
    )

    total_courses = term_counts.agg(count_distinct("course_id")).scalar()
    document_frequencies = term_counts.groupBy("term").agg(
        count("*").alias("course_count")
    )
    tf_idf = col("term_count") * ln(total_courses / col("course_count"))
    # Spark keeps only each task's top rows per course before it shuffles for this window.
    rank_window = Window.partitionBy("course_id").orderBy(
        F.round("score", 6).desc(), "term"
    )
    return (
        join_summary(term_counts, document_frequencies, "term")
        .withColumn("score", tf_idf)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("course_id", "position", "term", "term_count", "course_count", "score")
    )
