"""The research extract: comments denormalised with their course, prompt, students and criterion.

The window filters courses, not comments: the extract contains every linked comment of a selected
course, regardless of age. A comment appears once per rubric of its prompt. Until the last step it
is kept as one row with a ``copies`` count, so the duplicates are never shuffled, sorted or counted
individually.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, octet_length

from peerlake.operators import links
from peerlake.operators.ordering import with_global_row_number
from peerlake.operators.rows import (
    join_ids,
    filter_by_courses,
    possible_matches,
    repeat_rows,
)
from peerlake.operators.window import (
    CourseWindow,
    get_active_courses,
    get_latest_deadlines,
)
from peerlake.schemas import WAREHOUSE
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace

EXPORT_ORDER = ["prompt_id", "author", "reviewer", "own_criterion_id", "comment_id"]

# Repeated names compress well on disk, so Spark's size estimate would allow oversized broadcasts.
MAX_BROADCAST_BYTES = 128 << 20
_FIXED_ROW_BYTES = 100


def _join_lookup(df: DataFrame, lookup: DataFrame, role: str) -> DataFrame:
    """Look up ``<role>_id`` and add its text as ``<role>``. Both are null if there is no match."""
    id_col = f"{role}_id"
    joined = df.join(lookup.toDF("_found", role), col(id_col) == col("_found"), "left")
    return joined.drop(id_col).withColumnRenamed("_found", id_col)


def get_reviews_with_copy_counts(
    sources: Sources, courses: DataFrame | None = None
) -> DataFrame:
    """Return linked reviews with their ``copies`` per comment, optionally filtered by course."""
    # Join rubrics first. If the last join were on prompt_id, the prompts would keep that
    # partitioning, and the submissions of a skewed prompt could not be split across tasks.
    prompts = links.with_copy_counts(sources, sources.assignments)
    return links.get_linked_reviews(
        sources, links.get_linked_prompts(sources, courses, prompts)
    )


def materialise_linked_reviews(
    sources: Sources, courses: DataFrame, workspace: Workspace
) -> DataFrame:
    """Stage ``get_reviews_with_copy_counts`` for jobs that count or load the courses repeatedly.

    Pass the result as ``reviews`` to other functions to avoid recomputing the join chain.
    """
    reviews = get_reviews_with_copy_counts(sources, courses)
    required_cols = [name for name in WAREHOUSE.columns if name in reviews.columns]
    return workspace.stage(reviews.select("review_id", *required_cols, "copies"))


def _build_review_context(
    sources: Sources, courses: DataFrame | None = None, reviews: DataFrame | None = None
) -> DataFrame:
    """Return one row per review with the extract columns shared by all its comments."""
    context = (
        get_reviews_with_copy_counts(sources, courses) if reviews is None else reviews
    )
    for role in ("author", "reviewer"):
        context = _join_lookup(context, sources.students, role)
    shared_cols = [name for name in WAREHOUSE.columns if name in context.columns]
    return context.select("review_id", *shared_cols, "copies")


def _join_review_context(
    comments: DataFrame, context: DataFrame, criteria: DataFrame
) -> DataFrame:
    """Join comments to their review context and criterion."""
    df = comments.join(context, "review_id").withColumn(
        "own_criterion_id", col("criterion_id")
    )
    df = _join_lookup(df, criteria, "criterion")
    return df.select(*WAREHOUSE.columns, "own_criterion_id", "copies")


def denormalise_comments(
    sources: Sources, courses: DataFrame | None = None
) -> DataFrame:
    """Return each linked comment with warehouse columns, ``own_criterion_id`` and ``copies``."""
    return _join_review_context(
        sources.comments, _build_review_context(sources, courses), sources.criteria
    )


class StagedReviews:
    """The review context for a set of courses, materialised once.

    A small context can be joined without shuffling comments, and its review id range lets the scan
    skip older ones. For a large context, a Bloom filter prunes comments before the shuffle.
    """

    def __init__(
        self,
        sources: Sources,
        courses: DataFrame,
        workspace: Workspace,
        reviews: DataFrame | None = None,
    ):
        combined_text = concat_ws("", "course", "prompt", "author", "reviewer")
        context, metrics = workspace.stage_and_measure(
            _build_review_context(sources, courses, reviews),
            first=F.min("review_id"),
            last=F.max("review_id"),
            size=F.sum(octet_length(combined_text) + _FIXED_ROW_BYTES),
        )
        self._is_large = (metrics["size"] or 0) > MAX_BROADCAST_BYTES
        self._context = context.hint("merge") if self._is_large else context
        self._ids = context.select("review_id")
        self._in_range = col("review_id").between(metrics["first"], metrics["last"])
        self._criteria = sources.criteria

    def flatten(self, comments: DataFrame) -> DataFrame:
        """Return the comments of these reviews in the ``denormalise_comments`` schema."""
        comments = comments.filter(self._in_range)
        if self._is_large:
            comments = possible_matches(comments, self._ids)
        return _join_review_context(comments, self._context, self._criteria)

    def unmatched(self, comments: DataFrame) -> DataFrame:
        """Return the comments with no matching review, which ``flatten`` drops."""
        return comments.join(self._context, "review_id", "left_anti").select(
            *comments.columns
        )


def get_course_comments(
    sources: Sources,
    courses: DataFrame,
    workspace: Workspace,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Like ``denormalise_comments``, but optimised for a small subset of courses."""
    return StagedReviews(sources, courses, workspace, reviews).flatten(sources.comments)


def flat_rows(comments: DataFrame) -> DataFrame:
    """Explode denormalised comments into warehouse rows, one per rubric copy."""
    return repeat_rows(comments, col("copies")).select(*WAREHOUSE.columns)


def build_indexed_rows(
    comments: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Like ``flat_rows``, with a leading zero-based ``row_index`` in export order."""
    indexed = with_global_row_number(
        comments,
        EXPORT_ORDER,
        "row_index",
        first=0,
        copies=col("copies"),
        workspace=workspace,
    )
    return indexed.select("row_index", *WAREHOUSE.columns)


def count_flat_rows(
    sources: Sources,
    courses: DataFrame,
    *by: str,
    traits: tuple[Column, ...] = (),
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Count the courses' flat rows per ``by`` as ``comment_count``, without reading any text.

    ``by`` names review columns or ``traits``, which are aliased expressions over comment columns.
    """
    reviews = (
        get_reviews_with_copy_counts(sources, courses) if reviews is None else reviews
    )
    counts = links.aggregate_by_review(sources.comments, by=traits).join(
        reviews, "review_id"
    )
    return counts.groupBy(*by).agg(expr("sum(comment_count * copies) AS comment_count"))


def with_row_counts(courses: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``comment_count`` to the courses, defaulting to 0 for those with no rows."""
    return courses.join(counts, "course_id", "left").fillna(0, ["comment_count"])


class Extractor(Protocol):
    """The source interface used by the sync and export jobs."""

    def courses(self, window: CourseWindow) -> DataFrame:
        """Return ``course_id`` and ``course``, one row per course in the window."""

    def counted(self, courses: DataFrame) -> DataFrame:
        """Return the courses with their flat row count as ``comment_count``."""

    def comments(self, courses: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the courses' comments in the ``denormalise_comments`` schema."""


class TableExtractor:
    """The built-in extractor.

    Runs over the same sources can share ``reviews`` from ``materialise_linked_reviews`` and
    per-course ``counts``. Both must cover every course that a run requests.
    """

    def __init__(
        self,
        sources: Sources,
        reviews: DataFrame | None = None,
        counts: DataFrame | None = None,
    ):
        self.sources = sources
        self._reviews = reviews
        self._counts = counts

    def courses(self, window: CourseWindow) -> DataFrame:
        return get_active_courses(self.sources, window).select("course_id", "course")

    def counted(self, courses: DataFrame) -> DataFrame:
        counts = self._counts
        if counts is None:
            counts = count_flat_rows(self.sources, courses, "course_id")
        return with_row_counts(courses, counts)

    def comments(self, courses: DataFrame, workspace: Workspace) -> DataFrame:
        reviews = (
            None if self._reviews is None else filter_by_courses(self._reviews, courses)
        )
        return get_course_comments(self.sources, courses, workspace, reviews)


def build_reusable_extractor(
    sources: Sources, window: CourseWindow, workspace: Workspace
) -> TableExtractor:
    """Precompute the window's linked reviews and row counts for runs over unchanged sources."""
    courses = get_latest_deadlines(sources, window)
    reviews = materialise_linked_reviews(sources, courses, workspace)
    counts = workspace.stage(
        count_flat_rows(sources, courses, "course_id", reviews=reviews)
    )
    return TableExtractor(sources, reviews, counts)


class CachedExtractor:
    """An extractor that stages the given courses' comments once for repeated loads of subsets."""

    def __init__(self, extractor: Extractor, courses: DataFrame, workspace: Workspace):
        self.courses = extractor.courses
        self.counted = extractor.counted
        self._comments = workspace.stage(extractor.comments(courses, workspace))

    def comments(self, courses: DataFrame, workspace: Workspace) -> DataFrame:
        return join_ids(
            self._comments, courses.select("course_id"), "course_id", "left_semi"
        )
