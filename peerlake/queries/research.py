"""Reports for instructors and researchers on participation, feedback and the review network."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.queries.snapshot import Snapshot
from peerlake.reports import estimates, feedback_text, network, participation


def course_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise peer-review participation per course, including courses with no activity."""
    return participation.summarise_courses(Snapshot(spark, folder).sources)


def prompt_feedback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the submissions per prompt with written feedback from zero, one or several peers."""
    return participation.compute_feedback_coverage(Snapshot(spark, folder).sources)


def review_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each assigned review as empty, partial or complete."""
    return participation.classify_review_completion(Snapshot(spark, folder).sources)


def review_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each written review's completion time relative to its deadline."""
    return participation.compute_review_timeliness(Snapshot(spark, folder).sources)


def reviewer_effort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reviewer's mean comment length across successive prompts of a course."""
    return participation.compute_effort_trend(Snapshot(spark, folder).sources)


def student_feedback_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare feedback given with feedback received, per student and course."""
    return participation.compute_feedback_balance(Snapshot(spark, folder).sources)


def comment_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment volume by course and month, with subtotals and a grand total."""
    return participation.compute_volume_totals(Snapshot(spark, folder).sources)


def submission_feedback_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each submission's feedback into one row with a sorted array of comments."""
    return feedback_text.bundle_feedback(Snapshot(spark, folder).sources)


def submission_feedback_pages(
    spark: SparkSession, folder: str, page_size: int = 20
) -> DataFrame:
    """Paginate each submission's feedback, for cases where it is too large for a single row."""
    return feedback_text.paginate_feedback(Snapshot(spark, folder).sources, page_size)


def criterion_comment_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise comment length per criterion, with exact percentiles."""
    return feedback_text.summarise_lengths_by_criterion(Snapshot(spark, folder).sources)


def pasted_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Find reviewers who paste the same feedback onto different submissions."""
    return feedback_text.find_pasted_texts(Snapshot(spark, folder).sources)


def course_distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms in each course's feedback, ranked by TF-IDF."""
    return feedback_text.find_distinctive_terms(Snapshot(spark, folder).sources)


def reciprocal_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of students who were assigned to review each other."""
    return network.find_reciprocal_pairs(Snapshot(spark, folder).sources)


def review_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each course's review network."""
    return network.find_review_groups(Snapshot(spark, folder).sources)


def feedback_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank students by their PageRank in the feedback network."""
    return network.compute_feedback_pagerank(Snapshot(spark, folder).sources)


def approx_active_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active reviewers per month and over four months from stored sketches."""
    snapshot = Snapshot(spark, folder)
    summary_table = snapshot.new_table(estimates.MONTHLY_SUMMARIES)
    summary_table.create(estimates.build_monthly_summaries(snapshot.sources))
    return estimates.estimate_active_students(summary_table.read())


def approx_comment_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of comment length, per course and overall."""
    return estimates.estimate_length_quantiles(Snapshot(spark, folder).sources)


def approx_stock_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent phrases that each account for at least 0.2% of all comments."""
    return estimates.find_frequent_phrases(Snapshot(spark, folder).sources)
