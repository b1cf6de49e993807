"""Queries that train and apply models of feedback and reviewer behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from peerlake.models import effort, feedback_level, no_show, profiles, topics
from peerlake.plans.scoring import PREDICTIONS, score_pending_courses
from peerlake.queries.snapshot import Snapshot

# Train/test cutoff: models are trained on earlier terms and tested on this term onwards.
HELD_OUT_FROM = datetime(2024, 9, 1)
# Label cutoff: reviews due after this date may not have been written yet.
OUTCOMES_KNOWN_UNTIL = datetime(2025, 3, 15)


def feedback_level_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the feedback-level model, and return its predictions for held-out terms."""
    snapshot = Snapshot(spark, folder)
    model_path = model_path or snapshot.new_path("model")
    test_predictions, _ = feedback_level.train_and_test(
        snapshot.sources, snapshot.labels, HELD_OUT_FROM, model_path
    )
    return test_predictions


def predict_pending_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Score all pending courses and return the predictions table."""
    snapshot = Snapshot(spark, folder)
    labelled_comments = feedback_level.get_labelled_comments(
        snapshot.sources, snapshot.labels
    )
    model = feedback_level.train(labelled_comments)
    predictions_table = snapshot.new_table(PREDICTIONS)
    score_pending_courses(model, snapshot.copy_targets(), predictions_table)
    return predictions_table.read_or_empty()


def review_no_show_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted no-show risk and the actual outcome for each held-out review."""
    sources = Snapshot(spark, folder).sources
    return no_show.predict_no_show_risk(sources, HELD_OUT_FROM, OUTCOMES_KNOWN_UNTIL)


def reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into four profiles by comment frequency, length and variety."""
    return profiles.cluster_writing_profiles(Snapshot(spark, folder).sources)


def reviewer_effort_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each reviewer's effect on comment length, controlling for the criterion."""
    return effort.estimate_effort_effects(Snapshot(spark, folder).sources)


def comment_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feedback topics, with their top terms and their share in each course."""
    return topics.compute_course_topics(Snapshot(spark, folder).sources)
