"""Tests that the registered model queries meet their quality thresholds on the largest snapshot."""

import os
from pathlib import Path

import numpy as np
import pytest

from peerlake.queries import models
from tests.support import connect_duckdb

pytestmark = pytest.mark.snapshot


@pytest.fixture(scope="module")
def folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_pending_course_predictions_meet_accuracy_threshold(spark, folder):
    votes = (
        connect_duckdb(folder)
        .sql("FROM comment_labels WHERE feedback_level BETWEEN 1 AND 3")
        .df()
    )
    labels = votes.groupby("comment_id").feedback_level.agg(
        lambda levels: np.bincount(levels).argmax()
    )
    predictions_pdf = models.predict_pending_courses(spark, folder).toPandas()
    labelled_pdf = predictions_pdf.join(labels, "comment_id", "inner")
    assert (
        len(labelled_pdf) >= 200
        and (labelled_pdf.predicted_level == labelled_pdf.feedback_level).mean() >= 0.6
    )
    assert predictions_pdf.groupby("comment").predicted_level.nunique().max() == 1


def test_no_show_risk_meets_auc_threshold(spark, folder):
    risk_pdf = models.review_no_show_risk(spark, folder).toPandas()
    assert len(risk_pdf) >= 10_000 and risk_pdf.risk.between(0, 1).all()
    positive_ranks = risk_pdf.risk.rank()[risk_pdf.unwritten]
    negative_count = (~risk_pdf.unwritten).sum()
    area_under_roc = (
        positive_ranks.mean() - (len(positive_ranks) + 1) / 2
    ) / negative_count
    assert area_under_roc >= 0.58


def test_reviewer_profiles_form_four_compact_clusters(spark, folder):
    profiles_pdf = models.reviewer_profiles(spark, folder).toPandas()
    points = profiles_pdf[["log_comments", "log_length", "variety"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(profiles_pdf.profile) == {0, 1, 2, 3}
    centroids = np.array(
        [points[profiles_pdf.profile == profile].mean(axis=0) for profile in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles_pdf.profile).mean() >= 0.98
    assert ((points - centroids[profiles_pdf.profile]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


def test_topics_are_distinct_and_shares_sum_to_one_for_courses_with_words(
    spark, folder
):
    courses_with_words = connect_duckdb(folder).sql("""
        SELECT DISTINCT course.id FROM peer_review_comments
        JOIN peer_reviews review ON review.id = peer_review_id
        JOIN canvas_submissions submission ON submission.id = submission_id
        JOIN canvas_assignments prompt ON prompt.id = assignment_id
        JOIN canvas_courses course ON course.id = course_id
        WHERE regexp_matches(comment, '[A-Za-z]{3}')
    """)
    topics_pdf = models.comment_topics(spark, folder).toPandas()
    totals = topics_pdf.groupby("course_id").share.sum().to_dict()
    assert totals == pytest.approx(
        {course_id: 1 for (course_id,) in courses_with_words.fetchall()}
    )
    assert topics_pdf.leading_words.nunique() == topics_pdf.topic.nunique() == 10
