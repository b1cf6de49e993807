"""Model tests against exact solutions and held-out data. All comments built here are synthetic."""

from datetime import datetime, timedelta
from math import log, log1p
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from peerlake.models import feedback_level, no_show, profiles, topics
from peerlake.plans.scoring import PREDICTIONS, score_pending_courses
from peerlake.queries import models
from peerlake.schemas import COMMENT_LABELS, LONG, SYNC_STATE, TIME, WAREHOUSE, struct
from tests.campus import EDGE_CASE_TEXTS, make_simple_campus, make_warehouse_row
from tests.support import (
    collect_multiset,
    collect_dict,
    connect_duckdb,
    frame,
    make_sources,
    collect_tuples,
)

COMMENT_TEMPLATES = {
    1: "I liked the {}.",
    2: "The {} is confusing.",
    3: "Try moving the {}.",
}


def test_label_is_most_frequent_level_with_ties_broken_by_lowest(spark):
    votes = {1: [3, 3, 1], 2: [3, 2], 3: [9, 9, None, 2], 4: [9], 5: [1], 404: [1]}
    labels = [
        (comment_id, "coder", level)
        for comment_id, levels in votes.items()
        for level in levels
    ]
    comments = [(n, None, None, None if n == 5 else "", None) for n in range(1, 7)]
    sources = make_sources(spark, peer_review_comments=comments)
    labelled_df = feedback_level.get_labelled_comments(
        sources, frame(spark, labels, COMMENT_LABELS)
    )
    assert collect_dict(labelled_df, "comment_id", "label") == {1: 3, 2: 2, 3: 2}


@pytest.mark.snapshot
def test_feedback_level_model_beats_majority_baseline_on_later_terms(
    spark, snapshot_folder, tmp_path
):
    model_path = str(tmp_path / "model")
    holdout_pdf = models.feedback_level_model(
        spark, snapshot_folder, model_path
    ).toPandas()
    baseline_accuracy = holdout_pdf.label.value_counts(normalize=True).max()
    assert (
        holdout_pdf.predicted_level == holdout_pdf.label
    ).mean() >= baseline_accuracy + 0.2

    edge_case_df = frame(
        spark,
        [(text,) for text in EDGE_CASE_TEXTS if text is not None],
        "comment string",
    )
    for _, level, confidence in collect_tuples(
        feedback_level.predict(PipelineModel.load(model_path), edge_case_df)
    ):
        assert level in feedback_level.LEVELS and 0 <= confidence <= 1


def test_pending_courses_are_scored_once_and_only_their_flag_changes(spark, targets):
    subjects = ["title", "graph", "ending"] * 5
    examples = [
        (template.format(subject), level)
        for level, template in COMMENT_TEMPLATES.items()
        for subject in subjects
    ]
    model = feedback_level.train(frame(spark, examples, "comment string, label int"))
    warehouse_rows = [
        make_warehouse_row(n, n, COMMENT_TEMPLATES[min(n, 3)].format("thesis"))
        for n in (1, 1, 2, 3, 4)
    ]
    targets.warehouse.append(
        frame(
            spark, [*warehouse_rows, make_warehouse_row(1, 9, " \n")], WAREHOUSE.schema
        )
    )
    state_rows = [
        (1, "A", 5, "2025", False),
        (2, None, 6, "2025", None),
        (3, "C", 7, "2025", True),
    ]
    targets.state.overwrite(frame(spark, state_rows, SYNC_STATE.schema))
    predictions = targets.warehouse.sibling("predictions", PREDICTIONS)

    assert [score_pending_courses(model, targets, predictions) for _ in range(2)] == [
        2,
        0,
    ]
    assert sorted(collect_tuples(predictions.read().drop("comment"))) == [
        (1, 1, 1),
        (2, 2, 2),
    ]
    assert set(collect_multiset(targets.state.read())) == {
        (*row[:4], True) for row in state_rows
    }


def test_effort_effects_match_closed_form_ridge_solution(spark, odd_folder):
    rows = connect_duckdb(odd_folder).sql(
        """SELECT student_id, criterion_id, comment
           FROM peer_review_comments c JOIN peer_reviews r ON r.id = c.peer_review_id
           WHERE student_id IS NOT NULL AND criterion_id IS NOT NULL AND comment IS NOT NULL"""
    )
    rows = [
        ({("reviewer", reviewer_id), ("criterion", criterion_id)}, log1p(len(text)))
        for reviewer_id, criterion_id, text in rows.fetchall()
    ]
    effects = sorted(set().union(*(pair for pair, _ in rows)))
    design = np.array(
        [[effect in pair for effect in effects] for pair, _ in rows], dtype=float
    )
    y = np.array([log_length for _, log_length in rows])
    coefficients = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(effects)), design.T @ (y - y.mean())
    )

    actual = sorted(collect_tuples(models.reviewer_effort_effects(spark, odd_folder)))
    assert [row[:3] for row in actual] == [
        (*e, n) for e, n in zip(effects, design.sum(axis=0))
    ]
    np.testing.assert_allclose(
        [row[3] for row in actual], np.exp(coefficients), rtol=1e-6
    )


def test_review_history_uses_only_data_available_before_due_date(spark):
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(40)]
    reviews = [
        (1, 7, days[0], days[1]),
        (2, 7, days[0], days[20]),
        (3, 7, days[10], days[5]),
    ]
    reviews += [
        (4, 7, days[20], None),
        (5, 7, days[30], days[31]),
        (6, 8, days[30], None),
    ]
    schema = struct(
        review_id=LONG, reviewer_id=LONG, due_utc=TIME, first_comment_utc=TIME
    )
    history_df = no_show.with_review_history(frame(spark, reviews, schema)).orderBy(
        "review_id"
    )
    expected = [(0, 0), (0, 0), (1, 1), (2, 1), (3, 1), (0, 0)]
    assert collect_tuples(history_df.select("written", "missed")) == expected


def test_no_show_risk_ranks_unwritten_reviews_higher_in_later_terms(spark):
    rng = Random(1)
    prompts = [(n, None, None, datetime(2024, n, 1), 0) for n in range(1, 13)]
    reviews = [
        (100 * student_id + n, n, student_id)
        for student_id in range(80)
        for n in range(1, 13)
    ]
    comments = [
        (review_id, review_id, None, None, datetime(2024, month, 3))
        for review_id, month, student_id in reviews
        if rng.random() > (0.7 if student_id < 20 else 0.05)
    ]
    sources = make_sources(
        spark,
        canvas_assignments=[*prompts, (13, None, None, None, 0)],
        canvas_submissions=[(n, n, None) for n in range(1, 14)],
        peer_reviews=[
            *reviews,
            (-1, 10, None),
            (-2, 13, 1),
            (-3, 404, 1),
            (-4, 10, 9999),
        ],
        peer_review_comments=comments,
    )
    risk_pdf = no_show.predict_no_show_risk(
        sources, datetime(2024, 9, 1), datetime(2024, 12, 1)
    ).toPandas()
    assert len(risk_pdf) == 80 * 3 + 1 and risk_pdf.risk.between(0, 1).all()
    risks = risk_pdf.risk.to_numpy()
    is_unwritten = risk_pdf.unwritten.to_numpy()
    unwritten_risks = risks[is_unwritten]
    written_risks = risks[~is_unwritten]
    assert np.greater.outer(unwritten_risks, written_risks).mean() > 0.75


def test_profiles_separate_four_synthetic_writing_styles(spark):
    styles = [(3, 5, True), (40, 5, False), (3, 900, True), (40, 900, True)]
    student_texts = [
        (student_id, f"{n if is_varied else 0}".ljust(length + student_id % 3))
        for student_id in range(60)
        for count, length, is_varied in [styles[student_id % 4]]
        for n in range(count)
    ]
    comments = [
        (n, student_id, None, text, None)
        for n, (student_id, text) in enumerate(student_texts)
    ]
    reviews = [(n, None, n) for n in range(60)]
    sources = make_sources(spark, peer_review_comments=comments, peer_reviews=reviews)
    profiles_df = profiles.cluster_writing_profiles(sources)
    style_profile_pairs = {
        (reviewer_id % 4, profile)
        for reviewer_id, profile in collect_dict(
            profiles_df, "reviewer_id", "profile"
        ).items()
    }
    assert sorted(profile for _, profile in style_profile_pairs) == [0, 1, 2, 3]


def test_computes_features_and_profile_for_single_student(spark):
    comments = [(n, 1, None, text, None) for n, text in enumerate([None, "", "é😀"])]
    sources = make_sources(
        spark, peer_review_comments=comments, peer_reviews=[(1, None, 7)]
    )
    assert collect_tuples(profiles.cluster_writing_profiles(sources)) == [
        pytest.approx((7, log(3), log(3) / 3, 2 / 3, 0))
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(1)
    vocabularies = [
        [stem + letter for letter in "abcdefgh"]
        for stem in ("bio", "law", "art", "geo")
    ]
    tables = make_simple_campus(dict.fromkeys(range(41), 0))
    texts = [
        (
            course_id,
            "Nice work on "
            + " and ".join(rng.choices(vocabularies[course_id % 4], k=6)),
        )
        for course_id in range(40)
        for _ in range(10)
    ]
    texts += [(40, text) for text in EDGE_CASE_TEXTS]
    tables["peer_review_comments"] = [
        (n, key, 1, t, None) for n, (key, t) in enumerate(texts)
    ]

    topics_pdf = topics.compute_course_topics(
        make_sources(spark, **tables), topics=8
    ).toPandas()
    assert topics_pdf.groupby("course_id").share.sum().tolist() == pytest.approx(
        [1] * 41
    )
    for dominant_topic in topics_pdf.loc[
        topics_pdf.groupby("course_id").share.idxmax()[:40]
    ].itertuples():
        assert set(dominant_topic.leading_words.split(", ")) == set(
            vocabularies[dominant_topic.course_id % 4]
        )


def test_every_course_with_words_has_topics_in_small_corpus(spark):
    tables = make_simple_campus(dict.fromkeys(range(5), 100) | {5: 0, 6: 0})
    tables["peer_review_comments"].append((-1, 5, 1, "x" * 80, None))
    topics_pdf = topics.compute_course_topics(
        make_sources(spark, **tables), topics=3, passes=3
    ).toPandas()
    assert topics_pdf.groupby("course_id").share.sum().tolist() == pytest.approx(
        [1] * 6
    )
    assert all("x" * 80 in words for words in topics_pdf.leading_words)


def test_empty_corpus_returns_no_topics(spark):
    assert topics.compute_course_topics(
        make_sources(spark, **make_simple_campus({1: 0}))
    ).isEmpty()
