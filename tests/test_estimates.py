"""Tests for error bounds on inputs large enough that the sketches are no longer exact."""

from collections import defaultdict
from datetime import date, datetime
from random import Random

import numpy as np
import pytest

from peerlake.queries.research import (
    approx_active_reviewers,
    approx_comment_length_quantiles,
)
from peerlake.reports.estimates import (
    estimate_active_students,
    build_monthly_summaries,
    find_frequent_phrases,
)
from tests.campus import make_simple_campus
from tests.support import make_sources, collect_tuples, write_snapshot


def test_monthly_and_rolling_four_month_active_students_are_within_tolerance(
    spark, tmp_path
):
    rng = Random(1)
    events = [
        (rng.randrange(20_000), rng.choice([1, 2, 3, 6, 11])) for _ in range(40_000)
    ]
    comments = [
        (n, student_id, 1, "", datetime(2024, month, 9))
        for n, (student_id, month) in enumerate(events)
    ]
    august = datetime(2024, 8, 1)
    comments += [
        (-1, 0, 1, "", None),
        (-2, -1, 1, "", august),
        (-3, None, 1, "", august),
    ]
    reviews = [(n, None, n) for n in range(20_000)] + [(-1, None, None)]
    folder = write_snapshot(
        tmp_path, peer_review_comments=comments, peer_reviews=reviews
    )

    actual = {
        row[0]: row[1:]
        for row in collect_tuples(approx_active_reviewers(spark, folder))
    }
    assert set(actual) == {date(2024, month, 1) for _, month in events}
    for month_start, (
        comment_count,
        monthly_estimate,
        rolling_estimate,
    ) in actual.items():
        assert comment_count == sum(month == month_start.month for _, month in events)
        for estimate, months in ((monthly_estimate, 1), (rolling_estimate, 4)):
            exact = len(
                {
                    student_id
                    for student_id, month in events
                    if 0 <= month_start.month - month < months
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_same_month_summaries_merge_without_double_counting_students(spark):
    def build_summary(*student_ids: int):
        comments = [(n, n, 1, "", datetime(2024, 5, 9)) for n in student_ids]
        reviews = [(n, None, n) for n in student_ids]
        sources = make_sources(
            spark, peer_review_comments=comments, peer_reviews=reviews
        )
        return build_monthly_summaries(sources)

    merged_df = estimate_active_students(build_summary(1, 2).union(build_summary(2, 3)))
    assert collect_tuples(merged_df) == [(date(2024, 5, 1), 4, 3, 3)]


def test_length_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(2)
    lengths_by_course = defaultdict(list)
    comments = [
        (-1, 1, 1, None, None),
        (-2, 404, 1, "not linked", None),
        (-3, 3, 1, None, None),
    ]
    for n in range(30_003):
        course_id = 1 + (n < 3)
        length = int(rng.expovariate(1 / 150))
        comments.append((n, course_id, 1, "😀" * length, None))
        lengths_by_course[course_id].append(length)
        lengths_by_course[None].append(length)
    tables = make_simple_campus({1: 0, 2: 0, 3: 0}) | {"peer_review_comments": comments}

    actual = collect_tuples(
        approx_comment_length_quantiles(spark, write_snapshot(tmp_path, **tables))
    )
    assert {row[0]: row[1] for row in actual} == {
        key: len(lengths) for key, lengths in lengths_by_course.items()
    }
    for course_id, _, *estimates in actual:
        lengths = np.array(lengths_by_course[course_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths
            assert (
                (lengths < estimate).mean() - 0.005
                <= quantile
                <= (lengths <= estimate).mean() + 0.005
            )


def test_finds_frequent_phrases_among_many_unique_texts(spark):
    texts = (
        ["Looks good", " looks\tGOOD\n"] * 20
        + ["just too rare"] * 39
        + [None, " "] * 500
    )
    texts += [f"text {n}" for n in range(20_000 - 79)]
    comments = [(n, None, None, text, None) for n, text in enumerate(texts)]
    phrases_df = find_frequent_phrases(
        make_sources(spark, peer_review_comments=comments)
    )
    assert collect_tuples(phrases_df) == [("looks good", 40, 20_000)]
