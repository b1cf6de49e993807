"""Tests that compare each report on a small dataset with hand-computed expected rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import log

import pytest

from peerlake.queries.catalog import QUERIES
from tests.campus import TICK
from tests.support import write_snapshot

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
DUE = datetime(2025, 3, 10, 12)
SPRING = datetime(2024, 5, 31, 12)
# May 31 plus four months, clamped to the last day of September.
CUTOFF = datetime(2024, 9, 30, 12)
MARCH = date(2025, 3, 1)
SEPTEMBER = date(2024, 9, 1)
PASTED = "Please cite the data"
RESPACED = "PLEASE\tcite the data  "
BLANK = " \t\r\n"
OLD = "2025-03-01T00:00:00"
NEW = "2025-03-17T00:00:00"


def make_warehouse_row(
    comment_id: int, text: str, commented_at: datetime | None, review_id: int = 1000
) -> tuple:
    """Build a warehouse row for course 1 whose joined columns match the source tables."""
    reviewer = {1000: ("Ben", 2), 1001: ("Ann", 1)}[review_id]
    return (
        "Writing",
        1,
        "Draft",
        10,
        "Ann",
        1,
        *reviewer,
        "Clear?",
        1,
        text,
        comment_id,
        commented_at,
    )


SOURCE_TABLES = {
    "canvas_courses": [(1, "Writing"), (2, "Old"), (3, None)],
    "canvas_assignments": [
        (10, 1, "Draft", DUE - 5 * DAY, 0),
        (11, 1, "Final", DUE, 1),
        (12, 1, "Two years ago", datetime(2023, 1, 31, 13), 1),
        (20, 2, "Undated", None, 0),
        (21, 2, "Spring", SPRING, 1),
        (30, 3, "Unused", datetime(2024, 11, 30, 12), 1),
        (90, 9, "Of a missing course", DUE, 1),
    ],
    "canvas_students": [(1, "Ann"), (2, "Ben"), (3, None)],
    "canvas_submissions": [
        (100, 10, 1),
        (101, 10, 1),
        (110, 11, None),
        (200, 20, 8),
        (900, 90, 1),
        (990, 99, 8),
    ],
    "peer_reviews": [
        (1000, 100, 2),
        (1001, 100, 1),
        (1002, 100, None),
        (1100, 110, 2),
        (2000, 200, 3),
        (9000, 900, 2),
        (9900, 990, 2),
        (9990, 999, 2),
    ],
    "peer_review_comments": [
        (1, 1000, 1, PASTED, DUE),
        (2, 1000, 2, BLANK, DUE - HOUR - TICK),
        (3, 1001, 1, "é😀", DUE - DAY - 1_000_001 * TICK),
        (4, 1100, 1, RESPACED, DUE + TICK),
        (5, 1100, None, None, None),
        (6, 2000, 7, "the theme", CUTOFF),
        (7, 2000, 7, "", CUTOFF + TICK),
        (8, 9000, None, None, None),
        (9, 9900, None, None, None),
        (10, 9990, None, None, DUE),
        (11, None, None, "lost", None),
    ],
    "rubrics": [(1, 10), (2, 10), (3, 11), (4, None)],
    "criteria": [(1, "Clear?"), (2, None)],
    "warehouse_comments": [
        *[make_warehouse_row(1, PASTED, DUE)] * 3,
        *[
            make_warehouse_row(3, text, DUE - DAY - 1_000_001 * TICK, 1001)
            for text in ("é😀", "edited")
        ],
        make_warehouse_row(99, "deleted since", None),
    ],
    "course_sync_state": [
        *[(1, "Writing", 8, NEW, None)] * 2,
        (1, "Writing", 9, OLD, True),
        (2, "Old", 2, OLD, True),
        (3, None, 4, NEW, True),
    ],
}

EXPECTED_REPORTS = {
    "course_participation": [
        (1, "Writing", 2, 3, 4, 3, 5, 1, 2),
        (2, "Old", 1, 1, 1, 1, 2, 1, 1),
        (3, None, 0, 0, 0, 0, 0, 0, 0),
    ],
    "prompt_feedback_coverage": [
        (10, 1, 2, 1, 1, 0, 0.5),
        (11, 1, 1, 0, 1, 0, 1.0),
        (20, 2, 1, 0, 1, 0, 1.0),
        (90, 9, 1, 1, 0, 0, 0.0),
    ],
    "review_completion": [
        (1000, 10, 2, 2, 1, "partial"),
        (1001, 10, 1, 2, 1, "partial"),
        (1002, 10, None, 2, 0, "empty"),
        (1100, 11, 2, 1, 1, "complete"),
        (2000, 20, 3, 1, 1, "complete"),
        (9000, 90, 2, 0, 0, "empty"),
    ],
    "review_timeliness": [
        (1000, 1, 10, DUE, DUE, 0, False),
        (1001, 1, 10, DUE - DAY - 1_000_001 * TICK, DUE, -86_402, False),
        (1100, 1, 11, DUE + TICK, DUE, 0, True),
        (2000, 2, 20, CUTOFF + TICK, None, None, None),
    ],
    "reviewer_effort_trend": [
        (1, 10, 1, 1, 1, 2.0, None, None),
        (2, 10, 1, 1, 1, 20.0, None, None),
        (2, 11, 1, 2, 1, 22.0, 20.0, 1.1),
        (3, 20, 2, 1, 1, 9.0, None, None),
    ],
    "student_feedback_balance": [
        (1, 1, "Ann", 1, 2, 2, 22),
        (1, 2, "Ben", 2, 0, 42, 0),
        (2, 3, None, 1, 0, 9, 0),
        (2, 8, None, 0, 1, 0, 9),
    ],
    "comment_volume_totals": [
        ("course_month", 1, MARCH, 4, 2),
        ("course_month", 1, None, 1, 1),
        ("course_month", 2, SEPTEMBER, 2, 1),
        ("course", 1, None, 5, 2),
        ("course", 2, None, 2, 1),
        ("month", None, MARCH, 4, 2),
        ("month", None, None, 1, 1),
        ("month", None, SEPTEMBER, 2, 1),
        ("all", None, None, 7, 3),
    ],
    "submission_feedback_bundle": [
        (100, 1, 10, 1, 2, [(1, 1, 3, "é😀"), (2, 1, 1, PASTED)]),
        (110, 1, 11, None, 1, [(2, 1, 4, RESPACED)]),
        (200, 2, 20, 8, 1, [(3, 7, 6, "the theme")]),
    ],
    "criterion_comment_lengths": [
        (1, "Clear?", 3, 44 / 3, 20, 22, 22),
        (2, None, 1, 4.0, 4, 4, 4),
        (7, None, 2, 4.5, 0, 9, 9),
        (None, None, 1, 4.0, 4, 4, 4),
    ],
    "pasted_feedback": [(1, 2, "please cite the data", 2, 2, 1)],
    "course_distinctive_terms": [
        (1, 1, "cite", 2, 1, 2 * log(2)),
        (1, 2, "data", 2, 1, 2 * log(2)),
        (1, 3, "please", 2, 1, 2 * log(2)),
        (1, 4, "the", 2, 2, 0.0),
        (2, 1, "theme", 1, 1, log(2)),
        (2, 2, "the", 1, 2, 0.0),
    ],
    "source_validation": [
        ("canvas_assignments.course_id", 7, 0, 1, 1),
        ("canvas_submissions.assignment_id", 6, 0, 1, 1),
        ("canvas_submissions.author_id", 6, 1, 2, 1),
        ("rubrics.reviewed_assignment_id", 4, 1, 0, 0),
        ("peer_reviews.submission_id", 8, 0, 1, 1),
        ("peer_reviews.student_id", 8, 1, 0, 0),
        ("peer_review_comments.peer_review_id", 11, 1, 0, 0),
        ("peer_review_comments.criterion_id", 11, 5, 2, 1),
    ],
    "orphan_comments": [
        (8, "course", 9, None),
        (9, "assignment", 99, None),
        (10, "submission", 999, DUE),
        (11, "review", None, None),
    ],
    "rubric_fanout": [(10, 1, 2, 3, 6, 3), (11, 1, 1, 2, 2, 0), (20, 2, 0, 2, 2, 0)],
    "missing_lookups": [(1, 5, 2, 0, 1, 3), (2, 2, 2, 0, 2, 0)],
    "late_arriving_comments": [(1, 4, 1, 1, 86_401), (2, 2, 0, 0, 0)],
    "sync_plan": [
        (1, "Writing", 8, 8, "unchanged", 0, 0),
        (3, None, 0, 4, "changed", 0, 0),
        (9, None, 0, None, "new", 0, 0),
    ],
    "sync_state_pruned": [
        (1, "Writing", 8, NEW, None, "superseded"),
        (1, "Writing", 9, OLD, True, "superseded"),
        (2, "Old", 2, OLD, True, "inactive"),
    ],
    "warehouse_reconciliation": [
        (1, True, 8, 8, 6, 5, 3, True),
        (2, False, 2, 2, 0, 2, 0, False),
        (3, True, 0, 4, 0, 0, 0, False),
        (9, True, 0, None, 0, 0, 0, False),
    ],
    "warehouse_change_feed": [
        (1, 1, "copies", 3, 2, None),
        (1, 2, "insert", 0, 2, None),
        (1, 3, "update", 2, 2, "comment"),
        (1, 4, "insert", 0, 1, None),
        (1, 5, "insert", 0, 1, None),
        (1, 99, "delete", 1, 0, None),
    ],
    "prediction_backlog": [
        (1, "waiting", 3, 1),
        (3, "changed", 0, 0),
        (9, "new", 0, 0),
    ],
    "course_window_history": [
        (1, 1, date(2023, 2, 1), date(2023, 5, 31), 120),
        (1, 2, date(2025, 3, 10), date(2025, 3, 31), 22),
        (2, 1, date(2024, 5, 31), date(2024, 9, 30), 123),
        (3, 1, date(2024, 11, 30), date(2025, 3, 31), 122),
        (9, 1, date(2025, 3, 10), date(2025, 3, 31), 22),
    ],
    "comments_missed_by_window": [(7, 2, CUTOFF + TICK, CUTOFF)],
}


def comparable(value):
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return round(value, 9) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run all reports concurrently and yield a function that returns a report's rows by name."""
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("tiny"), **SOURCE_TABLES)
    pool = ThreadPoolExecutor(4)

    def run_report(name: str) -> tuple:
        return comparable(QUERIES[name](spark, snapshot_dir).collect())

    futures = {
        name: pool.submit(run_report, name)
        for name in [*EXPECTED_REPORTS, "lookback_sizing"]
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(report, name):
    assert Counter(report(name)) == Counter(comparable(EXPECTED_REPORTS[name]))


def test_lookback_includes_course_with_due_date_at_window_start(report):
    sizes = {months: rest for months, *rest in report("lookback_sizing")}
    assert sorted(sizes) == list(range(1, 25))
    assert sizes[1] == [datetime(2025, 2, 28, 12), 2, 8, 8]
    assert sizes[4] == [datetime(2024, 11, 30, 12), 3, 8, 8]
    assert sizes[9] == [datetime(2024, 6, 30, 12), 3, 8, 8]
    assert sizes[10] == [SPRING, 4, 10, 8]
