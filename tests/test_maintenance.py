"""Tests that repairs and bulk loads are resumable and idempotent."""

from collections import Counter

import pytest

from peerlake.operators.window import CourseWindow
from peerlake.plans import maintenance
from peerlake.plans.history import backfill
from peerlake.plans.targets import Targets
from peerlake.queries.drills import InjectedFailure
from peerlake.schemas import SYNC_STATE, WAREHOUSE
from tests.campus import AS_OF, flatten, make_simple_campus, make_warehouse_row
from tests.support import collect_multiset, frame, make_sources, collect_tuples


def test_backfill_resumes_without_reloading_completed_courses(spark, targets):
    before, after = (
        make_simple_campus(dict.fromkeys(range(1, 7), count)) for count in (1, 2)
    )
    assert not backfill(
        make_sources(spark, **before), targets.warehouse, batches=3, stop_after=1
    )
    assert backfill(make_sources(spark, **after), targets.warehouse, batches=2)
    assert collect_multiset(targets.warehouse.read()) == Counter(
        flatten(before)[:2] + flatten(after)[4:]
    )


def test_upsert_moves_comment_to_new_course_and_keeps_rows_deleted_at_source(
    spark, targets
):
    tables = make_simple_campus({1: 1})
    deleted_rows = [make_warehouse_row(1, 5)] * 2
    moved_rows = [make_warehouse_row(9000, 1000)] * 2
    targets.warehouse.append(frame(spark, deleted_rows + moved_rows, WAREHOUSE.schema))
    for _ in range(2):
        sources = make_sources(spark, **tables)
        maintenance.upsert_comments(sources, targets.warehouse, CourseWindow(AS_OF))
        assert collect_multiset(targets.warehouse.read()) == Counter(
            deleted_rows + flatten(tables)
        )


def test_archive_retry_does_not_lose_or_duplicate_rows(spark, targets, monkeypatch):
    ended_rows = [make_warehouse_row(8, 1)] * 2
    active_rows = [make_warehouse_row(1, 2)]
    warehouse = targets.warehouse
    sources = make_sources(spark, **make_simple_campus({1: 0}))
    warehouse.append(frame(spark, ended_rows + active_rows, WAREHOUSE.schema))
    archive = warehouse.sibling("archive", WAREHOUSE)
    cutoff = AS_OF.replace(month=1)

    def inject_failure(_):
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(warehouse, "delete", inject_failure)
        maintenance.archive_courses(sources, warehouse, archive, cutoff)
    maintenance.archive_courses(sources, warehouse, archive, cutoff)
    assert (collect_multiset(archive.read()), collect_multiset(warehouse.read())) == (
        Counter(ended_rows),
        Counter(active_rows),
    )


def test_rebuild_state_creates_missing_state_and_preserves_valid_state(spark, targets):
    targets.warehouse.append(
        frame(spark, [make_warehouse_row(8, 1)] * 2, WAREHOUSE.schema)
    )
    targets = Targets(targets.warehouse, targets.state.sibling("absent", SYNC_STATE))
    for run_time in (AS_OF, AS_OF.replace(year=2026)):
        maintenance.rebuild_state(targets, run_time)
        assert collect_tuples(targets.state.read()) == [
            (8, "Old", 2, AS_OF.isoformat(), False)
        ]
