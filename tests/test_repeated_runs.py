"""Tests that jobs with multiple sync runs reuse intermediate results across runs."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from peerlake.operators.extract import (
    CachedExtractor,
    TableExtractor,
    build_reusable_extractor,
    flat_rows,
)
from peerlake.operators.window import CourseWindow
from peerlake.plans.targets import Targets
from peerlake.queries.drills import warehouse_sync_failed_load
from peerlake.queries.sync import scheduled_sync_replay
from peerlake.workspace import Workspace
from tests.campus import AS_OF, make_simple_campus
from tests.support import collect_multiset, make_sources, collect_tuples, write_snapshot

MID_MARCH = datetime(2025, 3, 15)


@pytest.fixture
def writes_reading(monkeypatch) -> Counter:
    """Track how many Parquet writes read from each snapshot table."""
    counts = Counter()
    original_parquet = DataFrameWriter.parquet

    def count_inputs_and_write(writer, *args, **kwargs):
        counts.update(re.findall(r"/(\w+)\.parquet", " ".join(writer._df.inputFiles())))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_inputs_and_write)
    return counts


@pytest.fixture
def other_targets(spark, tmp_path) -> Targets:
    targets = Targets.in_folders(
        spark, f"{tmp_path}/other_warehouse", f"{tmp_path}/other_state"
    )
    return Targets(targets.warehouse.create(), targets.state.create())


def make_dirty_source_tables() -> dict[str, list[tuple]]:
    """Build synthetic sources with nulls, orphaned foreign keys and a duplicate ID per table."""
    tables = make_simple_campus({1: 2, 2: 1, 3: 0}) | {"rubrics": [(1, 1), (2, None)]}
    tables["canvas_assignments"] += [
        (7, 2, None, datetime(2024, 1, 1), 1),
        (8, None, "No course", MID_MARCH, 1),
        (9, 9, "Missing course", MID_MARCH, 1),
    ]
    tables["peer_reviews"] += [(7, None, 2), (8, 2, None)]
    tables["peer_review_comments"] += [
        (1, 8, None, None, None),
        (2, 2, 1, "just in time", MID_MARCH),
        (3, 2, 1, "just too late", MID_MARCH + timedelta(microseconds=1)),
        (4, 3, 1, "after every run", AS_OF + timedelta(days=1)),
        (5, None, 1, "no review", MID_MARCH),
        (6, 7, 1, "no submission", MID_MARCH),
    ]
    return {name: [*rows, rows[0]] for name, rows in tables.items()}


def assert_same_content(left: Targets, right: Targets) -> None:
    assert collect_multiset(left.warehouse.read()) == collect_multiset(
        right.warehouse.read()
    )
    assert collect_multiset(left.state.read()) == collect_multiset(right.state.read())


def test_replay_joins_and_counts_once(spark, tmp_path, writes_reading):
    snapshot_dir = write_snapshot(tmp_path, **make_simple_campus({1: 2}))
    runs_df = scheduled_sync_replay(spark, snapshot_dir, (MID_MARCH, AS_OF))
    assert sorted(collect_tuples(runs_df)) == [
        (MID_MARCH, 1, "new", 2, 2),
        (AS_OF, 1, "unchanged", 2, 2),
    ]
    assert writes_reading["peer_reviews"] == writes_reading["canvas_submissions"] == 1
    # One scan to count the comments, and one for the only run that loads them.
    assert writes_reading["peer_review_comments"] == 2


def test_replay_of_empty_sources_is_empty(spark, empty_folder):
    assert scheduled_sync_replay(spark, empty_folder, (AS_OF,)).isEmpty()


def test_failed_load_drill_joins_counts_and_extracts_once(
    spark, tmp_path, writes_reading
):
    runs_df = warehouse_sync_failed_load(
        spark, write_snapshot(tmp_path, **make_simple_campus({1: 1, 2: 3}))
    )
    assert sorted(collect_tuples(runs_df)) == [
        (1, "new", True, "unchanged", 1),
        (2, "new", False, "new", 3),
    ]
    assert writes_reading["peer_reviews"] == writes_reading["canvas_submissions"] == 1
    # One scan to count the comments, and one to extract their text.
    assert (
        writes_reading["peer_review_comments"] == 2 and writes_reading["criteria"] == 1
    )


@pytest.mark.parametrize(
    "tables", [make_dirty_source_tables(), {}], ids=["untidy", "empty"]
)
def test_reusable_and_cached_extractors_match_table_extractor(spark, tables):
    sources = make_sources(spark, **tables)
    window = CourseWindow(AS_OF)
    workspace = Workspace(spark)
    reusable_extractor = build_reusable_extractor(sources, window, workspace)
    results = []
    cached_extractor = CachedExtractor(
        reusable_extractor, reusable_extractor.courses(window), workspace
    )
    for extractor in (TableExtractor(sources), reusable_extractor, cached_extractor):
        courses_df = extractor.courses(window)
        flat_df = flat_rows(
            extractor.comments(courses_df.filter("course_id != 3"), workspace)
        )
        results.append(
            (collect_multiset(extractor.counted(courses_df)), collect_multiset(flat_df))
        )
    assert results[0] == results[1] == results[2]
