"""Tests for the rolling course window and comment denormalisation."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from peerlake.errors import PreflightError
from peerlake.operators import extract
from peerlake.operators.window import (
    CourseWindow,
    get_active_courses,
    rank_by_latest_deadline,
)
from peerlake.sources.templates import SqlTemplates, TemplateExtractor
from peerlake.workspace import Workspace
from tests.campus import (
    AS_OF,
    TICK,
    WINDOW_START,
    flatten,
    make_edge_case_campus,
    make_simple_campus,
)
from tests.support import collect_multiset, collect_dict, make_sources, collect_tuples

WINDOW = CourseWindow(AS_OF)


@pytest.mark.parametrize("months", [0, -1, 1.5, "4", True, None])
def test_months_must_be_positive_integer(months):
    with pytest.raises(ValueError, match="months"):
        CourseWindow(AS_OF, months)


@pytest.mark.parametrize(
    "as_of", [AS_OF, datetime(2025, 3, 31, 14, tzinfo=timezone(timedelta(hours=2)))]
)
def test_window_bounds_are_inclusive_and_start_is_clamped_to_month_end(spark, as_of):
    due_dates = [WINDOW_START - TICK, WINDOW_START, AS_OF, AS_OF + TICK, None]
    assignments = [
        (n, n, "Review", due_date, 1) for n, due_date in enumerate(due_dates)
    ]
    assignments += [
        (10, 10, "Draft", AS_OF, 0),
        (11, 11, "", AS_OF, 2),
        (12, None, "", AS_OF, 1),
    ]
    sources = make_sources(
        spark, canvas_assignments=assignments, canvas_courses=[(1, "Named")]
    )
    courses_df = rank_by_latest_deadline(
        get_active_courses(sources, CourseWindow(as_of))
    )
    assert sorted(collect_tuples(courses_df)) == [
        (1, "Named", WINDOW_START, 2),
        (2, None, AS_OF, 1),
    ]


def test_flat_rows_match_reference_implementation(spark, many_tasks):
    tables = make_edge_case_campus(seed=5)
    flat_df = extract.flat_rows(
        extract.denormalise_comments(make_sources(spark, **tables))
    )
    assert collect_multiset(flat_df) == Counter(flatten(tables))


def test_counts_include_rubric_fanout_and_courses_without_comments(spark):
    rubrics = [(1, 2), (2, 3), (3, 3), (4, 3), (5, 4)]
    sources = make_sources(
        spark, **make_simple_campus({1: 2, 2: 2, 3: 2, 4: 0}), rubrics=rubrics
    )
    extractor = extract.TableExtractor(sources)
    counts_df = extractor.counted(extractor.courses(WINDOW))
    assert collect_dict(counts_df, "course_id", "comment_count") == {
        1: 2,
        2: 2,
        3: 6,
        4: 0,
    }


def test_export_sorts_by_criterion_id_even_if_criterion_is_missing(spark):
    tables = make_simple_campus({1: 0}) | {"rubrics": [(1, 1), (2, 1)]}
    tables["peer_review_comments"] = [
        (n, 1, criterion_id, "", None) for n, criterion_id in enumerate([9, 1, None])
    ]
    indexed_df = extract.build_indexed_rows(
        extract.denormalise_comments(make_sources(spark, **tables))
    )
    assert collect_dict(indexed_df, "row_index", "comment_id") == dict(
        enumerate([2, 2, 1, 1, 0, 0])
    )


def test_default_templates_match_table_extractor(spark):
    sources = make_sources(spark, **make_edge_case_campus(seed=6))
    results = []
    for extractor in (
        TemplateExtractor(sources, SqlTemplates()),
        extract.TableExtractor(sources),
    ):
        courses_df = extractor.courses(WINDOW)
        indexed_df = extract.build_indexed_rows(
            extractor.comments(courses_df, Workspace(spark))
        )
        results.append(
            (
                collect_multiset(extractor.counted(courses_df)),
                collect_multiset(indexed_df),
            )
        )
    assert results[0] == results[1]


def test_custom_templates_can_contain_literal_braces(spark, tmp_path):
    (tmp_path / "a.sql").write_text(
        "SELECT id, name FROM canvas_courses WHERE id < {};\n"
    )
    (tmp_path / "b.sql").write_text(
        "SELECT '{x}', id, NULL, id, NULL, NULL, NULL, NULL, NULL, NULL, name, id, NULL\n"
        "FROM canvas_courses WHERE id IN ({}) -- the last line is a comment"
    )
    sources = make_sources(spark, **make_simple_campus({1: 1, 2: 1, 7: 1}))
    extractor = TemplateExtractor(sources, SqlTemplates(tmp_path, "a.sql", "b.sql"))
    extracted_df = extractor.rows(extractor.courses(WINDOW))
    assert collect_dict(extracted_df, "course_id", "course") == {1: "{x}", 2: "{x}"}


def test_preflight_error_lists_missing_templates(tmp_path):
    with pytest.raises(PreflightError, match="query folder"):
        SqlTemplates(tmp_path / "absent")
    with pytest.raises(PreflightError, match=r"a\.sql is missing.*b\.sql is missing"):
        SqlTemplates(tmp_path, "a.sql", "b.sql")
