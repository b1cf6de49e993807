"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from peerlake.operators import extract
from peerlake.operators.rows import join_summary, possible_matches, anti_join_keys
from peerlake.queries.audit_sql import WAREHOUSE_CHANGE_FEED
from peerlake.queries.catalog import QUERIES
from peerlake.schemas import SOURCE_SCHEMAS
from peerlake.sources.jdbc import DatabaseExtractor
from peerlake.sources.review_data import parquet_sources
from peerlake.workspace import Workspace
from tests.campus import make_simple_campus
from tests.support import (
    assert_matches_sql,
    collect_dict,
    get_final_plan,
    frame,
    count_shuffled_rows,
    make_sources,
    write_snapshot,
)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def early_splits(settings, many_tasks):
    """Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed."""
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_sync_plan_prunes_comment_text_and_pushes_down_date_filter(spark, odd_folder):
    plan = get_final_plan(QUERIES["sync_plan"](spark, odd_folder))
    assert "comment:string" not in plan
    assert "GreaterThanOrEqual(due_date_utc,2024-11-30T12:00)" in plan


def test_small_load_pushes_down_review_id_filter(spark, tmp_path):
    snapshot_dir = write_snapshot(tmp_path, **make_simple_campus({1: 5, 8: 5, 9: 5}))
    courses_df = frame(spark, [(8,), (9,)], "course_id long")
    comments_df = extract.get_course_comments(
        parquet_sources(spark, snapshot_dir), courses_df, Workspace(spark)
    )
    plan = get_final_plan(comments_df)
    assert "GreaterThanOrEqual(peer_review_id,8)" in plan
    assert "hashpartitioning" not in plan


def test_database_extractor_reads_text_only_for_comments_to_load(spark, database):
    tables = make_simple_campus({1: 2, 8: 1})
    for name, schema in SOURCE_SCHEMAS.items():
        database.write(frame(spark, tables.get(name, []), schema), name, "error")
    extractor = DatabaseExtractor(database, Workspace(spark))
    assert extractor.sources.comments.filter("comment IS NOT NULL").isEmpty()
    database.execute(
        "INSERT INTO peer_review_comments VALUES (9, 8, 1, 'not yet counted', NULL)"
    )

    comments_df = extractor.comments(
        frame(spark, [(8,)], "course_id long"), Workspace(spark)
    )
    assert collect_dict(comments_df, "comment_id", "comment") == {8000: "comment 0"}
    assert "*GreaterThanOrEqual(peer_review_id,8)" in get_final_plan(comments_df)


def test_reviews_above_size_limit_are_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extract, "MAX_BROADCAST_BYTES", 100)
    sources = parquet_sources(
        spark, write_snapshot(tmp_path, **make_simple_campus({1: 5, 2: 5}))
    )
    comments_df = extract.get_course_comments(
        sources, sources.courses, Workspace(spark)
    )
    assert "SortMergeJoin [review_id" in get_final_plan(comments_df)


@pytest.mark.parametrize(
    ("table", "link", "key"),
    [
        ("canvas_assignments", "course_id", "course_id"),
        ("canvas_submissions", "assignment_id", "prompt_id"),
        ("peer_reviews", "submission_id", "submission_id"),
        ("peer_review_comments", "peer_review_id", "review_id"),
    ],
)
def test_extract_uses_skew_join_for_each_join_key(
    spark, early_splits, table, link, key
):
    sources = make_sources(spark, **make_simple_campus({1: 1, 2: 1}), rubrics=[(1, 1)])
    hot_key_df = spark.range(10_000, 40_000, 1, 8).withColumn(link, lit(1))
    skewed_df = sources.table(table).unionByName(hot_key_df, allowMissingColumns=True)
    comments_df = extract.denormalise_comments(
        sources.with_tables(**{table: skewed_df}), sources.courses
    )
    assert f"SortMergeJoin(skew=true) [{key}#" in get_final_plan(comments_df)


def test_join_summary_uses_skew_join_for_hot_key(spark, early_splits):
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", expr("IF(id % 3 = 0, id, 0)")
    )
    summary_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        join_summary(skewed_df, summary_df, "key").agg(F.sum("id"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "review_comments_extract",
        "warehouse_change_feed",
        "review_timeliness",
        "lookback_sizing",
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(
    spark, odd_folder, many_tasks, name
):
    plan = get_final_plan(QUERIES[name](spark, odd_folder))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


def test_possible_matches_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id for row in possible_matches(spark.range(50_000), keys_df).collect()
    }
    assert candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5050


def test_change_feed_does_not_shuffle_comment_text_by_course(
    spark, odd_folder, many_tasks
):
    feed_df = QUERIES["warehouse_change_feed"](spark, odd_folder)
    plan = spark._jvm.PythonSQLUtils.explainString(
        feed_df._jdf.queryExecution(), "formatted"
    )
    course_shuffles = re.findall(
        r"Input .*\nArguments: hashpartitioning\(course_id#\d+L, \d+\)", plan
    )
    assert course_shuffles and not any(
        "comment#" in shuffle for shuffle in course_shuffles
    )


def test_change_feed_drops_false_positive_matches(spark, odd_folder, monkeypatch):
    monkeypatch.setattr("peerlake.reports.drift.possible_matches", lambda df, keys: df)
    feed_df = QUERIES["warehouse_change_feed"](spark, odd_folder)
    assert_matches_sql(feed_df, WAREHOUSE_CHANGE_FEED, odd_folder)


def test_large_load_shuffles_text_only_for_selected_courses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extract, "MAX_BROADCAST_BYTES", 100)
    sources = parquet_sources(
        spark, write_snapshot(tmp_path, **make_simple_campus({1: 5, 2: 500, 3: 5}))
    )
    courses_df = frame(spark, [(1,), (3,)], "course_id long")
    comments_df = extract.get_course_comments(sources, courses_df, Workspace(spark))
    assert count_shuffled_rows(comments_df, "comment") == comments_df.count() == 10


@pytest.mark.parametrize(("most_keys", "shuffled"), [(1000, 0), (10, 11)])
def test_replaced_rows_are_not_shuffled(
    spark, many_tasks, monkeypatch, most_keys, shuffled
):
    monkeypatch.setattr("peerlake.operators.rows.MOST_BROADCAST_KEYS", most_keys)
    rows = [(1, n, f"text {n}") for n in (None, *range(1000))]
    stored_df = Workspace(spark).stage(
        frame(spark, rows, "course long, id long, comment string")
    )
    retained_df = anti_join_keys(
        stored_df, spark.range(10, 1000).selectExpr("1L AS course", "id")
    )
    assert count_shuffled_rows(retained_df, "comment") == shuffled
    assert collect_dict(retained_df, "id", "comment") == {
        n: text for _, n, text in rows[:11]
    }
