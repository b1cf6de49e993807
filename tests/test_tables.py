"""Tests for Parquet, catalog and JDBC tables as sources and targets."""

import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from peerlake.errors import PreflightError
from peerlake.functions.times import to_naive_utc
from peerlake.schemas import LONG, TEXT, TableSpec, struct
from peerlake.sources.catalog import CatalogTable
from peerlake.sources.jdbc import Database, JdbcTable, jdbc_sources
from peerlake.sources.review_data import parquet_sources
from peerlake.sources.tables import ParquetTable
from peerlake.workspace import Workspace
from tests.support import (
    collect_multiset,
    files_written,
    frame,
    collect_tuples,
    write_snapshot,
)

NOTES_SPEC = TableSpec(struct(course_id=LONG, note=TEXT), key="course_id")
ROWS = [(1, "a"), (1, "a"), (2, None), (500, "c"), (900, "d")]


@pytest.fixture
def notes(spark):
    return lambda *rows: frame(spark, rows, NOTES_SPEC.schema)


@pytest.fixture
def keys(spark):
    return lambda *ids: frame(spark, [(n,) for n in ids], "course_id long")


@pytest.fixture
def folder_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "notes"), NOTES_SPEC)


@pytest.fixture
def blocked_table(spark, folder_table, notes):
    """Return a Parquet table with ``ROWS`` split across several key-range partitions."""
    ParquetTable(spark, folder_table.location, NOTES_SPEC, block_bytes=64).create(
        notes(*ROWS)
    )
    return folder_table


@pytest.fixture
def catalog_table(spark):
    return CatalogTable(spark, f"notes_{uuid.uuid4().hex}", NOTES_SPEC)


@pytest.fixture
def database_table(database):
    return JdbcTable(database, "notes", NOTES_SPEC)


@pytest.fixture(params=["folder_table", "database_table", "catalog_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_table_lifecycle(table, notes):
    assert table.problems() == [f"table {table.location} is missing"]
    assert table.read_or_empty().count() == 0
    table.create()
    with pytest.raises(PreflightError):
        table.create()
    table.append(notes(*ROWS))
    table.overwrite(table.read().filter("course_id < 500"))
    assert collect_multiset(table.read()) == Counter(ROWS[:3])
    table.truncate()
    assert table.read().count() == 0
    assert table.problems() == []


def test_replace_keeps_other_keys_and_removes_keys_without_new_rows(table, notes, keys):
    table.create(notes(*ROWS))
    for _ in range(2):
        table.replace(keys(2, 500, 7000), notes((2, "new"), (7000, "far")))
        assert collect_multiset(table.read()) == Counter(
            [*ROWS[:2], (2, "new"), (900, "d"), (7000, "far")]
        )


def test_replace_does_not_read_or_write_unaffected_partitions(
    blocked_table, notes, keys
):
    (last_partition_file,) = Path(blocked_table.location).glob("keys_from=900/part-*")
    last_partition_file.write_bytes(b"damaged on purpose: reading this would fail")
    blocked_table.replace(keys(1), notes((1, "new")))
    assert last_partition_file.exists()
    assert collect_multiset(blocked_table.read_keys(keys(1, 2))) == Counter(
        [(1, "new"), (2, None)]
    )


def test_small_replace_write_amplification_stays_bounded_as_table_grows(
    spark, tmp_path, notes, keys
):
    table = ParquetTable(spark, str(tmp_path), NOTES_SPEC, block_bytes=64_000).create()
    for start, end in ((0, 15_000), (15_000, 150_000)):
        # Each course has 50 rows, except course 100, a hot key with a third of all rows.
        course_id_expr = "IF(id % 3 = 0, 100, id div 75) AS course_id"
        table.append(
            spark.range(start, end).selectExpr(
                course_id_expr, "sha2(string(id), 256) AS note"
            )
        )
        with files_written(tmp_path) as new_files:
            table.replace(keys(101), notes(*[(101, "new")] * 50))
        assert sum(pq.read_metadata(path).num_rows for path in new_files) < 2500
        assert table.read().count() == end


def test_large_course_in_one_input_partition_is_written_by_multiple_tasks(
    spark, tmp_path, keys, many_tasks
):
    course_id_expr = "IF(id < 30000, 5, id) AS course_id"
    skewed_df = spark.range(0, 30_100, 1, 1).selectExpr(
        course_id_expr, "sha2(string(id), 512) AS note"
    )
    table = ParquetTable(spark, str(tmp_path), NOTES_SPEC, block_bytes=32_000)
    with files_written(tmp_path) as initial_files:
        table.create(skewed_df)
    with files_written(tmp_path) as replacement_files:
        assert max(pq.read_metadata(path).num_rows for path in initial_files) < 15_000
        table.replace(keys(5), skewed_df.filter("course_id = 5"))
    assert max(pq.read_metadata(path).num_rows for path in replacement_files) < 15_000
    assert collect_multiset(table.read()) == collect_multiset(skewed_df)


def test_catalog_table_preserves_existing_layout_and_schema(
    spark, catalog_table, notes, keys
):
    table_name = catalog_table.location
    spark.sql(
        f"CREATE TABLE {table_name} (extra INT, note STRING, course_id BIGINT) USING orc"
    )
    spark.sql(f"INSERT INTO {table_name} VALUES (7, 'a', 1), (8, 'b', 2)")
    catalog_table.replace(keys(2), notes((2, "new")))
    assert collect_multiset(spark.table(table_name)) == Counter(
        [(7, "a", 1), (None, "new", 2)]
    )


def test_catalog_table_with_many_keys_writes_few_files(
    spark, catalog_table, notes, keys
):
    catalog_table.create(
        spark.range(0, 60, 1, 2).selectExpr("id AS course_id", "'a' AS note")
    )
    catalog_table.replace(keys(0, 1), notes((1, "new")))
    assert len(catalog_table.read().inputFiles()) < 10
    assert collect_multiset(catalog_table.read()) == Counter(
        [(1, "new"), *((n, "a") for n in range(2, 60))]
    )


def test_failed_catalog_overwrite_preserves_rows_in_staging_table(
    spark, catalog_table, notes, keys, monkeypatch
):
    table_name = catalog_table.create(notes(*ROWS)).location

    def truncate_then_fail(df, mode):
        spark.sql(f"TRUNCATE TABLE {table_name}")
        raise OSError("made-up fault")

    monkeypatch.setattr(catalog_table, "_overwrite", truncate_then_fail)
    with pytest.raises(OSError, match="made-up fault"):
        catalog_table.replace(keys(1), notes((1, "new")))
    with pytest.raises(PreflightError, match=f"rows of {table_name}_unfinished_write"):
        CatalogTable(spark, table_name, NOTES_SPEC).check_writable()
    assert collect_multiset(spark.table(f"{table_name}_unfinished_write")) == Counter(
        [(1, "new"), *ROWS[2:]]
    )


def test_catalog_table_partitioned_by_key_preserves_unaffected_files(
    spark, catalog_table, notes, keys
):
    notes(*ROWS).write.partitionBy("course_id").saveAsTable(catalog_table.location)
    unaffected_files = {
        file for file in catalog_table.read().inputFiles() if "course_id=900" in file
    }
    catalog_table.replace(keys(2, 500), notes((2, "new")))
    assert collect_multiset(catalog_table.read()) == Counter(
        [*ROWS[:2], (2, "new"), (900, "d")]
    )
    assert unaffected_files and unaffected_files < set(
        catalog_table.read().inputFiles()
    )


def test_interrupted_partition_overwrite_is_detected(spark, blocked_table):
    root = Path(blocked_table.location)
    partition_dir = root / "keys_from=900"
    staging_dir = root / ".spark-staging-1"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    staged_partition_dir = partition_dir.rename(staging_dir / partition_dir.name)
    with pytest.raises(PreflightError, match=f"move {staged_partition_dir}"):
        ParquetTable(spark, str(root), NOTES_SPEC)
    staged_partition_dir.rename(partition_dir)
    assert collect_multiset(
        ParquetTable(spark, str(root), NOTES_SPEC).read()
    ) == Counter(ROWS)


def test_create_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(PreflightError, match="not empty"):
        ParquetTable(spark, str(tmp_path), NOTES_SPEC).create()


def test_jdbc_append_does_not_duplicate_rows_on_task_retry(
    database_table, notes, monkeypatch
):
    database_table.create()
    original_write = database_table.database.write
    retry_batches = [ROWS[:1]]

    def write_with_simulated_retry(df, name, mode):
        original_write(df, name, mode)
        if mode == "append" and retry_batches:
            original_write(notes(*retry_batches.pop()), name, mode)

    monkeypatch.setattr(database_table.database, "write", write_with_simulated_retry)
    database_table.append(notes(*ROWS))
    assert not retry_batches
    assert collect_multiset(database_table.read()) == Counter(ROWS)


def test_jdbc_table_accepts_compatible_column_names_and_types(
    database_table, notes, keys
):
    database_table.database.execute(
        'CREATE TABLE notes (note VARCHAR(10), "CourseID" DECIMAL(20), extra INT)'
    )
    assert database_table.problems() == []
    database_table.append(notes(*ROWS))
    database_table.replace(keys(500, 900), notes((500, "new")))
    assert collect_multiset(database_table.read()) == Counter([*ROWS[:3], (500, "new")])


def test_jdbc_read_is_partitioned(database_table, notes):
    assert database_table.create(notes(*ROWS)).read().rdd.getNumPartitions() == 3


def test_connection_error_does_not_leak_url_credentials(spark):
    # This is a dummy password.
    with pytest.raises(PreflightError) as exc_info:
        Database(spark, "jdbc:derby:memory:absent;password=swordfish")
    assert "swordfish" not in str(exc_info.value)


def test_jdbc_sources_reports_all_missing_tables(database):
    with pytest.raises(
        PreflightError, match="canvas_courses is missing.*criteria is missing"
    ):
        jdbc_sources(database, Workspace(database.spark))


def test_parquet_sources_reports_all_validation_errors(spark, tmp_path):
    pq.write_table(pa.table({"id": ["1"], "extra": [1]}), tmp_path / "criteria.parquet")
    with pytest.raises(PreflightError) as exc_info:
        parquet_sources(spark, str(tmp_path))
    for message in (
        "rubrics is missing",
        "criteria.id is string",
        "criteria.description is missing",
    ):
        assert message in str(exc_info.value)


def test_timezone_aware_timestamps_are_read_as_naive_utc(spark, tmp_path):
    # The second occurrence of 01:30 in the session time zone, when daylight saving time ends.
    timestamp = datetime(2024, 11, 3, 6, 30, 0, 123_456)
    snapshot_dir = write_snapshot(
        tmp_path, canvas_assignments=[(1, 1, "Essay", timestamp, 1)]
    )
    path = tmp_path / "canvas_assignments.parquet"
    aware_timestamps = pa.array([timestamp.replace(tzinfo=UTC)])
    pq.write_table(
        pq.read_table(path).set_column(3, "due_date_utc", aware_timestamps), path
    )

    assert collect_tuples(
        parquet_sources(spark, snapshot_dir).assignments.select("due_utc")
    ) == [(timestamp,)]
    assert collect_tuples(
        spark.read.parquet(str(path)).select(to_naive_utc(col("due_date_utc")))
    ) == [(timestamp,)]
