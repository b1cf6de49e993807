"""Tests that intermediate tables are staged in the shared directory and cleanup removes only them."""

from pathlib import Path

import pytest

from peerlake import workspace
from peerlake.errors import PreflightError
from peerlake.session import (
    INITIAL_PARTITION_NUM,
    run_concurrently,
    scale_shuffle_partitions,
    get_shuffle_partitions,
    apply_session_defaults,
)
from peerlake.workspace import IterationCheckpointer, Workspace, clean_up


@pytest.fixture
def shared(tmp_path, settings) -> Path:
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    return tmp_path


def count_staging_dirs(root: Path) -> int:
    return len(list(root.rglob("stage-*")))


def test_closing_workspace_removes_only_its_staged_tables(spark, shared):
    (shared / "another job").write_text("keep me")
    retained_df = Workspace(spark).stage(spark.range(3))
    with Workspace(spark) as scoped_workspace:
        scoped_workspace.stage(spark.range(2))
        assert count_staging_dirs(shared) == 2
    assert count_staging_dirs(shared) == 1 and retained_df.count() == 3
    clean_up(spark)
    assert [path.name for path in shared.iterdir()] == ["another job"]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark, shared):
    checkpointer = IterationCheckpointer(spark)
    df = spark.range(1)
    for _ in range(3):
        df, _ = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert count_staging_dirs(shared) == 1 and df.first().id == 3


def test_workspace_requires_checkpoint_dir_on_cluster(
    spark, shared, settings, monkeypatch
):
    settings({"spark.checkpoint.dir": ""})
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    with pytest.raises(PreflightError, match="spark.checkpoint.dir"):
        Workspace(spark)


def test_session_defaults_do_not_override_explicit_config(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        apply_session_defaults(spark).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark, settings):
    settings({INITIAL_PARTITION_NUM: "50"})
    for input_bytes, expected_partitions in (
        (1 << 20, 50),
        (10 << 30, 320),
        (1 << 20, 320),
    ):
        scale_shuffle_partitions(spark, input_bytes)
        assert get_shuffle_partitions(spark) == expected_partitions


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
