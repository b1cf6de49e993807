"""End-to-end CLI tests, from empty directories to a synced and exported warehouse."""

import shutil

import pyarrow.parquet as pq
import pytest

from peerlake.cli import main
from tests.campus import AS_OF, make_simple_campus, make_warehouse_row
from tests.support import write_snapshot


@pytest.fixture
def options(spark, tmp_path):
    tables = make_simple_campus({1: 2, 2: 3}) | {
        "warehouse_comments": [make_warehouse_row(8, 1)] * 2
    }
    return {
        "sources": ["--sources", write_snapshot(tmp_path / "sources", **tables)],
        "window": ["--as-of", AS_OF.isoformat(), "--months", "2"],
        "targets": [
            "--warehouse",
            f"{tmp_path}/warehouse",
            "--state",
            f"{tmp_path}/state",
        ],
        "bucket": ["--bucket", f"{tmp_path}/bucket"],
    }


@pytest.fixture
def run(options, tmp_path):
    """Return a CLI runner that expands ``+name`` to that option group and ``~`` to ``tmp_path``."""

    def expand_token(token: str) -> list[str]:
        return (
            options[token[1:]]
            if token.startswith("+")
            else [token.replace("~", str(tmp_path))]
        )

    return lambda command: main(
        [arg for token in command.split() for arg in expand_token(token)]
    )


def test_sync_with_upload_then_read_bucket(run, tmp_path):
    assert run("sync +sources +window +targets") == 2
    assert run("init +targets +bucket") == 0
    assert run("sync +sources +window +targets --upload-to ~/bucket") == 0
    assert run("plan +sources +window +targets --output ~/plan") == 0
    assert run("export +sources +window +bucket") == 0
    assert run("export-changed +sources +window +bucket") == 0
    assert run("download +bucket absent.tsv ~/copy") == 2
    assert run("download --bucket ~/sources criteria.parquet ~/copy") == 0
    assert run("download-objects +bucket ~/copies --output ~/arrived") == 0
    assert (
        run("erase-removed +sources +targets +bucket")
        == run("expired-files +bucket")
        == 0
    )
    assert run("list-objects +bucket --output ~/listing") == 0
    assert run("read-objects --bucket ~/bucket/objects --output ~/records") == 0

    row_counts = {"warehouse": 5, "state": 2, "listing": 2, "records": 5, "arrived": 2}
    assert {
        name: pq.read_table(tmp_path / name).num_rows for name in row_counts
    } == row_counts
    assert pq.read_table(tmp_path / "plan")["action"].to_pylist() == ["unchanged"] * 2


def test_catalog_sync_returns_distinct_exit_code_for_empty_window(spark, run):
    catalog_args = "--catalog --warehouse scheduled_comments --state scheduled_state"
    assert (
        run(f"init {catalog_args}") == run(f"sync +sources +window {catalog_args}") == 0
    )
    assert run(f"sync +sources --as-of 2001-01-01 {catalog_args}") == 3
    assert [
        spark.table(f"scheduled_{name}").count() for name in ("comments", "state")
    ] == [5, 2]


def test_maintenance_commands_run_on_imported_warehouse(run, tmp_path):
    steps = {
        "init +targets --copy-from ~/sources": 2,
        "repair-duplicates +sources +targets": 1,
        "refresh-course +sources +targets 2": 4,
        "archive +sources +targets --cutoff 2025-01-01": 3,
        "refresh-names +sources +targets": 3,
        "upsert +sources +window +targets": 5,
        "sync-content +sources +window +targets": 5,
        "reset +targets --yes": 0,
    }
    for command, expected_count in steps.items():
        assert run(command) == 0
        assert pq.read_table(tmp_path / "warehouse").num_rows == expected_count


def test_backfill_is_not_duplicated_by_sync_and_restarts_after_reset(run, tmp_path):
    backfill = "backfill +sources +targets --batches 1"
    sync = "sync +sources +window +targets"
    steps = [
        ("init +targets", 0),
        (backfill, 5),
        (sync, 5),
        ("reset +targets --yes", 0),
    ]
    for command, expected_count in [*steps, (backfill, 5)]:
        assert run(command) == 0
        assert pq.read_table(tmp_path / "warehouse").num_rows == expected_count


def test_follow_command_is_idempotent(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(tmp_path / "sources/peer_review_comments.parquet", tmp_path / "inbox")
    for _ in range(2):
        assert (
            run(
                "follow +sources +window --inbox ~/inbox --table ~/flat --checkpoint ~/at"
            )
            == 0
        )
    assert pq.read_table(tmp_path / "flat").num_rows == 5


def test_saved_model_scores_warehouse(run, tmp_path):
    label_args = "--labels ~/sources/comment_labels.parquet"
    assert (
        run("init +targets --copy-from ~/sources") == run("rebuild-state +targets") == 0
    )
    assert (
        run(f"train +sources {label_args} --test-from 2025-01-01 --model ~/model") == 0
    )
    assert run("score +targets --model ~/model") == 0
    assert pq.read_table(tmp_path / "warehouse_predictions").num_rows == 1


def test_query_command_prints_preview(run, capsys):
    assert run("query rubric_fanout ~/sources") == 0
    assert "extra_rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    ["sync +sources +targets --months 0", "reset +targets", "query unknown ~/sources"],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
