"""The commands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import datetime

from peerlake.cli import commands
from peerlake.functions.times import utc_now
from peerlake.operators.window import DEFAULT_MONTHS
from peerlake.queries.catalog import QUERIES
from peerlake.sources import templates


def positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _sources(command: ArgumentParser) -> None:
    command.add_argument(
        "--sources", required=True, help="a folder of tables, or a JDBC URL"
    )


def _window(command: ArgumentParser) -> None:
    command.add_argument(
        "--months", type=positive, default=DEFAULT_MONTHS, help="the look-back"
    )
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="its end in UTC (now)",
    )


def _templates(command: ArgumentParser) -> None:
    command.add_argument(
        "--templates", help="a folder with two SQL files that define the extract"
    )
    command.add_argument("--course-template", default=templates.COURSE_TEMPLATE)
    command.add_argument("--comments-template", default=templates.COMMENTS_TEMPLATE)


def _targets(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder or name of the data table"
    )
    command.add_argument(
        "--state", required=True, help="the folder or name of the state table"
    )
    place = command.add_mutually_exclusive_group()
    place.add_argument(
        "--catalog", action="store_true", help="they are tables of Spark's catalog"
    )
    place.add_argument(
        "--target-url", help="the JDBC URL of a database that holds those tables"
    )


def _bucket(command: ArgumentParser) -> None:
    command.add_argument(
        "--bucket", required=True, help="the folder of the TSV objects"
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result; else it is previewed"
    )


def build_parser() -> ArgumentParser:
    root = ArgumentParser(
        "peerlake", description="Sync and analyse peer-review comments."
    )
    root.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING", "ERROR"], default="INFO"
    )
    subparsers = root.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in options:
            add_options(command)
        return command

    init = add(commands.init, _targets)
    init.add_argument("--bucket", help="also create a bucket in this folder")
    init.add_argument(
        "--copy-from", help="a snapshot folder whose two targets are taken over"
    )

    sync = add(commands.sync, _sources, _window, _templates, _targets)
    sync.add_argument(
        "--upload-to", metavar="BUCKET", help="also export every active course"
    )
    sync.add_argument(
        "--first-run", action="store_true", help="the state table may be missing"
    )
    sync.add_argument(
        "--replace-returning",
        action="store_true",
        help="new courses replace their old rows too",
    )
    add(commands.plan, _sources, _window, _templates, _targets, _output)
    add(commands.sync_content, _sources, _window, _targets)
    add(commands.upsert, _sources, _window, _targets)
    add(commands.backfill, _sources, _targets).add_argument(
        "--batches", type=positive, default=8
    )
    add(commands.refresh_course, _sources, _targets).add_argument("course_id", type=int)
    add(commands.refresh_names, _sources, _targets)
    add(commands.erase_removed, _sources, _targets, _bucket, _output)
    add(commands.repair_duplicates, _sources, _targets)
    add(commands.rebuild_state, _targets)
    archive = add(commands.archive, _sources, _targets)
    archive.add_argument("--cutoff", type=datetime.fromisoformat, required=True)
    add(commands.reset, _targets).add_argument(
        "--yes", action="store_true", required=True
    )

    follow = add(commands.follow, _sources, _window)
    follow.add_argument(
        "--inbox", required=True, help="where Parquet files of comments land"
    )
    follow.add_argument("--table", required=True, help="the folder of the flat rows")
    follow.add_argument(
        "--checkpoint", required=True, help="the folder that records the progress"
    )

    train = add(commands.train, _sources)
    train.add_argument(
        "--labels", required=True, help="the Parquet table of hand-coded comments"
    )
    train.add_argument("--test-from", type=datetime.fromisoformat, required=True)
    train.add_argument("--model", required=True, help="a new folder for the model")
    add(commands.score, _targets).add_argument("--model", required=True)

    add(commands.export, _sources, _window, _templates, _bucket)
    add(commands.export_changed, _sources, _window, _bucket)
    add(commands.list_objects, _bucket, _output)
    add(commands.read_objects, _bucket, _output)
    download = add(commands.download, _bucket)
    download.add_argument("object_name")
    download.add_argument("file")
    download_objects = add(commands.download_objects, _bucket, _output)
    download_objects.add_argument("destination")
    download_objects.add_argument("--object-name", help="copy only this object")
    add(commands.expired_files, _bucket, _output)

    query = add(commands.query, _output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("folder", help="the snapshot's folder of Parquet tables")
    return root
