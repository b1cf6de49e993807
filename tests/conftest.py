import os
import sys
import uuid
from contextlib import suppress
from pathlib import Path
from threading import Event, Thread, Timer

import pytest
from py4j.protocol import Py4JJavaError

from peerlake.plans.targets import Targets
from peerlake.session import build_session
from peerlake.sources.bucket import Bucket
from peerlake.sources.jdbc import Database
from tests.campus import make_edge_case_campus
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving time exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Detroit",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable auto-broadcast and partition coalescing so small tables shuffle like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def lost_shuffles(spark):
    """Drop each shuffle's map output once, as soon as any exists, and yield the affected IDs."""
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    lost_ids = set()
    tracker = context.env().mapOutputTracker()
    first_id = context.newShuffleId()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in (
                set(range(first_id, max(lost_ids, default=first_id) + 10)) - lost_ids
            ):
                # A shuffle that has just been cleaned up is no longer registered with the tracker.
                with suppress(Py4JJavaError):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        lost_ids.add(shuffle_id)

    fault_injector = Thread(target=drop_map_outputs)
    # Dropping output without notifying the scheduler can hang a job, so fail after a timeout.
    watchdog = Timer(180, context.cancelAllJobs)
    fault_injector.start()
    watchdog.start()
    yield lost_ids
    watchdog.cancel()
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def snapshot_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **make_edge_case_campus(seed=2)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def targets(spark, tmp_path) -> Targets:
    """Create empty warehouse and state tables."""
    tables = Targets.in_folders(
        spark, str(tmp_path / "warehouse"), str(tmp_path / "state")
    )
    return Targets(tables.warehouse.create(), tables.state.create())


@pytest.fixture
def bucket(spark, tmp_path) -> Bucket:
    """Create an empty bucket that splits even small objects into multiple part files."""
    return Bucket(spark, str(tmp_path / "the bucket"), records_per_part=10).create()


@pytest.fixture
def database(spark) -> Database:
    """Return an empty in-memory Derby database embedded in the Spark JVM. It opens no port."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(spark, url, max_connections=3, ids_per_connection=2)
