"""Fixtures for the Spark session, empty lakehouses and landing zones, and fault injection."""

from __future__ import annotations

import pytest

from tillhouse import Lakehouse, LandingZone
from tillhouse.session import build_session
from tillhouse.sources.files import Folder

# For tiny jobs, JIT optimisation and checksum files cost more than the work itself.
SMALL_JOB_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "4",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = SMALL_JOB_SPARK_CONF | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake house"))


@pytest.fixture
def zone(tmp_path):
    return LandingZone(str(tmp_path / "landing zone"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_after(monkeypatch):
    """Inject a failure immediately after the next commit to the given table."""
    original_publish = Folder.publish
    crash_tables = []

    def publish_then_crash(folder: Folder, staged_file: str, name: str) -> None:
        original_publish(folder, staged_file, name)
        if (
            crash_tables
            and folder.path.endswith(crash_tables[0])
            and not name.startswith("schema")
        ):
            raise RuntimeError(f"staged crash after {crash_tables.pop()}")

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    return crash_tables.append
