import os
from itertools import count
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.sources.literals import create_empty_df
from martwright.sources.locations import Location
from martwright.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A non-UTC zone with daylight saving exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    """Return a directory of raw tables: typical data, or edge cases with nulls and duplicates."""
    data_dir = data_root / request.param
    if request.param == "odd" and not data_dir.exists():
        pytest.skip("this data set has no odd tables")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def at_scale(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs use large-scale plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects a single failure just before a commit to the named table."""

    def inject_failure(table: str, after_writes: int = 0) -> None:
        original_create = Location.create
        write_counter = count()

        def failing_create(location: Location, content: bytes) -> None:
            if (
                f"/{table}/_versions/" in location.path
                and next(write_counter) == after_writes
            ):
                raise InterruptedError(f"stopped before publishing {table}")
            original_create(location, content)

        monkeypatch.setattr(Location, "create", failing_create)

    return inject_failure
