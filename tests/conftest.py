from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.fleets import generate_adversarial_fleet, write_input_tables
from volkeeper.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Keep Spark from evicting stages in a long session before a test sums their metrics.
            "spark.ui.retainedStages": "1000000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone. This one has a DST change in the test data.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Return an input directory containing an adversarial fleet dataset."""
    return write_input_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_fleet(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return an input directory in which every table is empty."""
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def fleet(tmp_path):
    """Return a function that writes the given tables to an input directory and returns its path."""
    return lambda **tables: write_input_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    """Return an unused output path for a store."""
    return str(tmp_path / "store")
