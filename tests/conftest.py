"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import pytest

from tallyforge.session import build_session
from tallyforge.sources.tables import SCHEMAS
from tests.odd_rows import edge_case_tables
from tests.support import add_parquet_file, data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Process larger synthetic tables in tasks rather than during query planning.
            "spark.sql.execution.arrow.localRelationThreshold": "100kb",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving time exposes unintended shifts of timestamp_ntz values.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in edge_case_tables().items():
        add_parquet_file(folder, name, rows[::2])
        add_parquet_file(folder, name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_parquet_file(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
