"""Shared fixtures for the Spark session and source table directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from stallwise.clock import pin_today
from stallwise.session import build_session
from stallwise.sources.literals import literal_table
from tests.messy import generate_messy_tables
from tests.tables import TODAY, write_tables


@pytest.fixture(scope="session", autouse=True)
def frozen_day():
    pin_today(TODAY)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of queries too short to benefit from the JVM's optimizing JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Fail on accidental cross joins instead of just running slowly.
        "spark.sql.crossJoin.enabled": "false",
        # This zone has a DST transition on 2024-03-10, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor (sf0.001, sf0.01, sf0.1) to its data directory."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes source tables (empty by default) and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema string."""

    def create_df(rows, schema: str):
        columns = StructType.fromDDL(schema).names
        return literal_table(spark, [dict(zip(columns, row)) for row in rows], schema)

    return create_df


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides a session config value for the duration of the test."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: no broadcasts, many partitions, hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("stallwise.operators.joins.BLOCK_ROWS", 5)
