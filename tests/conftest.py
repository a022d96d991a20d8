"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from classmill.limits import SETTING_PREFIX
from classmill.operators import blocks
from classmill.session import session_builder
from classmill.sources.scratch import create_scratch_schema
from classmill.sources.tracking import TrackingStore
from tests.odd_tables import (
    generate_learnable_tables,
    generate_edge_case_tables,
    write_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("classmill-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def learnable_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    tables = generate_edge_case_tables(seed=7) | generate_learnable_tables(seed=7)
    return write_folder(tmp_path_factory.mktemp("learnable"), tables)


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables(seed=7)},
    )


@pytest.fixture
def schema(spark: SparkSession) -> str:
    return create_scratch_schema(spark)


@pytest.fixture
def store(spark: SparkSession, schema: str) -> TrackingStore:
    return TrackingStore(spark, schema)


@pytest.fixture
def set_limits(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Override limits for one test so that small inputs exercise the plans for large tables."""
    overridden_keys = set()

    def override_limits(**limits: int) -> None:
        for name, value in limits.items():
            spark.conf.set(SETTING_PREFIX + name, value)
            overridden_keys.add(SETTING_PREFIX + name)

    yield override_limits
    for key in overridden_keys:
        spark.conf.unset(key)
