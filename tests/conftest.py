"""Shared fixtures for the Spark session and marketplace datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lanewise import Marketplace, Warehouse, build_session
from tests.marketplaces import (
    build_small_marketplace,
    generate_messy_marketplace,
    write_tables,
)
from tests.sessions import SMALL_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a daylight saving time zone. Results must not depend on the zone."""
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the generated marketplace dataset of about 11,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_marketplace(), files=2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), build_small_marketplace())


@pytest.fixture(scope="session")
def shop(spark, shop_dir) -> Marketplace:
    return Marketplace.from_parquet(spark, shop_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
