"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sealframe.sources.schemas import SCHEMAS
from tests.support import odd_rows
from tests.support.books import ReferenceDataset

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Datasets that every job is tested against: the generated "odd_rows", "no_rows" and
# "no_active_kek", or any directory in TEST_DATA_DIR. A ":shuffled" suffix disables auto-broadcast.
_FOLDERS = os.environ.get(
    "SEALFRAME_TEST_FOLDERS", "odd_rows,sf0.001,odd_rows:shuffled"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a non-UTC time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> ReferenceDataset:
    return ReferenceDataset(odd_rows.write_folder(tmp_path_factory.mktemp("odd_rows")))


@pytest.fixture(scope="session")
def no_rows(spark, tmp_path_factory) -> ReferenceDataset:
    data_dir = tmp_path_factory.mktemp("no_rows")
    return ReferenceDataset(
        odd_rows.write_folder(data_dir, **dict.fromkeys(SCHEMAS, []))
    )


@pytest.fixture(scope="session")
def no_active_kek(odd, tmp_path_factory) -> ReferenceDataset:
    disabled_keys = [row._replace(key_enabled=False) for row in odd.key_vault]
    return ReferenceDataset(
        odd_rows.write_folder(
            tmp_path_factory.mktemp("no_active_kek"), key_vault=disabled_keys
        )
    )


@pytest.fixture(scope="session", params=_FOLDERS.split(","))
def folder(request) -> tuple[ReferenceDataset, bool]:
    fixture_names = {
        "odd_rows": "odd",
        "no_rows": "no_rows",
        "no_active_kek": "no_active_kek",
    }
    dataset_name, _, shuffled = request.param.partition(":")
    if dataset_name in fixture_names:
        return request.getfixturevalue(fixture_names[dataset_name]), bool(shuffled)
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / dataset_name), bool(
        shuffled
    )


@pytest.fixture
def books(request, folder) -> ReferenceDataset:
    dataset, shuffled = folder
    if shuffled:
        request.getfixturevalue("no_broadcast")
    return dataset


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
