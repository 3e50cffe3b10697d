"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from larder.session import build_session
from larder.toolkit.sequences import HOT_GROUP_ROWS_KEY
from tests.support import awkward
from tests.support.rows import settings, write_dataset

# Force cluster-like query plans (no broadcast joins, hot groups sliced) in a time zone with DST.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_GROUP_ROWS_KEY: "0",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark):
    """Yield the sample dataset with default plans, then the edge-case one with cluster-like plans."""
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_folder")
