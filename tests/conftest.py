"""Fixtures for the shared Spark session and the landing table directories."""

import os

import pytest

from airweft.operators.layout import MAX_ROWS_SETTING
from airweft.operators.series import MAX_BROADCAST_SETTING
from airweft.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        "spark.python.unix.domain.socket.enabled": "true",
        # Jobs on small tables finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("airweft-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tiny_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset plus handwritten edge-case rows."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def cut_series_above(spark):
    """Yield a function that forces the plans for skewed and high-cardinality sites in one test."""

    def set_thresholds(max_rows: int) -> None:
        spark.conf.set(MAX_ROWS_SETTING, str(max_rows))
        spark.conf.set(MAX_BROADCAST_SETTING, "0")

    yield set_thresholds
    spark.conf.unset(MAX_ROWS_SETTING)
    spark.conf.unset(MAX_BROADCAST_SETTING)
