"""Shared fixtures for the Spark session, sample data and small test DataFrames."""

from __future__ import annotations

import os

import pytest
from ledgercast.operators.skew import MAX_GROUP_ROWS_KEY
from ledgercast.session import build_session
from ledgercast.sources.change_log import BUCKET_ROWS_KEY


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture
def table(spark):
    def create_df(schema, *rows):
        return spark.createDataFrame(list(rows), schema).coalesce(2)

    return create_df


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes a DataFrame as Parquet and returns its path."""

    def write_parquet(df, name):
        path = str(tmp_path / f"{name}.parquet")
        df.write.parquet(path, "overwrite")
        return path

    return write_parquet


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size limit so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MAX_GROUP_ROWS_KEY, "5")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_KEY)


@pytest.fixture
def small_buckets(spark):
    """Target about 100 rows per bucket in streaming tables so that small tables span many buckets."""
    spark.conf.set(BUCKET_ROWS_KEY, "100")
    yield
    spark.conf.unset(BUCKET_ROWS_KEY)
