"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample tables at several scale factors."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from candlelake.session import build_session
from tests.samples import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST that is far from the exchange's.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landed")


@pytest.fixture
def intermediates(spark, monkeypatch):
    """Record the column names of every DataFrame that is checkpointed or written to Parquet during the test."""
    recorded_columns = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        recorded_columns.append(set(df.columns))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        recorded_columns.append(set(writer._df.columns))
        original_parquet(writer, path)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_columns
