import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("feedwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def lines_df(spark, lines, feed_file="f1.csv"):
    """A feed table built from literal lines."""
    return spark.createDataFrame(
        [(feed_file, i + 1, line) for i, line in enumerate(lines)], "feed_file string, line_no int, line string"
    )


@pytest.fixture
def make_lines(spark):
    def _make(lines, feed_file="f1.csv"):
        return lines_df(spark, lines, feed_file)

    return _make


@pytest.fixture
def feed_root(spark, tmp_path):
    """Write small feed tables into a folder laid out like the input data."""

    def _write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return _write
