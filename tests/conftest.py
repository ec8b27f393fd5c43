"""Session-scoped Spark and synthetic data fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import synthetic
from tidewatt.session import build_session
from tidewatt.sources.workspace import materialize

pytest.register_assert_rewrite("tests.acceptance")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the :mod:`tests.synthetic` tables to a temporary input directory and return its path."""
    return synthetic.write_inputs(
        tmp_path_factory.mktemp("generated"), synthetic.tables()
    )


@pytest.fixture(scope="session")
def rows(spark: SparkSession) -> DataFrame:
    """Return a 3,000-row panel dataset whose target depends on ``a``, ``b`` and ``kind``."""
    panel_df = spark.range(3000).selectExpr(
        "id % 7 AS series_id",
        "date_add(DATE '2015-01-01', int(id / 7)) AS obs_date",
        "sin(id) AS a",
        "cos(id * 0.37) AS b",
        "double(id % 5) AS kind",
        "sin(id * id) AS noise",
        "int(id / 1000) AS fold_no",
        "sin(id) + abs(cos(id * 0.37)) - int(id % 5 IN (1, 3)) + hash(id) / 1e10 AS net_demand",
    )
    return materialize(panel_df)
