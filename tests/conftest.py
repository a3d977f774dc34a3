import os

import pytest

from stopwise.session import build_session
from tests.model_support import SCHEMA, make_synthetic_rows
from tests.support import INF, NAN, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def train(spark):
    return table(spark, SCHEMA, *make_synthetic_rows(0, 600))


@pytest.fixture(scope="session")
def holdout(spark):
    edge_case_rows = [(-1, None, *[None] * 5), (-2, None, NAN, INF, "unseen", 2, 5.0)]
    return table(spark, SCHEMA, *make_synthetic_rows(1, 200), *edge_case_rows)
