import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from firmbook import RawRegistry, TableStore, build_session
from firmbook.plans.ingest.loading import load_tables
from tests import awkward
from tests.support import force_large_input_paths, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), **awkward.make_extracts())


@pytest.fixture(scope="session")
def awkward_store(spark, awkward_data, tmp_path_factory) -> TableStore:
    """Return a shared store loaded with the edge-case extracts, for read-only tests."""
    store = TableStore(spark, tmp_path_factory.mktemp("store"))
    load_tables(RawRegistry(spark, awkward_data).raw, store)
    return store


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store [1]")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given rows."""
    return lambda query, **rows: query(spark, write_extracts(tmp_path, **rows))


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    force_large_input_paths(monkeypatch)
