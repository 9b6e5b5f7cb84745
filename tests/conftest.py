import os

import pytest

from tabledoc.session import start_session
from tabledoc.sources.inputs import SCHEMAS
from tabledoc.tables.stored import Database
from tests import awkward_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with a few thousand rows each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of hand-written edge-case tables, with two files per table and glob characters in its name."""
    folder = tmp_path_factory.mktemp("tables") / "awkward rows {1}"
    for name, rows in awkward_tables.TABLES.items():
        write_table(folder, name, rows[::2])
        write_table(folder, name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Input directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, tmp_path / "data [base] 100%")
