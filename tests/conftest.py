import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clickloom.session import build_session
from clickloom.sources.catalog import CatalogTable
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a zone with DST, unlike UTC or Seoul, so tests catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("clickloom-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_dir_for_scale(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def catalog_table() -> CatalogTable:
    """Return a table reference in a database that does not exist yet."""
    return CatalogTable(f"shop_{uuid.uuid4().hex}", "clicks")
