import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhawk.session import build_session
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.tables import Store
from tests.awkward import generate_edge_case_tables
from tests.helpers import large_data_strategies, write_tables
from tests.rows import NOW, PSEUDONYM_KEY


@pytest.fixture(scope="session", autouse=True)
def environment() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TALLYHAWK_NOW", NOW.isoformat())
        patch.setenv("TALLYHAWK_PSEUDONYM_KEY", PSEUDONYM_KEY)
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write small edge-case input tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def settings() -> Settings:
    return Settings(now=NOW)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, str(tmp_path / "out"))


@pytest.fixture
def inputs(spark, tmp_path) -> Callable[..., FileCatalog]:
    """Return a factory that builds a catalog from the given rows, leaving all other input tables empty."""
    counter = count()
    return lambda **tables: FileCatalog(
        spark, write_tables(tmp_path / f"inputs-{next(counter)}", tables)
    )


@pytest.fixture(params=["small", "large"])
def strategy(request, spark) -> Iterator[str]:
    """Run a test twice: with the default query plans and with those used for large datasets."""
    if request.param == "small":
        yield request.param
    else:
        with large_data_strategies(spark):
            yield request.param
