"""Fixtures shared by all tests."""

import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from pagelake.registry import get_named_queries
from pagelake.session import build_session
from pagelake.sources.lake import Lake
from tests.exports import generate_edge_case_tables, write_export

# Each example runs a Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "pagelake-tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["typical_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on an export of the given rows, and return its rows as a multiset."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> Counter:
        result = get_named_queries()[name](spark, write_export(tmp_path, tables))
        return Counter(
            zip(*result.select(*columns or "*").toArrow().to_pydict().values())
        )

    return run_query
