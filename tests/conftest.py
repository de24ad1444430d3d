"""Shared fixtures: a local Spark session, generated input tables, and lakes in temporary directories."""

import os
import uuid
from pathlib import Path

import pytest

from commitlake.lake import Lake
from commitlake.session import build_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    """Directory of generated tables with about 4,000 flat commits."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Directory of generated tables with about 400 flat commits."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables with nulls, duplicates, ties, cycles and adversarial text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def open_lake(spark, tmp_path):
    """Return a factory that opens a lake from persisted state only, as a new process would."""
    return lambda name="lake": Lake(
        spark, str(tmp_path / name), catalog_prefix=f"t{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def lake(open_lake) -> Lake:
    return open_lake()


@pytest.fixture
def skewed_rows(spark):
    """Skewed DataFrame in which 50% of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 37 END AS key"
    return spark.range(0, 3_000, numPartitions=6).selectExpr(
        "id", key_expr, "nullif(hash(id) % 50, 7) AS value"
    )


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
