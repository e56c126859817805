from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventknit.jobs.outputs import Outputs
from eventknit.operators import contexts, skew
from eventknit.session import build_session
from tests.support.awkward import awkward_tables
from tests.support.tables import StreamInputFolder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session with task retries and a time zone that observes daylight saving.

    Results must not depend on either setting.
    """
    session = build_session(
        "eventknit tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables, at a scale factor with realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "inbox", "service_logs")


@pytest.fixture
def outputs(tmp_path: Path) -> Outputs:
    return Outputs(str(tmp_path / "job"))


@pytest.fixture(params=["no key is hot", "some keys are hot", "all keys are hot"])
def any_skew(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch hot-key detection so small inputs use the regular plan, the hot-key plan, or both."""
    hot_key_stubs = {
        "no key is hot": lambda df, key: None,
        "some keys are hot": lambda df, key: F.xxhash64(key) > 0,
        "all keys are hot": lambda df, key: F.lit(True),
    }
    for module in (skew, contexts):
        monkeypatch.setattr(module, "hot_key_test", hot_key_stubs[request.param])
