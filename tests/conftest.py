import os
from collections import defaultdict
from pathlib import Path

import pytest

from snapdiff.operators import skew
from snapdiff.session import build_session
from snapdiff.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": False,
        # Use a time zone with daylight saving time to expose unintended conversions of local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow each task to fail once, as required by the retry tests.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the skew threshold so that a key with a few thousand rows counts as hot."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1024)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def start_new_process(monkeypatch):
    """Return a function that simulates a process restart by resetting the registry of created directories."""
    return lambda: monkeypatch.setattr(
        "snapdiff.sources.workspace._made_here", defaultdict(set)
    )
