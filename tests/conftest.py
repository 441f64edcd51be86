import os

import pytest

from flowwarden.operators import ordering
from flowwarden.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def out(tmp_path):
    """A folder that does not exist yet, for a job's output."""
    return str(tmp_path / "out")


@pytest.fixture(params=["one block", "many blocks"])
def either_blocking(request, monkeypatch):
    """Run a test with both the single-block plan for small inputs and the multi-block plan for large ones."""
    monkeypatch.setattr(
        ordering, "MIN_ROWS_PER_BLOCK", 1 if request.param == "many blocks" else 10**9
    )
