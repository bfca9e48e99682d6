import os
from pathlib import Path

import pytest

from aedes.session import local_session
from aedes.sources import tables


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="aedes-tests")
    yield s
    s.stop()


@pytest.fixture(autouse=True)
def a_batch_for_each_file(monkeypatch):
    """Every file is a micro-batch of its own, so that streams of small files have several."""
    monkeypatch.setattr(tables, "BATCH_BYTES", 1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


def rows(df, *cols):
    """Collected rows as plain tuples, sorted, for order-free comparison."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
