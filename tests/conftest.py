import os
import tempfile
import uuid

import pytest

from georisk.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="georisk-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="georisk-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_tables(tmp_path):
    """Folder for small Parquet tables a test builds; its name never recurs, as saved versions go by it."""
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    return str(folder)
