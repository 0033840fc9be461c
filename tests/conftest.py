import os
import tempfile

import pytest

from tidemark.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(8, shuffle_partitions=8)
    session.conf.set("tidemark.warehouse.dir", os.path.join(scratch, "warehouse"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
