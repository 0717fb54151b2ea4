import os
import tempfile

import pytest

from clickwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("clickwise-tests", cores=8, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]
