import os
import tempfile

import pytest

from termsync.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="termsync-tests-", dir="/tmp")
    session = build_session("local[4]", "termsync-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": folder})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
