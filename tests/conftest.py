import os
import tempfile

import pytest

from civitas.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one test scale (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="civitas-tests")
    work = tempfile.mkdtemp(prefix="civitas-tests-")
    session.conf.set("civitas.work.dir", work)
    yield session
    session.stop()
