import os
import tempfile

import pytest

from sparktext.session import ensure_checkpoint_dir, local_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers start from the JVM's environment; let them import the package.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)
    session = local_session(cores=8, shuffle_partitions=8, app="sparktext-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="sparktext-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def con(tables_dir):
    from tests.helpers import duck
    return duck(tables_dir)
