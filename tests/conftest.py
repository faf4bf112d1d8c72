import os
import tempfile

import pytest

from cohortlens.session import local_session

# The folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("cohortlens-tests", cores=8, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="cohortlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")
