import os
import tempfile

import pytest

from kopilka.session import build_session, ship_code


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="kopilka-test-")
    session = build_session("local[4]", app_name="kopilka-tests", shuffle_partitions=4, driver_memory="6g",
                            extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                                   "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    ship_code()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the landed test tables at sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")
