import tempfile

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tillroll-warehouse-"),
    }
    session = build_session("tillroll-tests", master="local[4]", conf=conf, log_level="ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="tillroll-test-")
