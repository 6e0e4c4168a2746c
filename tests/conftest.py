import os
import tempfile

import pytest

from dichot.session import build_session, ensure_package_on_workers


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="dichot-test-ckpt-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_package_on_workers(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dichot-test-")
