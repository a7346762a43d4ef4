import os

import pytest

from pricelab.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="pricelab-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]
