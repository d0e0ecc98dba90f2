import os
import tempfile

import pytest

from obsflow.session import build_session, shared_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="obsflow-test-")
    session = build_session("local[4]", app="obsflow-tests", shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    shared_root(session)  # registers a checkpoint folder where none is set
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
