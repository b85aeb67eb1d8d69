import os
import tempfile

import pytest

from coverledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="corpus-tests-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
