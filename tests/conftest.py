import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from fieldwork.session import build_session
    s = build_session("local[*]", shuffle_partitions=8,
                      conf={"spark.ui.showConsoleProgress": "false"})
    # a local scratch folder for checkpoints and outputs, only when the session has none
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwork-ckpt-", dir="/tmp"))
    s.conf.set("fieldwork.output.dir", tempfile.mkdtemp(prefix="fieldwork-out-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="fieldwork-test-", dir="/tmp")
