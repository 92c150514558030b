import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from changeloom.session import build_session
    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = build_session("local[4]", "changeloom-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": str(ckpt)})
    s.sparkContext.setCheckpointDir(str(ckpt))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)
