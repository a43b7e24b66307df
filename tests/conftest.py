import os
import sys
import tempfile
from pathlib import Path

import pytest

_TESTS = Path(__file__).resolve().parent
sys.path.insert(0, str(_TESTS.parent))
# Python workers import test helpers (such as scripted transports) by module name.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(_TESTS), str(_TESTS.parent)] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from regsync.session import build_session

    work = tempfile.mkdtemp(prefix="regsync-test-")
    session = build_session(master="local[*]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.regsync.outputDir": f"{work}/outputs",
    })
    yield session
    session.stop()
