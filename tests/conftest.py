import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from assetlake.session import build_session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("assetlake-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4",
                                  "spark.checkpoint.dir": str(checkpoints)})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders():
    """The feed folders the comparisons run on: a small scale and the copy with odd rows."""
    root = data_dir()
    return [str(p) for p in (root / "sf0.01", root / "odd") if p.exists()]
