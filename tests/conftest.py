import os
import tempfile

import pytest

from pathcast.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the source tables at one scale; TEST_DATA_DIR names their parent."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pathcast-tests-")
    session = build_session(
        "local[*]",
        app_name="pathcast-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "pathcast.output.dir": os.path.join(scratch, "tables"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="pathcast-case-")
