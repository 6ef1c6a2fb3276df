import os

import pytest

from linewise.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", app_name="linewise-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture
def lines_df(spark):
    """Build a line table (path, byte_offset, line) from a list of lines."""

    def make(lines, path="f.txt", partitions=None):
        rows = []
        offset = 0
        for line in lines:
            rows.append((path, offset, line))
            offset += len(line.encode("utf-8")) + 1
        df = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
        return df.repartition(partitions) if partitions else df

    return make
