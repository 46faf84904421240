import os

import pytest

from clicksieve import build_session
from clicksieve.sources.output import Output

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))
