import os
from pathlib import Path

import pytest

from echoless import build_session
from echoless.settings import ROWS_PER_GROUP_KEY
from tests.awkward_tables import write_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    # This time zone switches to DST during the week of the test data, exposing any dependence on the session time zone.
    session = build_session(
        "echoless tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The remaining settings only reduce startup overhead for the many small jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size threshold to 12 rows so that small inputs exercise the skew-handling code paths."""
    with setting(spark, ROWS_PER_GROUP_KEY, 12):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_groups(request):
    """Run a test with and without splitting skewed groups."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_groups")
