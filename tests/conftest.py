import pytest

from foldcast.session import build_session
from foldcast.workspace import Workspace
from tests.damage import write_corrupted_copy
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "foldcast tests",
        {
            # Retry a failed task once, since tasks are also retried on a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture(scope="session")
def damaged(tmp_path_factory):
    """Path to a copy of the smallest dataset with extra nulls, duplicates and a hot key."""
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(get_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to get the plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
