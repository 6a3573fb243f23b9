import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bargain_radar import schemas
from bargain_radar.operators import graph
from bargain_radar.session import build_session
from tests import awkward_tables
from tests.builders import make_df, force_hot_key_splitting, subscriptions, write_tables
from tests.rig import StreamHarness

# Tests run many tiny jobs, so the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Results must be UTC in any session time zone, even with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the generated tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, duplicates, nulls and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture
def split_hot_keys(spark) -> Iterator[None]:
    with force_hot_key_splitting(spark):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request) -> None:
    """Run a test on both the small-input path and the large-input path with hot key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def pass_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every pass over an edge table."""
    plans = []
    original_materialize = graph.materialize_measuring

    def capture_plan(df, aggregate):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, aggregate)

    monkeypatch.setattr(graph, "materialize_measuring", capture_plan)
    return plans


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def wanted(spark):
    """Return one subscription that matches the default test listing and one that is invalid."""
    return make_df(spark, subscriptions("storm", "("), schemas.SUBSCRIPTIONS_SCHEMA)
