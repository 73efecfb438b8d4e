import os
from collections import Counter

import pytest

from fundspark.session import CHECKPOINT_SETTING, build_session
from fundspark.workspace import Workspace
from tests import awkward_tables, processes
from tests.support import configured


def pytest_runtestloop(session):
    """Run test modules across $TEST_PROCESSES processes (default: one per two cores, up to four)."""
    modules = [
        path for path, _ in Counter(test.path for test in session.items).most_common()
    ]
    num_processes = min(
        int(os.environ.get("TEST_PROCESSES", min(os.cpu_count() // 2, 4))), len(modules)
    )
    options = session.config.option
    if (
        num_processes < 2
        or session.testsfailed
        or options.collectonly
        or options.usepdb
    ):
        return None
    processes.run_modules(session, modules, num_processes)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # For jobs this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            # Code generation takes longer than running the plan on a few rows.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables' sf0.01",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-input plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield
