import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from quayline import build_session
from quayline.catalog import get_jobs
from quayline.operators import components, graphs, ordered, steps
from tests.compare import assert_scalable
from tests.snapshots import DirtySnapshotGenerator, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs generate more code than the default JVM code cache holds.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample snapshots",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    """The smallest of the sample snapshots."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples):
    """Return the path to a sample with enough history to measure the accuracy of estimates and models."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def storm(spark, tmp_path_factory):
    return write_snapshot(
        DirtySnapshotGenerator(seed=7).tables(), tmp_path_factory.mktemp("storm")
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_snapshot({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["storm", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def snapshot(spark, tmp_path_factory):
    """Return a function that writes {table: rows} to a new temporary directory."""
    return lambda tables: write_snapshot(tables, tmp_path_factory.mktemp("snapshot"))


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Yield a function that runs the jobs for the module's selected tests concurrently.

    It returns one future per job, each resolving to (DataFrame, Arrow table).
    """
    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        result = get_jobs()[name](spark, data_dir)
        return result, result.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda data_dir: {
            name: pool.submit(run_job, name, data_dir) for name in job_names
        }


@pytest.fixture(scope="session", autouse=True)
def only_scalable_writes():
    """Run `assert_scalable` on every Parquet write in every test, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **options):
        assert_scalable(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task size limits so that test data exercises the hot-key and large-graph code paths."""
    monkeypatch.setattr(ordered, "EVENTS_PER_TASK", 60)
    monkeypatch.setattr(ordered, "EVENTS_PER_ROW", 4)
    monkeypatch.setattr(steps, "BLOCK_BITS", 3)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 50)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that a test writes to Parquet, including intermediate tables."""
    dfs, original_write = [], DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return dfs


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast join threshold so that a table of a few thousand rows is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
