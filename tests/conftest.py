import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from wirekind.models.forest import QUICK_FOREST_TRAINER
from wirekind.models.svm import QUICK_SVM_TRAINER
from wirekind.operators import ordering
from wirekind.plans.catalog import discover_queries
from wirekind.sources.store import TableStore

pytest.register_assert_rewrite("tests.support")

# Test runtime is dominated by query planning, compilation and file creation rather than data volume.
_SMALL_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(map=_SMALL_QUERY_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_root: Path
) -> Iterator[dict]:
    """Run the queries in the ``query`` markers of the module's selected tests concurrently and yield their futures."""

    def run_query(name: str, scale_factor: str, quick: bool = False) -> pa.Table:
        options = (
            {"trainer": QUICK_SVM_TRAINER if "svm" in name else QUICK_FOREST_TRAINER}
            if quick
            else {}
        )
        return discover_queries()[name](
            spark, str(data_root / scale_factor), **options
        ).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    query_args = dict.fromkeys(
        mark.args for test in tests for mark in test.iter_markers("query")
    )
    pool = ThreadPoolExecutor(6)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request: pytest.FixtureRequest, started_queries: dict) -> pa.Table:
    """Return the result of the query named in the test's ``query`` marker."""
    return started_queries[request.node.get_closest_marker("query").args].result()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Use blocks of four frame numbers so that small captures span multiple blocks, as large ones do."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large lookup tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def split_bytes(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the input split size so that small files can be split as large ones are."""
    spark.conf.set("spark.sql.files.maxPartitionNum", 8)
    yield partial(spark.conf.set, "spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.maxPartitionNum")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
