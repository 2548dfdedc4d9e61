from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span multiple batches, as they do in a large table."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
