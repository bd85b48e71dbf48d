import pytest


@pytest.fixture(scope="session")
def make(spark):
    """A small table from rows, spread over a few partitions."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
