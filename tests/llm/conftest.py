import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use enough shuffle partitions to parallelize each stage without many Python workers."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
