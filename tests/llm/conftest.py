import pytest

from tests.support import configured


@pytest.fixture(autouse=True, scope="package")
def as_on_a_large_corpus(spark):
    """Disable automatic broadcast joins so that query plans resemble those on a large corpus."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, settings):
        yield
