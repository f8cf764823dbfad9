from functools import partial

import pytest

from careloom.session import build_session, small_table
from tests.odd_rows import write_edge_case_warehouse
from tests.support import warehouse_path


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("careloom tests", settings)


@pytest.fixture(scope="session")
def warehouse():
    return warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory):
    """Return a copy of the smallest warehouse with edge-case rows added to every table."""
    return write_edge_case_warehouse(
        warehouse_path("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def several_shards():
    """Lower the shard size so that training on a few hundred rows uses multiple partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("careloom.models.shards._MAX_SHARD_ROWS", 100)
        yield
