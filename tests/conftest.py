import os

import pytest

from docktide.session import build_session
from docktide.sources.warehouse import Warehouse
from tests import messy

pytest.register_assert_rewrite("tests.comparing")

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # Tests run the same small jobs repeatedly. These settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    # Results must not depend on the session time zone. This one has DST and a half-hour offset.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", TEST_SETTINGS)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    messy.write_table_slices(messy.generate_tables(), data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override session config values for the duration of one test."""
    original_values = {}

    def override_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
