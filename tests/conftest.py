import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = (
    "contact", "contact_type", "dealer_trial", "dealer_link", "dealer_enrollment", "shop_config",
    "vehicle", "vin_pattern", "trx", "trx_document", "line_item", "part_pool",
    "program_line", "countrymaster", "currencymaster", "manufacturer",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from partsmart.session import builder

    session = (
        builder(master="local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partsmart-test-"))
    yield session
    session.stop()
