import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regiolens-tests-")
    session = (SparkSession.builder.master("local[8]").appName("regiolens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


FEED_COLUMNS = ["time_start", "time_end", "model", "launched", "destroyed", "affected_region",
                "target_main", "launch_place", "carrier", "source", "note"]

# Alias dictionary invented for the tests: three provinces with short, native and city names.
ALIASES = [
    ("amber province", "Amber Province", "canonical"), ("amber", "Amber Province", "short"),
    ("амбер", "Amber Province", "native"), ("birchton", "Amber Province", "city"),
    ("basalt province", "Basalt Province", "canonical"), ("basalt", "Basalt Province", "short"),
    ("cobalt province", "Cobalt Province", "canonical"), ("cobalt", "Cobalt Province", "short"),
    ("kobalt", "Cobalt Province", "variant"),
]


def feed_frame(spark, rows):
    """Raw feed rows as dicts; absent columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in FEED_COLUMNS))


def alias_frame(spark):
    return spark.createDataFrame(ALIASES, "alias string, region string, kind string")
