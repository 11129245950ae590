import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    from tests.support import sf_dir
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    from tests.support import sf_dir
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.support import sf_dir
    return sf_dir("odd")
