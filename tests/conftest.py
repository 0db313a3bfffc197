import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderforge.session import apply_recommended, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("orderforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    apply_recommended(session)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    session.conf.set("orderforge.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark, tmp_path_factory):
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root
