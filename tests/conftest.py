import os
import sys
from pathlib import Path

import pytest

from chainkpi.session import build_session
from chainkpi.sources.warehouse import Warehouse

# Reduce JVM overhead on small test data: the optimizing JIT compiler costs more time than it saves, and so does
# the spawn helper process used when Hadoop sets permissions on each local file.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism="
    + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN"),
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC so that every test also checks that results are time zone independent.
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
