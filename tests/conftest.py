import pytest
from pyspark.sql import SparkSession

from stallbook.session import LOCAL_TUNING
from stallbook.sources.warehouse import Warehouse
from tests.awkward_shop import generate_edge_case_tables
from tests.support import large_table_settings, settings, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=LOCAL_TUNING)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request, spark):
    """Run a test twice: with the default settings and with large-table query plans forced."""
    with settings(
        spark, large_table_settings(8) if request.param == "large_plan" else {}
    ):
        yield


@pytest.fixture
def large_plan(spark):
    with settings(spark, large_table_settings(50)):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
