import pytest

from tallyhouse import Warehouse, build_session
from tallyhouse.sources.scratch import Scratch
from tests.awkward import EdgeCaseBankGenerator
from tests.support import CLUSTER_LIKE_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseBankGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def kept(monkeypatch):
    """Capture the intermediate results materialized during the test as Arrow tables."""
    tables, original_keep = [], Scratch.keep

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        tables.append(materialized_df.toArrow())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    return tables
