import os

import pytest

from ledgermill import Warehouse, get_session
from ledgermill.queries.trial_runs import create_temp_warehouse
from tests import odd_books, small_bank
from tests.helpers import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_books():
    """Return the directory of sample extracts, which contain about 30,000 postings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def untidy_books(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("untidy"), odd_books.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def small_books(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("small"), small_bank.TABLES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bank(spark, small_books):
    """Return a warehouse loaded with the detail tables of the ``small_bank`` dataset."""
    return create_temp_warehouse(spark, small_books)
