import inspect
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_tables
from wellfix.operators.skew import HOT_KEY_ROWS_CONF
from wellfix.session import build_session
from wellfix.sources.tables import BatchTable
from wellfix.sources.warehouse import Warehouse

_OUTCOMES = {}


def pytest_pyfunc_call(pyfuncitem):
    """Run a module's `side_by_side` tests concurrently when the first is reached, and report results in order.

    A single small Spark job leaves most cores idle. These tests share fixtures and must not monkeypatch anything.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if pyfuncitem not in _OUTCOMES:
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "side_by_side"
                ):
                    params = item.callspec.params if hasattr(item, "callspec") else {}
                    fixture_names = set(
                        inspect.signature(item.function).parameters
                    ) - set(params)
                    fixtures = {
                        name: pyfuncitem._request.getfixturevalue(name)
                        for name in fixture_names
                    }
                    _OUTCOMES[item] = pool.submit(item.function, **params, **fixtures)
    _OUTCOMES.pop(pyfuncitem).result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Resolve a dataset directory: `tables("sf0.01")` for a scale factor, or `tables("awkward")` for edge cases."""
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return lambda name: (
        edge_case_dir
        if name == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], name)
    )


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a hot-key threshold of 20 rows, so that small inputs exercise skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    return session


@pytest.fixture(scope="session")
def new_warehouse_folder(spark, tmp_path_factory):
    """Return a factory of warehouse openers. Each reopens one directory under new schema names to simulate a restart."""

    def make_opener():
        root = str(tmp_path_factory.getbasetemp() / uuid.uuid4().hex)
        return lambda: Warehouse(spark, root, f"test_{uuid.uuid4().hex}_")

    return make_opener


@pytest.fixture
def open_warehouse(new_warehouse_folder):
    return new_warehouse_folder()


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()


@pytest.fixture(scope="session")
def die_after():
    """Return a function that injects a job failure right after a given number of batch writes to a warehouse."""
    original_put = BatchTable.put
    remaining_writes = {}

    def put_and_count(table, batch, rows):
        original_put(table, batch, rows)
        for prefix in filter(table.name.startswith, list(remaining_writes)):
            remaining_writes[prefix] -= 1
            if not remaining_writes[prefix]:
                raise InterruptedError

    def inject_failure(num_writes, warehouse):
        remaining_writes[warehouse.prefix] = num_writes
        return warehouse

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "put", put_and_count)
        yield inject_failure


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
