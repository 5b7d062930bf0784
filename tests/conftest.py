"""The shared Spark session, input tables and built warehouse."""

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart import cross_checks
from salesmart.plans.build import warehouse_full_build
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
from tests.building import rows_for_table, to_arrow
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.odd_rows import edge_case_rows

SOURCE_TABLES = (
    "lineitem",
    "orders",
    "customer",
    "nation",
    "region",
    "part",
    "supplier",
)


@pytest.fixture(scope="session")
def spark():
    """A local session in which, as on a cluster, a failed task is tried again."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample tables in several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def with_odd_rows(samples, tmp_path_factory):
    """Make a folder of the sample tables of one size, with the odd rows added."""

    def make(size):
        folder = tmp_path_factory.mktemp("staging")
        extra = edge_case_rows()
        for table in {table for table, _ in extra}:
            sample = pq.read_table(samples / size / f"{table.name}.parquet")
            added = to_arrow(table.schema, rows_for_table(table, extra))
            shared = [
                name for name in added.column_names if name in sample.column_names
            ]
            combined = pa.concat_tables(
                [sample, added.select(shared)], promote_options="default"
            )
            pq.write_table(combined, folder / f"{table.name}.parquet")
        for name in SOURCE_TABLES:
            shutil.copyfile(
                samples / size / f"{name}.parquet", folder / f"{name}.parquet"
            )
        return str(folder)

    return make


@pytest.fixture(scope="session")
def data_dir(with_odd_rows):
    """The smallest sample tables, with the odd rows added."""
    return with_odd_rows("sf0.001")


@pytest.fixture(scope="session")
def check(spark, data_dir):
    """Run a job and compare its result with the statement of the same name; return the result."""

    def run(job, *arguments, source=data_dir, open_columns=()):
        result = job(spark, source, *arguments)
        assert_matches_sql(
            result, data_dir, cross_checks.build_statement(job.__name__), open_columns
        )
        return result

    return run


@pytest.fixture(scope="session")
def expected(data_dir):
    """The rows of a DuckDB query that may build on the named statements."""
    with connect_duckdb(data_dir) as connection:
        yield lambda query: connection.sql(cross_checks.complete(query)).fetchall()


@pytest.fixture(scope="session")
def built_dir(check, tmp_path_factory):
    """A complete warehouse built from ``data_dir``. Tests only read it."""
    folder = str(tmp_path_factory.mktemp("built"))
    check(warehouse_full_build, folder)
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Change session settings for the length of one test."""
    before = {}

    def change(changes):
        for name, value in changes.items():
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_dimensions(settings):
    """Let any table with more than a row or two count as too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
