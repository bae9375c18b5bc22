import pytest

from lodgelens.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Skip checksum files to speed up the many small writes in the tests.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Fail any test that triggers an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large, fractional-hour UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(tmp_path):
    """Factory that writes tables from row lists, leaves the rest empty and returns the path."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path):
    """Return a warehouse output directory, named per test because its name is the namespace."""
    return str(tmp_path / tmp_path.name)
