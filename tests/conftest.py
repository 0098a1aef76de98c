from pathlib import Path

import pytest

from lapsewatch.operators.skew import HOT_KEY_ROWS_SETTING
from lapsewatch.session import get_or_create_session
from tests import made_up
from tests.support import settings

# The suite generates thousands of classes but little data; these flags cut runtime by about 25%.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def nothing_is_saved_in_the_working_folder():
    existing_paths = set(Path().iterdir())
    yield
    new_folders = [
        path for path in set(Path().iterdir()) - existing_paths if path.is_dir()
    ]
    assert not [path for folder in new_folders for path in folder.rglob("version=*")]


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small data: hot keys, many range partitions, shuffle joins."""
    conf_overrides = {
        HOT_KEY_ROWS_SETTING: "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
