import os
from pathlib import Path

import pytest

from flagpost.operators.scoring import LexiconScorer
from flagpost.session import build_session
from flagpost.sources.partitioned import BUCKETS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.rows import LEXICON, create_input_df, write_tables
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            BUCKETS_SETTING: "2",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Return the input directory, parametrized over the largest sample dataset and the edge-case dataset."""
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="session")
def scorer(spark):
    return LexiconScorer(create_input_df(spark, "sentiment_lexicon", LEXICON))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
