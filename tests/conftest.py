"""Fixtures for the local Spark session and the end-to-end test corpora."""

import os

import pytest

from tests import handmade
from tests.support import Corpus
from uttermill.session import build_session

SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # The tests run thousands of small jobs and need little Spark UI history.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
}


def pytest_addoption(parser):
    parser.addoption(
        "--corpus",
        action="append",
        help="handmade, empty, or a folder in TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "corpus" in metafunc.fixturenames:
        default_names = getattr(metafunc.module, "CORPORA", ["handmade"])
        corpus_names = metafunc.config.getoption("corpus", None) or default_names
        metafunc.parametrize("corpus", corpus_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def handmade_corpus(spark, tmp_path_factory):
    return Corpus(spark, handmade.write_tables(tmp_path_factory.mktemp("handmade")))


@pytest.fixture(scope="session")
def sample_corpus(spark):
    return Corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def corpus(request, spark, tmp_path_factory):
    if request.param == "handmade":
        return request.getfixturevalue("handmade_corpus")
    if request.param == "empty":
        return Corpus(
            spark, handmade.write_tables(tmp_path_factory.mktemp("empty"), empty=True)
        )
    return Corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def settings_for_test(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(settings_for_test, monkeypatch):
    """Disable auto-broadcast joins and small-input optimizations to simulate a full-size corpus."""
    settings_for_test({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("uttermill.cluster.SMALL_INPUT_BYTES", 0)
