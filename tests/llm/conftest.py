import pytest
from pyspark.sql import SparkSession

from hazecast.llm.joins import BROADCAST_ROWS_SETTING
from hazecast.llm.vocabulary import Vocabulary
from hazecast.operators.skew import SAFE_GROUP_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that never broadcasts lookup tables and treats any key as potentially skewed."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(SAFE_GROUP_SETTING, "1")
    return session


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])
