import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents
from tillhouse.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
