import pytest

from churnlens.llm.corpus import DOCUMENTS
from tests.llm.texts import make_edge_case_documents


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a documents DataFrame from (id, text) pairs.

    Extra columns reuse the operators' internal column names to expose name collisions.
    """

    def create_documents_df(pairs, partitions=3):
        rows = [
            (doc_id, text, ("en", "de", None)[i % 3], None, None)
            for i, (doc_id, text) in enumerate(pairs)
        ]
        docs = spark.createDataFrame(rows, DOCUMENTS.ddl).repartition(partitions)
        colliding_columns = "score kept spans ids label key node group start tag id row rows count entry".split()
        return docs.selectExpr("*", *(f"'x' AS `{name}`" for name in colliding_columns))

    return create_documents_df


@pytest.fixture(scope="session")
def odd_pairs():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(frame, odd_pairs):
    return frame(odd_pairs)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([])


@pytest.fixture(scope="session")
def label_frame(spark):
    return lambda pairs: spark.createDataFrame(list(pairs), "doc_id long, label int")
