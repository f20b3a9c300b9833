import pytest

from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case documents with extra columns whose names collide with those used by the operators."""
    return with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
