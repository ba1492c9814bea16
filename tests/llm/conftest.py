import pytest

from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture
def odd(spark):
    """Return edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(create_df(spark, make_edge_case_documents()))


@pytest.fixture
def no_documents(spark):
    return create_df(spark, [])
