"""Fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return null, empty, very long, tied and duplicate documents, with conflicting extra column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))
