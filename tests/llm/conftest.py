"""Fixtures for the corpus operators."""

import pytest

from lodgehouse.llm.corpus import configure_session


@pytest.fixture(scope="session")
def spark(spark):
    return configure_session(spark)
