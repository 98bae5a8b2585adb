"""Fixtures for the generated corpus tables and the vocabulary."""

import pytest

from tallyhouse.llm import recipe
from tests.support import read_exported_table


@pytest.fixture(scope="session")
def documents(generated_export) -> list[dict]:
    return read_exported_table(generated_export, "documents")


@pytest.fixture(scope="session")
def vocabulary():
    return recipe.vocabulary()
