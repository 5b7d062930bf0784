"""Fixture for the sample corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples):
    """The folder that holds 1,000 sample documents with their pages, embeddings and benchmark."""
    return str(samples / "sf0.01")
