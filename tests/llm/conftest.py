import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the data directory for 1,000 documents with their labels, pages and embeddings."""
    return str(data_root / "sf0.01")
