import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def tiny_batches(set_conf):
    """Limit Arrow batches to three rows so that small inputs exercise batch boundaries."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
