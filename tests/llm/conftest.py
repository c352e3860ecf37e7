import pytest

from tests.conftest import get_sample_dir


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_dir("sf0.001")
