import pytest

from tests.studies import generate_edge_case_tables, write_study
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory) -> str:
    return write_study(
        tmp_path_factory.mktemp("odd study"), generate_edge_case_tables()
    )
