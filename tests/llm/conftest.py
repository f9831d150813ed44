"""Corpus-specific overrides of the edge-case and empty dataset fixtures."""

import pytest
from hypothesis import HealthCheck, settings

from tests.llm import corpora

settings.register_profile(
    "patient", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("patient")


@pytest.fixture(scope="package")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write(
        corpora.make_edge_case_tables(), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="package")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write({}, tmp_path_factory.mktemp("empty-corpus"))
