from __future__ import annotations

import pytest

from forecourt import Target
from tests.odd_rows import build_edge_case_dataset
from tests.sample import SampleDataBuilder
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def empty_sample(spark, tmp_path) -> SampleDataBuilder:
    return SampleDataBuilder(tmp_path / "source")


@pytest.fixture
def sample(empty_sample) -> SampleDataBuilder:
    """Return a dealership dataset containing only one complete store."""
    empty_sample.head_office()
    return empty_sample


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def odd_sample(spark, tmp_path_factory) -> SampleDataBuilder:
    return build_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_source(odd_sample) -> str:
    return odd_sample.save()
