from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data) -> str:
    return str(data / "sf0.01")
