from __future__ import annotations

import pytest

from corpus_rows import frame, rows


@pytest.fixture(scope="session")
def data():
    return rows()


@pytest.fixture(scope="session")
def docs(spark, data):
    return frame(spark, data).cache()


@pytest.fixture(scope="session")
def none(spark):
    return frame(spark, [])
