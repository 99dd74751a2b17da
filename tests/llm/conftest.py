"""Shared fixtures that run every operator against the same edge-case rows and an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from roadtally.llm import stages
from roadtally.llm.support.tokens import TokenEncoder
from tests.llm import corpora


@pytest.fixture(params=[corpora.odd_rows, list], ids=["odd", "empty"])
def rows(request) -> list[tuple]:
    return request.param()


@pytest.fixture
def docs(spark, rows) -> DataFrame:
    return corpora.make_documents_df(spark, rows)


@pytest.fixture(scope="session")
def encoder(spark) -> TokenEncoder:
    return stages.load_training_encoder(spark)
