"""Fixtures for small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_texts


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a three-partition DataFrame from texts, with IDs counting from 0 by default."""

    def build_documents(
        texts: Iterable[str | None],
        ids: Iterable[int | None] | None = None,
        **columns: list
    ) -> DataFrame:
        texts = list(texts)
        provided_columns = {
            "doc_id": list(range(len(texts)) if ids is None else ids),
            "text": texts,
            **columns,
        }
        all_columns = {
            name: provided_columns.get(name, [None] * len(texts))
            for name in DOCUMENTS_SCHEMA.names
        }
        return spark.createDataFrame(
            pa.table(all_columns, DOCUMENTS_SCHEMA)
        ).repartition(3)

    return build_documents


@pytest.fixture(scope="session")
def odd() -> list[str | None]:
    return make_edge_case_texts()
