from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.helpers import physical_plan
from tests.plain import read_feed


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_documents(corpus) -> list[dict]:
    return read_feed(corpus, "documents")


@pytest.fixture(scope="session")
def corpus_vectors(corpus) -> dict[int, list[float]]:
    return {row["vec_id"]: row["embedding"] for row in read_feed(corpus, "embeddings")}


@pytest.fixture
def jvm_only(monkeypatch) -> None:
    """Fail if the physical plan of any intermediate Parquet write contains Python execution or a cross join."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(writer._df)
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
