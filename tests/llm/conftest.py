"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_scalable, get_physical_plan


@pytest.fixture
def jvm_only(monkeypatch):
    """Fail if a Parquet write's plan has a Python operator, cross join or single-partition exchange."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        assert not any(
            node in get_physical_plan(writer._df)
            for node in ("Python", "Pandas", "Arrow")
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
