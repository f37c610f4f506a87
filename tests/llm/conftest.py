import pytest
from pyspark.sql import DataFrameWriter

from phrasecast.llm.pii import train_detector
from phrasecast.llm.pii_examples import generate_synthetic_examples
from tests.support import physical_plan


@pytest.fixture(scope="session")
def detector(spark_session):
    return train_detector(generate_synthetic_examples(spark_session))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
