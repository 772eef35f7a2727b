import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table with an extra column whose name clashes with the operators' own."""
    def make(rows: list[tuple[int | None, str | None]]) -> DataFrame:
        return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, component int")
    return make
