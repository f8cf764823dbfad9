import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture
def corpus(table):
    """Return a factory for multi-partition document DataFrames with conflicting extra columns."""

    def build_corpus(rows):
        extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
        return table(rows, DOCUMENT_SCHEMA).repartition(3).withColumns(extra_columns)

    return build_corpus
