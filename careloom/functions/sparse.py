"""Sparse feature rows, stored as the parallel arrays ``feature_indices`` and ``feature_values``."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INDICES = "feature_indices"
VALUES = "feature_values"


def format_sparse_tokens(places: int, index_base: int = 0) -> Column:
    """Format features as space-separated, fixed-precision ``index:value`` tokens; null if empty."""
    template = f"%d:%.{places}f"
    tokens = F.zip_with(
        INDICES,
        VALUES,
        lambda index, value: F.format_string(template, index + index_base, value),
    )
    return F.when(F.size(INDICES) > 0, F.array_join(tokens, " "))


def format_sparse_line(*fields: Column | str) -> Column:
    """Join the given fields (id, label, `format_sparse_tokens`) into a sparse text file line."""
    return F.concat_ws(" ", *fields)


def sparse_vector(num_features: int) -> Column:
    """Convert the row to a sparse MLlib vector, dropping indices at or above ``num_features``.

    ``array_to_vector`` builds only dense vectors. Parsing JSON is the only built-in way to create
    a sparse one, and it avoids sending rows to Python workers.
    """
    num_in_range = F.size(F.filter(INDICES, lambda index: index < num_features))
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        F.slice(INDICES, 1, num_in_range).alias("indices"),
        F.slice(VALUES, 1, num_in_range).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def active_positions(indices: Column) -> Column:
    """Deduplicate and sort indices to get the nonzero positions of their multi-hot encoding."""
    return F.sort_array(F.array_distinct(indices))


def multi_hot(indices: Column, num_features: int) -> Column:
    """Encode indices as a dense 0/1 array, ignoring duplicates."""
    return F.transform(
        F.array_repeat(F.lit(0), num_features),
        lambda _, position: F.array_contains(indices, position).cast("int"),
    )
