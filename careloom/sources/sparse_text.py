"""I/O for SVMLight-style sparse text files: ``[id] [label] index:value index:value ...``.

Spark's ``libsvm`` source rejects index 0, does not support IDs and fails on the first malformed
line, so lines are read as text and parsed with column expressions.
"""

import warnings
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.numbers import DECIMAL_PATTERN, is_finite
from careloom.functions.sparse import INDICES, VALUES
from careloom.operators.features import SparseTable
from careloom.operators.ordering import with_content_ids
from careloom.session import checkpoint_rows
from careloom.sources.tables import save_table
from careloom.sources.text import write_lines

# The number of entries in the standard feature map.
DEFAULT_WIDTH = 3190
_INDEX_LIMIT = 2**31 - 1

Layout = Literal["label features", "id label features", "id features"]


def read_sparse_lines(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    """Read ``sample_id``, any partition columns and ``line_text`` (the line without its ID).

    If the layout has no IDs, they are derived from the text. Duplicate lines get distinct IDs.
    """
    lines = spark.read.text(location)
    text = F.col("value")
    partition_cols = lines.columns[1:]
    if not layout.startswith("id"):
        return with_content_ids(
            lines.select(*partition_cols, text.alias("line_text")), "sample_id"
        )
    return lines.select(
        F.regexp_extract(text, r"\S++", 0).try_cast("bigint").alias("sample_id"),
        *partition_cols,
        F.regexp_replace(text, r"\A\s*+[+-]?+\d++(?:\s|\z)", "").alias("line_text"),
    )


def parse_sparse_lines(
    lines: DataFrame, width: int | None, has_label: bool = True, index_base: int = 0
) -> DataFrame:
    """Add ``well_formed``, ``label``, ``feature_indices`` and ``feature_values`` to each line.

    A line is well-formed if it has an ID, its label is 0 or 1, its values are finite decimals and
    its indices are strictly increasing and within ``width``, if set. Malformed lines are retained
    with null parsed fields. Output indices are zero-based. Supports batch and streaming DataFrames.
    """
    text = F.col("line_text")
    # The first alternative is a fast path for the most common value format.
    pair_pattern = rf"\d+:(?:\d\.\d+(?![\deE])|{DECIMAL_PATTERN})"
    first_token_pattern = DECIMAL_PATTERN if has_label else f"(?:{pair_pattern})?+"
    label = (
        F.regexp_extract(text, r"\S++", 0).try_cast("double")
        if has_label
        else F.lit(0.0)
    )
    index_tokens = F.regexp_extract_all(text, F.lit(r"(?:\s|\A)(\d+):\S+"))
    value_tokens = F.regexp_extract_all(text, F.lit(r":(\S+)"))
    parsed_fields = F.struct(
        label.alias("label"),
        index_tokens.try_cast("array<int>").alias(INDICES),
        value_tokens.try_cast("array<double>").alias(VALUES),
    )
    matches_format = text.rlike(
        rf"\A\s*+{first_token_pattern}(?:\s++{pair_pattern})*+\s*+\z"
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    parsed = lines.select("*", F.inline(F.array(F.when(matches_format, parsed_fields))))

    indices, values = F.col(INDICES), F.col(VALUES)
    has_valid_pairs = (F.size(indices) == 0) | (
        (F.sort_array(F.array_distinct(indices)) == indices)
        & (F.get(indices, 0) >= index_base)
        & (
            F.array_max(indices)
            < (_INDEX_LIMIT if width is None else width) + index_base
        )
        & is_finite(F.array_min(values))
        & is_finite(F.array_max(values))
    )
    is_valid = (
        F.col("sample_id").isNotNull() & F.col("label").isin(0.0, 1.0) & has_valid_pairs
    )
    if index_base:
        indices = F.transform(indices, lambda index: index - index_base)
    well_formed = F.col("well_formed")
    return parsed.withColumn("well_formed", F.coalesce(is_valid, F.lit(False))).select(
        *lines.columns,
        well_formed,
        F.when(well_formed & F.lit(has_label), F.col("label"))
        .cast("int")
        .alias("label"),
        F.when(well_formed, indices).alias(INDICES),
        F.when(well_formed, values).alias(VALUES),
    )


def select_well_formed_samples(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows from `parse_sparse_lines`, without the raw text."""
    return parsed.filter("well_formed").drop("well_formed", "line_text")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows from `parse_sparse_lines`, with only their input columns."""
    return parsed.filter("NOT well_formed").drop(
        "well_formed", "label", INDICES, VALUES
    )


def read_samples(
    spark: SparkSession,
    location: str,
    layout: Layout = "label features",
    width: int | None = None,
    index_base: int = 0,
    quarantine: str | None = None,
) -> SparseTable:
    """Read well-formed samples from sparse text files, inferring ``width`` if it is not given.

    Malformed lines are counted in a warning and written to ``quarantine``, if set.
    """
    lines = read_sparse_lines(spark, location, layout)
    parsed = checkpoint_rows(
        parse_sparse_lines(lines, width, "label" in layout, index_base)
    )
    max_index = F.coalesce(F.max(F.array_max(INDICES)), F.lit(0))
    rejected, inferred_width = parsed.agg(
        F.count_if(~F.col("well_formed")), max_index + 1
    ).first()
    if quarantine:
        save_table(select_malformed_lines(parsed), quarantine)
    if rejected:
        suffix = f"; they are kept in {quarantine}" if quarantine else ""
        warnings.warn(
            f"Skipped {rejected:,} malformed lines of {location}{suffix}.", stacklevel=2
        )
    return SparseTable(
        select_well_formed_samples(parsed), inferred_width if width is None else width
    )


def write_crlf_sparse_lines(lines: DataFrame, location: str) -> None:
    """Write sparse lines with a trailing space and CRLF, the format exchanged with other sites."""
    write_lines(lines, location, line_end=" \r\n")
