"""Build scaled features and labelled sparse samples from windowed events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.codes import event_domain
from careloom.functions.numbers import RoundingMode, exact_sum, is_finite, rounded_ratio
from careloom.functions.sparse import INDICES, VALUES
from careloom.operators.joins import join_size_aware
from careloom.operators.ordering import add_row_index
from careloom.session import checkpoint_rows

COUNT_PLACES = 3
DOMAIN_PLACES = 6


class Vocabulary(NamedTuple):
    """A mapping from codes to a ``feature_index`` between 0 and ``width - 1``."""

    entries: DataFrame
    width: int


class SparseTable(NamedTuple):
    """Rows with ``feature_indices`` and ``feature_values``; every index is below ``width``."""

    rows: DataFrame
    width: int


def sorted_vocabulary(
    df: DataFrame, columns: Sequence[str] = ("event_id",)
) -> Vocabulary:
    """Index the distinct values of ``columns`` in code-point order."""
    return Vocabulary(
        *add_row_index(df.select(*columns).distinct(), columns, "feature_index")
    )


def conform_feature_map(code_list: DataFrame) -> DataFrame:
    """Deduplicate a code list to one ``feature_index`` (the lowest ``idx``) per ``event_id``."""
    by_code = code_list.groupBy(F.col("code").alias("event_id"))
    return by_code.agg(F.min("idx").alias("feature_index"))


def count_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``event_count`` per patient and code, retaining the per-patient ``keep`` columns."""
    return events.groupBy("patient_id", "event_id", *keep).agg(
        F.count("*").alias("event_count")
    )


def domain_totals(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Compute ``raw_value`` per patient and mapped code: sum diagnoses and drugs, count labs.

    Events without a finite value, and codes outside the map or the three domains, are dropped.
    """
    feature_lookup = feature_map.withColumn(
        "domain", event_domain(F.col("event_id"))
    ).dropna()
    valid_events = events.filter(is_finite(F.col("event_value")))
    contribution = F.when(F.col("domain") == "LAB", 1.0).otherwise(F.col("event_value"))
    return (
        join_size_aware(valid_events, feature_lookup, ["event_id"])
        .groupBy("patient_id", "feature_index")
        .agg(exact_sum(contribution).alias("raw_value"))
    )


def fit_scale(features: DataFrame, code_col: str, value_col: str) -> DataFrame:
    """Compute the maximum value per code as ``scale``."""
    return features.groupBy(code_col).agg(F.max(value_col).alias("scale"))


def apply_scale(
    features: DataFrame,
    scales: DataFrame,
    code_col: str,
    value_col: str,
    decimal_places: int | None = None,
    rounding_mode: RoundingMode = "up",
) -> DataFrame:
    """Add ``feature_value``: the value divided by its code's scale, or unscaled if the scale is 0.

    Codes without a scale are dropped, and extra columns in ``scales`` are passed through. Uses a
    join instead of a window function so that a frequent code does not end up in a single task.
    """
    divisor = F.when(F.col("scale") != 0, F.col("scale")).otherwise(1)
    if decimal_places is None:
        scaled = F.col(value_col) / divisor
    else:
        scaled = rounded_ratio(F.col(value_col), divisor, decimal_places, rounding_mode)
    joined = join_size_aware(features, scales, [code_col])
    return joined.withColumn("feature_value", scaled).drop("scale")


def fit_count_encoding(counts: DataFrame) -> Vocabulary:
    """Build a sorted vocabulary, including each code's ``scale``, from `count_events` output."""
    scales = fit_scale(counts, "event_id", "event_count")
    return Vocabulary(*add_row_index(scales, ["event_id"], "feature_index"))


def count_features(events: DataFrame) -> DataFrame:
    """Scale event counts by the per-code maximum, rounding half up to three decimal places."""
    counts = checkpoint_rows(count_events(events))
    scales = checkpoint_rows(fit_scale(counts, "event_id", "event_count"))
    return apply_scale(counts, scales, "event_id", "event_count", COUNT_PLACES)


def domain_features(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Scale `domain_totals` by the per-code maximum, rounding half even to six decimal places."""
    totals = checkpoint_rows(domain_totals(events, feature_map))
    scales = checkpoint_rows(fit_scale(totals, "feature_index", "raw_value"))
    return apply_scale(
        totals, scales, "feature_index", "raw_value", DOMAIN_PLACES, "even"
    )


def sparse_rows(features: DataFrame, key_col: str) -> DataFrame:
    """Build one sparse vector per key, as arrays of ascending indices and their values.

    The input holds each index at most once per key, so row size is bounded by the vocabulary size.
    It is repartitioned first because map-side list aggregation would not reduce the shuffle size.
    """
    pairs = F.sort_array(F.collect_list(F.struct("feature_index", "feature_value")))
    return (
        features.repartition(key_col)
        .groupBy(key_col)
        .agg(pairs.alias("pairs"))
        .select(
            key_col,
            F.col("pairs.feature_index").alias(INDICES),
            F.col("pairs.feature_value").alias(VALUES),
        )
    )


def with_mortality_label(patients: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add ``label``: 1 for patients with any row in ``deaths``, else 0."""
    deceased = deaths.select("patient_id").distinct().withColumn("label", F.lit(1))
    return patients.join(deceased, "patient_id", "left").fillna({"label": 0})


def count_samples(
    events: DataFrame, deaths: DataFrame, encoding: Vocabulary | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return labelled samples of scaled event counts and their encoding, fitting it if not given.

    Features that round to 0 are dropped. Only death records with label 1 give a positive label.
    """
    counts = checkpoint_rows(count_events(events))
    encoding = encoding or fit_count_encoding(counts)
    features = apply_scale(
        counts, encoding.entries, "event_id", "event_count", COUNT_PLACES
    )
    vectors = sparse_rows(features.filter(F.col("feature_value") != 0), "patient_id")
    return with_mortality_label(vectors, deaths.filter("label = 1")), encoding


def domain_samples(features: DataFrame, deaths: DataFrame) -> DataFrame:
    """Build samples from `domain_features`, keeping zeros. Any death record gives label 1."""
    return with_mortality_label(sparse_rows(features, "patient_id"), deaths)
