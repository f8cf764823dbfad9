"""Normalization, filtering, sampling and feature extraction for outpatient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions.dates import moment_layout, parse_moment
from careloom.functions.numbers import exact_sum, parse_measurement
from careloom.functions.sampling import in_id_sample
from careloom.operators.features import SparseTable, sorted_vocabulary, sparse_rows
from careloom.operators.joins import JoinType, join_size_aware, join_salted
from careloom.operators.populations import count_rows_per_person
from careloom.session import checkpoint_rows
from careloom.sources.clinical import ClinicalTables

# Maps each filter list to the record source it applies to.
FILTER_LISTS = {
    "dx_filter": "diagnosis",
    "lab_filter": "lab",
    "drug_filter": "medication",
}


def encounter_times(encounters: DataFrame) -> DataFrame:
    """Return each encounter's time format, UTC time, date and days since the member's first one."""
    raw_datetime = F.col("encounter_datetime")
    parsed = encounters.select(
        "encounter_id",
        "member_id",
        moment_layout(raw_datetime).alias("layout"),
        parse_moment(raw_datetime).alias("encounter_time"),
    ).withColumn("encounter_date", F.col("encounter_time").cast("date"))
    first_dates = parsed.groupBy("member_id").agg(
        F.min("encounter_date").alias("first_date")
    )
    return join_salted(parsed, first_dates, ["member_id"]).select(
        *parsed.columns,
        F.datediff("encounter_date", "first_date").alias("days_since_first"),
    )


def clean_labs(lab_results: DataFrame) -> DataFrame:
    """Parse lab results into ``lab_value``, dropping those that are not finite numbers."""
    # A generator blocks predicate pushdown, so each string is parsed only once.
    lab_value = F.explode(F.array(parse_measurement(F.col("numeric_result")))).alias(
        "lab_value"
    )
    parsed = lab_results.select("member_id", "date_resulted", "result_name", lab_value)
    return parsed.filter(F.col("lab_value").isNotNull())


def _to_records(
    df: DataFrame, source: str, time_col: str, name_col: str, value_expr: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        "member_id",
        f"'{source}' AS source",
        f"{time_col} AS event_time",
        f"{name_col} AS item_name",
        f"CAST({value_expr} AS double) AS lab_value",
    )


def diagnosis_records(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Join diagnoses to their encounter's member and timestamp, dropping unmatched diagnoses."""
    parsed = encounters.withColumn(
        "encounter_time", parse_moment(F.col("encounter_datetime"))
    )
    # Neither side is an aggregate, so AQE can handle skew from a catch-all encounter ID.
    return _to_records(
        diagnoses.join(parsed, "encounter_id"), "diagnosis", "encounter_time", "code_id"
    )


def lab_records(lab_results: DataFrame) -> DataFrame:
    """Convert numeric lab results to the common record schema."""
    return _to_records(
        clean_labs(lab_results), "lab", "date_resulted", "result_name", "lab_value"
    )


def medication_records(orders: DataFrame) -> DataFrame:
    """Convert medication orders to the common record schema."""
    return _to_records(orders, "medication", "order_date", "drug_name")


def clinical_records(tables: ClinicalTables) -> DataFrame:
    """Union the diagnosis, lab and medication records.

    Output columns: ``member_id``, ``source``, ``event_time``, ``item_name`` and ``lab_value``.
    """
    return (
        diagnosis_records(tables.encounters, tables.encounter_diagnoses)
        .union(lab_records(tables.lab_results))
        .union(medication_records(tables.medication_orders))
    )


def _join_filter_lists(
    records: DataFrame, code_lists: DataFrame, ignore_case: bool, how: JoinType
) -> DataFrame:
    source = F.coalesce(
        *(F.when(F.col("list_name") == name, src) for name, src in FILTER_LISTS.items())
    )
    filter_entries = (
        code_lists.filter(F.col("list_name").isin(*FILTER_LISTS))
        .select(source.alias("source"), F.lower("code").alias("_name"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    keyed_records = records.withColumn(
        "_name", F.lower("item_name") if ignore_case else F.col("item_name")
    )
    return join_size_aware(keyed_records, filter_entries, ["source", "_name"], how)


def mark_listed(
    records: DataFrame, code_lists: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Add a ``listed`` flag: whether ``item_name`` is in the filter list for the record's source.

    List entries are lowercased and never trimmed. If ``ignore_case`` is false, item names are
    compared as is, so only lowercase names can match.
    """
    flagged = _join_filter_lists(records, code_lists, ignore_case, "left")
    return flagged.fillna({"listed": False}).select(*records.columns, "listed")


def listed_records(
    records: DataFrame, code_lists: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return only the records that `mark_listed` would flag as listed."""
    return _join_filter_lists(records, code_lists, ignore_case, "left_semi").select(
        *records.columns
    )


def listed_clinical_records(
    tables: ClinicalTables, code_lists: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return the listed `clinical_records`, filtering diagnoses before the join to encounters."""
    key_exprs = {"source": F.lit("diagnosis"), "item_name": F.col("code_id")}
    diagnoses = tables.encounter_diagnoses.withColumns(key_exprs)
    labs_and_meds = lab_records(tables.lab_results).union(
        medication_records(tables.medication_orders)
    )
    diagnoses, labs_and_meds = (
        listed_records(df, code_lists, ignore_case) for df in (diagnoses, labs_and_meds)
    )
    return diagnosis_records(tables.encounters, diagnoses).union(labs_and_meds)


def list_coverage_counts(flagged: DataFrame) -> DataFrame:
    """Count records and distinct members per source and item name in `mark_listed` output."""
    return flagged.groupBy("source", "item_name", "listed").agg(
        F.count("*").alias("records"), F.count_distinct("member_id").alias("members")
    )


def clinical_features(records: DataFrame) -> DataFrame:
    """Aggregate by member, source and item name: mean value for labs, record count otherwise."""
    lab_mean = exact_sum(F.col("lab_value")) / F.count("*")
    feature_value = F.when(F.col("source") == "lab", lab_mean).otherwise(F.count("*"))
    return (
        records.filter(F.col("item_name").isNotNull())
        .groupBy("member_id", "source", F.col("item_name").alias("feature_name"))
        .agg(feature_value.alias("feature_value"))
    )


def feature_vectors(features: DataFrame) -> SparseTable:
    """Build one sparse vector per member, indexing features by name, then by source if present."""
    key_cols = [name for name in ("feature_name", "source") if name in features.columns]
    features = checkpoint_rows(features)
    vocabulary = sorted_vocabulary(features, key_cols)
    encoded = join_size_aware(features, vocabulary.entries, key_cols)
    return SparseTable(sparse_rows(encoded, "member_id"), vocabulary.width)


def sample_members(tables: ClinicalTables, one_in_n: int = 17) -> ClinicalTables:
    """Filter every table to the same deterministic sample of members."""
    is_sampled = in_id_sample(F.col("member_id"), one_in_n)
    encounters = tables.encounters.filter(is_sampled)
    encounter_ids = encounters.select("encounter_id")
    return ClinicalTables(
        encounters,
        join_salted(
            tables.encounter_diagnoses, encounter_ids, ["encounter_id"], "left_semi"
        ),
        tables.lab_results.filter(is_sampled),
        tables.medication_orders.filter(is_sampled),
    )


def count_rows_per_member(tables: ClinicalTables) -> DataFrame:
    """Count rows per member in each of the four tables."""
    dfs_by_count_col = {
        "encounter_rows": tables.encounters,
        "diagnosis_rows": diagnosis_records(
            tables.encounters, tables.encounter_diagnoses
        ),
        "lab_rows": tables.lab_results,
        "order_rows": tables.medication_orders,
    }
    return count_rows_per_person(dfs_by_count_col, "member_id")
