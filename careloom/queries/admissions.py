"""Hospital admission queries: visits, visit sequences and the recurrent mortality model."""

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.codes import icd9_category
from careloom.operators import visits
from careloom.plans.sequences import visit_mortality, visit_training_report
from careloom.session import resolve_output_location
from careloom.sources.admissions import read_admission_tables, save_sequence_dataset
from careloom.sources.tables import save_table

VISITS_SQL = """
categorized AS (
    SELECT *, left(icd9_code, if(starts_with(icd9_code, 'E'), 4, 3)) AS category
    FROM admission_diagnoses WHERE icd9_code IS NOT NULL
),
vocabulary AS (
    SELECT category, (row_number() OVER (ORDER BY min(row_id)) - 1)::INT AS feature_index,
           min(row_id) AS first_row_id, count(*) AS diagnoses
    FROM categorized WHERE split = 'train' GROUP BY category
),
numbered_visits AS (
    SELECT hadm_id, subject_id, split, admittime,
           row_number() OVER (PARTITION BY subject_id, split ORDER BY admittime, hadm_id)::INT
               AS visit_no,
           list(category ORDER BY row_id) AS categories,
           [i FOR i IN list(feature_index ORDER BY row_id) IF i IS NOT NULL] AS codes
    FROM admissions JOIN categorized USING (hadm_id, split) LEFT JOIN vocabulary USING (category)
    GROUP BY hadm_id, subject_id, split, admittime
),
labelled_visits AS (SELECT * FROM numbered_visits JOIN subject_mortality USING (subject_id, split)),
sequences AS (
    SELECT subject_id, split, mortality AS label, list(codes ORDER BY visit_no) AS visits
    FROM labelled_visits GROUP BY ALL
)"""

FIRST_SEEN_VOCABULARY_SQL = f"WITH {VISITS_SQL} SELECT * FROM vocabulary"


def first_seen_vocabulary(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    rule: visits.CategoryRule = icd9_category,
) -> DataFrame:
    """Index diagnosis categories by first occurrence in the training split.

    The vocabulary is saved for encoding the other splits.
    """
    diagnoses = visits.categorize_diagnoses(
        read_admission_tables(spark, warehouse).admission_diagnoses, rule
    )
    entries = visits.build_first_seen_vocabulary(diagnoses).entries
    vocabulary = entries.select(
        "category", "feature_index", "first_row_id", "diagnoses"
    )
    return save_table(
        vocabulary, f"{resolve_output_location(spark, output)}/vocabulary"
    )


ADMISSION_VISITS_SQL = (
    f"WITH {VISITS_SQL} SELECT * EXCLUDE (codes) FROM numbered_visits"
)


def admission_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each admission's visit number and its diagnosis categories in source order."""
    tables = read_admission_tables(spark, warehouse)
    diagnoses = visits.categorize_diagnoses(tables.admission_diagnoses)
    visits_df = visits.build_visits(
        tables.admissions, diagnoses, visits.collect_in_source_order("category")
    )
    return visits.number_visits(visits_df, tables.admissions).selectExpr(
        "hadm_id", "subject_id", "split", "admittime", "visit_no", "codes AS categories"
    )


MULTI_HOT_VISITS_SQL = f"""
WITH {VISITS_SQL}
SELECT subject_id, visit_no, split, (SELECT count(*)::INT FROM vocabulary) AS width,
       list_sort(list_distinct(codes)) AS active
FROM labelled_visits"""


def multi_hot_visits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode each subject's visits as sparse multi-hot vectors over the training vocabulary."""
    return visits.encode_multi_hot_visits(read_admission_tables(spark, warehouse))


SEQUENCE_PROFILE_SQL = f"""
WITH {VISITS_SQL}
SELECT split, count(DISTINCT subject_id) AS subjects, count(*) AS visits,
       count(*) FILTER (len(codes) = 0) AS empty_visits,
       len(list_distinct(flatten(list(codes)))) AS features,
       (SELECT count(*)::INT FROM vocabulary) AS width
FROM labelled_visits GROUP BY split"""


def sequence_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count subjects, visits and distinct features per split as a sanity check before training."""
    return visits.sequence_profile(read_admission_tables(spark, warehouse))


DECODE_VISIT_SEQUENCES_SQL = f"""
WITH {VISITS_SQL},
entries AS (
    SELECT subject_id, visit_no, generate_subscripts(codes, 1)::INT AS code_no, split,
           unnest(codes) AS feature_index
    FROM labelled_visits
)
SELECT entries.*, category FROM entries JOIN vocabulary USING (feature_index)"""


def decode_visit_sequences(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Save the visit sequences and decode the saved copy to diagnosis categories for auditing."""
    dataset = visits.build_sequence_dataset(read_admission_tables(spark, warehouse))
    saved_dataset = save_sequence_dataset(
        dataset, resolve_output_location(spark, output)
    )
    return visits.decode_sequences(saved_dataset)


PADDED_VISIT_BATCHES_SQL = f"""
WITH {VISITS_SQL},
batched AS (
    SELECT *, len(visits)::INT AS visit_count,
           (row_number() OVER (PARTITION BY split ORDER BY subject_id) - 1) // 45 AS batch_no
    FROM sequences
),
placed AS (
    SELECT *, max(visit_count) OVER (PARTITION BY split, batch_no) AS longest,
           row_number() OVER (PARTITION BY split, batch_no ORDER BY visit_count DESC, subject_id)
               AS place
    FROM batched
)
SELECT subject_id, split, batch_no, (place - 1)::INT AS slot, label, visit_count,
       visits || [[]::INT[] FOR i IN range(longest - visit_count)] AS padded_visits
FROM placed"""


def padded_visit_batches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return padded training batches of visit sequences, longest first, with unpadded lengths."""
    dataset = visits.build_sequence_dataset(read_admission_tables(spark, warehouse))
    return visits.build_padded_batches(dataset.sequences)


def _prepare_sequence_dataset(spark: SparkSession, warehouse: str, output: str) -> str:
    dataset = visits.build_sequence_dataset(read_admission_tables(spark, warehouse))
    save_sequence_dataset(dataset, f"{output}/dataset")
    return f"{output}/dataset"


def visit_gru_mortality(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Train the GRU and predict the mortality probability of each held-out subject."""
    output = resolve_output_location(spark, output)
    return visit_mortality(
        spark, _prepare_sequence_dataset(spark, warehouse, output), output
    )


def visit_gru_report(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Train the GRU and report confusion counts, loss and accuracy per epoch and labelled split."""
    output = resolve_output_location(spark, output)
    return visit_training_report(
        spark, _prepare_sequence_dataset(spark, warehouse, output), output
    )


def visit_gru_learning_curve(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run `visit_gru_mortality` and return training and validation loss and accuracy per epoch."""
    output = resolve_output_location(spark, output)
    visit_gru_mortality(spark, warehouse, output)
    return spark.read.parquet(f"{output}/learning_curve")
