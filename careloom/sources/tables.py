"""Table schemas and Parquet I/O for the patient-record warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careloom.sources.storage import check_safe_to_overwrite

SCHEMAS = {
    "patient_events": (
        "patient_id bigint, event_id string, event_description string, event_date string,"
        " event_value double"
    ),
    "mortality_events": "patient_id bigint, death_date date, label int",
    "sample_lines": "sample_id bigint, split string, line_text string",
    "subject_mortality": "subject_id bigint, mortality int, split string",
    "admissions": "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, split string",
    "admission_diagnoses": "row_id bigint, hadm_id bigint, icd9_code string, split string",
    "eeg_segments": "segment_id bigint, split string, readings array<int>, y int",
    "encounters": "encounter_id string, member_id string, encounter_datetime string",
    "encounter_diagnoses": "encounter_id string, code_id string",
    "lab_results": (
        "member_id string, date_resulted timestamp_ntz, result_name string, numeric_result string"
    ),
    "medication_orders": "member_id string, order_date timestamp_ntz, drug_name string",
    "code_lists": "list_name string, idx int, code string",
}


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read ``<warehouse>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")


def save_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and read the table back."""
    check_safe_to_overwrite(rows.sparkSession, location)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(location, mode="overwrite", partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(location)
        .select(*rows.columns)
    )
