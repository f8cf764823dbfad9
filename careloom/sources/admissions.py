"""I/O for hospital admissions (one directory per split) and visit sequence datasets."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.sources.storage import list_wildcard_values
from careloom.sources.tables import read_table, save_table
from careloom.sources.text import read_named_columns

# File name and schema of each table in a split directory.
ADMISSION_FILES = {
    "admissions": (
        "ADMISSIONS.csv",
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz",
    ),
    "admission_diagnoses": (
        "DIAGNOSES_ICD.csv",
        "row_id bigint, hadm_id bigint, icd9_code string",
    ),
    "subject_mortality": ("MORTALITY.csv", "subject_id bigint, mortality int"),
}

_SEQUENCE_SCHEMA = (
    "subject_id bigint, split string, label int, visits array<array<int>>"
)
_VOCABULARY_SCHEMA = "category string, feature_index int"


class AdmissionTables(NamedTuple):
    """The three inpatient tables, each with a ``split`` column."""

    admissions: DataFrame
    admission_diagnoses: DataFrame
    subject_mortality: DataFrame


class SequenceDataset(NamedTuple):
    """Labelled visit sequences and the vocabulary used to encode them."""

    sequences: DataFrame
    vocabulary: DataFrame


def read_admission_tables(spark: SparkSession, warehouse: str) -> AdmissionTables:
    """Read the inpatient tables from a Parquet warehouse."""
    return AdmissionTables(
        *(read_table(spark, warehouse, name) for name in ADMISSION_FILES)
    )


def read_admission_files(spark: SparkSession, location: str) -> AdmissionTables:
    """Read the inpatient tables from the CSV files in each ``<location>/<split>`` directory."""
    splits = list_wildcard_values(spark, location, "*/ADMISSIONS.csv")

    def read_split(split: str, file_name: str, schema: str) -> DataFrame:
        df = read_named_columns(spark, f"{location}/{split}/{file_name}", schema)
        return df.withColumn("split", F.lit(split))

    def read_all_splits(file_name: str, schema: str) -> DataFrame:
        return reduce(
            DataFrame.union, (read_split(split, file_name, schema) for split in splits)
        )

    return AdmissionTables(
        *(read_all_splits(*file_spec) for file_spec in ADMISSION_FILES.values())
    )


def save_sequence_dataset(dataset: SequenceDataset, location: str) -> SequenceDataset:
    """Overwrite the saved dataset, partitioning sequences by split, and read it back."""
    save_table(dataset.vocabulary, f"{location}/vocabulary")
    save_table(dataset.sequences, f"{location}/sequences", ["split"])
    return load_sequence_dataset(dataset.sequences.sparkSession, location)


def load_sequence_dataset(spark: SparkSession, location: str) -> SequenceDataset:
    """Load a saved dataset. Filters on ``split`` benefit from partition pruning."""
    sequences = spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{location}/sequences")
    return SequenceDataset(
        sequences.select("subject_id", "split", "label", "visits"),
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{location}/vocabulary"),
    )
