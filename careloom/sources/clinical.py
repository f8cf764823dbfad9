"""Readers for outpatient records, curated code lists, and label and feature tuple files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.sources.tables import SCHEMAS, read_table
from careloom.sources.text import read_csv, read_named_columns

# Table and filter list paths, relative to the data location.
CLINICAL_FILES = {
    "encounters": "raw/encounter_INPUT.csv",
    "encounter_diagnoses": "raw/encounter_dx_INPUT.csv",
    "lab_results": "raw/lab_results_INPUT.csv",
    "medication_orders": "raw/medication_orders_INPUT.csv",
}
FILTER_FILES = {
    "dx_filter": "external/icd9_filter.txt",
    "lab_filter": "external/lab_filter.txt",
    "drug_filter": "external/med_filter.txt",
}


class ClinicalTables(NamedTuple):
    """The four raw outpatient tables."""

    encounters: DataFrame
    encounter_diagnoses: DataFrame
    lab_results: DataFrame
    medication_orders: DataFrame


def read_clinical_tables(spark: SparkSession, warehouse: str) -> ClinicalTables:
    """Read the outpatient tables from a Parquet warehouse."""
    return ClinicalTables(
        *(read_table(spark, warehouse, name) for name in ClinicalTables._fields)
    )


def read_clinical_files(
    spark: SparkSession, location: str, multi_line: bool = False
) -> ClinicalTables:
    """Read the outpatient tables from the CSV files under ``<location>/raw``."""
    return ClinicalTables(
        **{
            name: read_named_columns(
                spark, f"{location}/{path}", SCHEMAS[name], multi_line=multi_line
            )
            for name, path in CLINICAL_FILES.items()
        }
    )


def read_code_list(spark: SparkSession, location: str) -> DataFrame:
    """Read one untrimmed ``code`` per line, accepting any mix of LF, CR and CRLF line endings."""
    return spark.read.text(location).toDF("code")


def read_filter_lists(spark: SparkSession, location: str) -> DataFrame:
    """Read the filter lists under ``<location>/external`` as rows of ``code`` and ``list_name``."""
    diagnoses, labs, drugs = (
        read_code_list(spark, f"{location}/{path}").withColumn("list_name", F.lit(name))
        for name, path in FILTER_FILES.items()
    )
    return diagnoses.union(labs).union(drugs)


def read_label_tuples(spark: SparkSession, location: str) -> DataFrame:
    """Read member IDs and labels from a headerless TSV file."""
    return read_csv(
        spark, location, "member_id string, label int", header=False, separator="\t"
    )


def read_feature_tuples(spark: SparkSession, location: str) -> DataFrame:
    """Read member IDs, feature names and feature values from a headerless TSV file."""
    schema = "member_id string, feature_name string, feature_value double"
    return read_csv(spark, location, schema, header=False, separator="\t", lineSep="\n")
