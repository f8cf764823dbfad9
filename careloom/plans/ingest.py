"""Load raw files into typed tables.

Valid and invalid rows are written to separate partitions of one table, so files are parsed only
once, each partition can be read independently, and a malformed row never fails the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.dates import parse_day
from careloom.operators.clinical import (
    clinical_records,
    list_coverage_counts,
    mark_listed,
)
from careloom.operators.signals import segment_status
from careloom.sources.clinical import (
    ClinicalTables,
    read_clinical_files,
    read_filter_lists,
)
from careloom.sources.events import read_events
from careloom.sources.signals import SIGNAL_LENGTH, read_signals
from careloom.sources.sparse_text import Layout, parse_sparse_lines, read_sparse_lines
from careloom.sources.tables import save_table


def ingest_events(
    spark: SparkSession,
    source: str,
    output: str,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Load event CSV files and quarantine rows with a missing or invalid date.

    Valid rows are written to ``events/status=ok``. Invalid rows are written to
    ``events/status=bad_date`` with their original ``date_text``.
    """
    raw_events = read_events(spark, source, header, multi_line)
    parsed_date = parse_day(F.col("event_date"))
    events = raw_events.select(
        "patient_id",
        "event_id",
        F.nullif("event_description", F.lit("")).alias("event_description"),
        parsed_date.alias("event_date"),
        "event_value",
        F.when(parsed_date.isNull(), "bad_date").otherwise("ok").alias("status"),
        F.when(parsed_date.isNull(), raw_events.event_date).alias("date_text"),
    )
    return save_table(events, f"{output}/events", ["status"])


def ingest_clinical(
    spark: SparkSession, source: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Load the four outpatient CSV files as dated diagnosis, lab and medication records.

    Writes ``records`` with one ``source`` partition per record type. Empty names become null.
    """
    records = clinical_records(read_clinical_files(spark, source, multi_line))
    cleaned_records = records.withColumn("item_name", F.nullif("item_name", F.lit("")))
    return save_table(cleaned_records, f"{output}/records", ["source"])


def ingest_signals(
    spark: SparkSession,
    source: str,
    output: str,
    length: int = SIGNAL_LENGTH,
    ids: bool = True,
) -> DataFrame:
    """Load wide EEG CSV files as signal arrays with zero-based labels.

    Valid segments are written to ``segments/status=ok``, partitioned by split. Invalid segments
    are quarantined by failure reason, with the raw line if it could not be parsed.
    """
    segments = read_signals(spark, source, length, ids)
    is_valid = F.col("status") == "ok"
    validated_segments = segments.withColumn("status", segment_status(length)).select(
        "segment_id",
        "split",
        "status",
        F.when(is_valid, F.col("y") - 1).alias("label"),
        F.when(is_valid, F.col("readings")).alias("signal"),
        "broken_line",
    )
    return save_table(validated_segments, f"{output}/segments", ["status", "split"])


def ingest_samples(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout = "id label features",
    width: int | None = None,
    index_base: int = 0,
) -> DataFrame:
    """Load sparse text files as typed sparse rows.

    Malformed lines are quarantined in ``samples/well_formed=false`` with their ``line_text``.
    """
    lines = read_sparse_lines(spark, source, layout)
    parsed = parse_sparse_lines(lines, width, "label" in layout, index_base)
    malformed_text = F.when(~F.col("well_formed"), F.col("line_text"))
    samples = parsed.withColumn("line_text", malformed_text)
    return save_table(samples, f"{output}/samples", ["well_formed"])


def split_by_code_lists(
    tables: ClinicalTables, lists_path: str, output: str
) -> DataFrame:
    """Write records partitioned by filter list membership and return coverage counts."""
    spark = tables.encounters.sparkSession
    named_records = clinical_records(tables).filter(F.col("item_name").isNotNull())
    flagged_records = mark_listed(named_records, read_filter_lists(spark, lists_path))
    return list_coverage_counts(
        save_table(flagged_records, f"{output}/records", ["listed"])
    )
