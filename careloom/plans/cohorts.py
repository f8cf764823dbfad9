"""Cohort comparison report for deceased and living patients."""

from pyspark.sql import DataFrame, SparkSession

from careloom.operators import cohorts
from careloom.plans.samples import load_event_log
from careloom.session import run_concurrently
from careloom.sources.tables import save_table


def cohort_report(
    spark: SparkSession,
    source: str,
    output: str,
    header: bool = True,
    top: int = 5,
    multi_line: bool = False,
) -> DataFrame:
    """Compare deceased and living patients by event count, encounter count and record length.

    Writes and returns ``statistics``, and writes each cohort's most frequent diagnoses, drugs and
    labs as ``top_codes``.
    """
    events, deaths = load_event_log(spark, source, header, multi_line)

    def write_statistics() -> DataFrame:
        summary = cohorts.patients_with_cohort(cohorts.record_summary(events), deaths)
        return save_table(cohorts.cohort_statistics(summary), f"{output}/statistics")

    def write_top_codes() -> DataFrame:
        frequencies = cohorts.code_frequencies(events, deaths)
        return save_table(cohorts.top_codes(frequencies, top), f"{output}/top_codes")

    return run_concurrently(spark, [write_statistics, write_top_codes])[0]
