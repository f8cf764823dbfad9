"""Streaming phenotype labeling over the three outpatient feeds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careloom.operators import phenotype
from careloom.operators.clinical import clinical_records
from careloom.operators.phenotype import EVIDENCE_SCHEMA, PhenotypeRules
from careloom.session import checkpoint_rows
from careloom.sources.batches import BUCKETS, KeyedTable
from careloom.sources.clinical import ClinicalTables
from careloom.streaming.feeds import Feed

_FEED_TABLES = ("encounter_diagnoses", "lab_results", "medication_orders")


def phenotype_table(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the table of member evidence and labels that `stream_phenotype_labels` maintains."""
    schema = f"{EVIDENCE_SCHEMA}, label int"
    return KeyedTable(
        spark, f"{output_dir}/phenotypes", schema, ["member_id"], buckets=buckets
    )


def stream_phenotype_labels(
    spark: SparkSession,
    feed: Feed,
    encounters_df: DataFrame,
    rules: PhenotypeRules,
    output_dir: str,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Update phenotype labels as diagnoses, lab results and medication orders arrive.

    Each batch's evidence is merged with the stored evidence for the same members, so labels do not
    depend on arrival order, even for late data. ``encounters_df`` is static.
    """
    table = phenotype_table(spark, output_dir, buckets)
    # Union the feeds into one stream, with a struct column each, so they share a checkpoint.
    feed_dfs = (
        feed.read(spark, name).select(F.struct("*").alias(name))
        for name in _FEED_TABLES
    )
    stream_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    )

    def upsert_labels(batch_df: DataFrame, batch_id: int) -> None:
        table_dfs = (
            batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in _FEED_TABLES
        )
        tables = ClinicalTables(encounters_df, *table_dfs)
        new_df = checkpoint_rows(
            phenotype.build_member_evidence(clinical_records(tables), rules)
        )
        stored_df = table.read(batch_id - 1, among=new_df.select("member_id")).drop(
            "label"
        )
        evidence_df = phenotype.combine_evidence(new_df.unionByName(stored_df))
        table.merge(
            batch_id, evidence_df.withColumn("label", phenotype.phenotype_label(rules))
        )

    return feed.start(stream_df, upsert_labels, output_dir)
