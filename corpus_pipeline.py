"""Build a filtered, mixed and sharded training corpus from raw documents.

Each stage consumes the previous stage's full output and returns the ``documents`` schema; the last
adds ``shard`` and ``slot``. Null text is scored and compared as an empty string, and is dropped no
later than the mixing stage because it has no words. Identical rows are deduplicated as usual.
Null IDs, null sources and extra columns pass through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.corpus import pack_row_struct, read_corpus_table
from careloom.llm.decontamination import drop_contaminated
from careloom.llm.near_duplicates import drop_near_duplicates
from careloom.llm.queries import (
    MIN_QUALITY_SCORE,
    SHARD_WEIGHTS,
    standard_mix,
    standard_quality_model,
)
from careloom.llm.sharding import shard_records, write_shards
from careloom.session import build_session, stage_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all documents if there are no labels."""
    model = standard_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = model.score(pack_row_struct(docs, text=F.col("text")))
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target weight."""
    return standard_mix(docs).documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return shard_records(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse, staging intermediate output as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stage_to_parquet(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline on a warehouse and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("warehouse")
    parser.add_argument("output")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.warehouse), args.output)


if __name__ == "__main__":
    main()
