"""Predefined corpus reports that run each operator on all documents with default settings.

A warehouse is a directory with ``documents.parquet`` (``doc_id``, ``text``, ``source``) and, where
needed, ``labels.parquet`` (``doc_id``, ``quality``) and ``benchmark.parquet`` (``item_id``,
``text``). Every report returns one row per row of ``documents``.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import personal_kinds, secrets
from careloom.llm.corpus import read_corpus_table, text_or_empty
from careloom.llm.decontamination import flag_contamination
from careloom.llm.expressions import format_spans
from careloom.llm.mixing import MixPlan, cyclic_weights, plan_mix
from careloom.llm.near_duplicates import near_duplicate_classes
from careloom.llm.passages import remove_repeated_passages
from careloom.llm.personal_data import find_personal_data
from careloom.llm.quality_classifier import KnnClassifier, fit_knn_classifier
from careloom.llm.quality_rules import apply_quality_rules
from careloom.llm.sharding import rendezvous_shard, shard_records
from careloom.llm.token_files import write_token_files
from careloom.models.arrays import Ragged
from careloom.session import resolve_output_location

SHARD_WEIGHTS = (1.0,) * 24
MIN_QUALITY_SCORE = 0.3
TOKENIZER_NAME, END_ID = "byte_bpe_50k.json", 2


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def standard_quality_model(docs: DataFrame, labels: DataFrame) -> KnnClassifier:
    """Fit the classifier on the ``quality`` labels, excluding the holdout split."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_knn_classifier(docs, train_labels)


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    return plan_mix(docs, cyclic_weights((3, 1, 2)), corpus_share=1.5, max_epochs=2)


def document_shards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's shard and slot with 24 equal-weight shards, and its shard with 25."""
    sharded = shard_records(_read_texts(spark, warehouse), SHARD_WEIGHTS)
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0)).alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum document ID."""
    return near_duplicate_classes(_read_texts(spark, warehouse))


def texts_without_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier text."""
    return remove_repeated_passages(_read_texts(spark, warehouse))


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's probability of a good label and whether it meets the threshold."""
    docs = _read_texts(spark, warehouse)
    model = standard_quality_model(docs, read_corpus_table(spark, warehouse, "labels"))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the PII spans in each document without exposing the matched values."""
    pii_spans, _ = find_personal_data(_read_texts(spark, warehouse))
    return pii_spans.select("doc_id", *_span_summary_columns(personal_kinds.BASE_KINDS))


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the number of words that `standard_mix` takes from each document."""
    return standard_mix(read_corpus_table(spark, warehouse)).amounts()


def quality_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the weakly supervised rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rule_results = apply_quality_rules(_read_texts(spark, warehouse))
    return rule_results.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag and measure each document's overlap with the benchmark."""
    benchmark = read_corpus_table(spark, warehouse, "benchmark")
    return flag_contamination(_read_texts(spark, warehouse), benchmark)


def secret_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's secret spans, with counts of likely live secrets and copied examples.

    Each source is treated as an owner and each document as a repository. An ``assign`` span
    extends from the variable name to the end of its value.
    """
    verdict_counts = (
        _count_spans("verdict", name).alias(f"n_{name}") for name in ("live", "example")
    )
    scan = secrets.scan_secrets(read_corpus_table(spark, warehouse))
    scan = scan.withColumn("spans", secrets.expand_to_full_matches(F.col("spans")))
    return scan.select(
        "doc_id", *_span_summary_columns(secrets.BASE_KINDS), *verdict_counts
    )


def token_index(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's start offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    location = resolve_output_location(spark, output)

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        offsets, items = Ragged.of(ids)
        items = items.astype("<u4")
        return pa.array(
            [zlib.crc32(items[a:b]) for a, b in pairwise(offsets)], pa.int64()
        )

    tokens = write_token_files(
        _read_texts(spark, warehouse), location, tokenizer_file, END_ID
    )
    return tokens.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_corpus_table(spark, warehouse).select("doc_id", "text")


def _count_spans(field: str, value: str) -> Column:
    return F.size(F.filter("spans", lambda span: span[field] == value)).cast("bigint")


def _span_summary_columns(base_kinds: tuple[str, ...]) -> list[Column]:
    """Build columns for the counts and hash of base-pattern spans, plus a list of all spans."""
    base_spans = F.filter("spans", lambda span: span["base"])
    return [
        *(_count_spans("kind", kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
