"""Helpers for reading and staging corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.session import stage_to_parquet

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, warehouse: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the table ``<warehouse>/<name>.parquet``."""
    return spark.read.parquet(f"{warehouse}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a join key that sorts by id and disambiguates duplicate or null ids by text hash."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)


def pack_row_struct(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add extra columns without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def stage_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Run `stage_to_parquet` and have Spark delete upstream shuffle files to free disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return stage_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
