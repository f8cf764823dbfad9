"""Store a tokenized corpus in Parquet list columns, optimized for selective reads.

``<location>/tokens`` has one row per document, sorted by ascending ``doc_id`` across files. Row
group and page sizes are configurable and every page is in the page index, so readers load only the
pages for the requested documents, and count-only queries never read the token IDs.
``<location>/parts`` has one row per file with its global token offset, and is written last.

Null text is treated as empty, and long text is encoded in full into one row. Other columns are not
written, and empty input produces empty tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm.corpus import text_or_empty
from careloom.llm.shingles import text_chunks
from careloom.llm.token_encoder import TokenEncoder
from careloom.session import small_table
from careloom.sources.storage import check_safe_to_overwrite
from careloom.sources.tables import save_table

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = (
    "part int, first bigint, documents bigint, n_tokens bigint, longest bigint"
)


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding for token IDs, and the row group and page sizes used for data skipping."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_documents: int = 256

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers."""
        uses_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": uses_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Check after every row: document lengths vary too much to estimate from earlier rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id``, write the files and read them back.

    Empty text produces only the EOS token. Null document IDs sort last, ties are broken by text
    hash, and duplicate rows are preserved. The tokenizer file is only needed on the driver.
    """
    spark = docs.sparkSession
    for table_name in ("tokens", "parts"):
        check_safe_to_overwrite(spark, f"{location}/{table_name}")
    encoder = spark.sparkContext.broadcast(
        TokenEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in text_chunks(batches, 2**22):
            ids = encoder.value.encode(chunk["text"])
            offsets = ids.offsets + np.arange(len(chunk) + 1)
            ids_with_eos = np.insert(ids.items, ids.offsets[1:], eos_token_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": np.full(
                        len(chunk), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids_with_eos
                    ),
                }
            )
            tokens_written += len(ids_with_eos)

    sort_keys = (F.asc_nulls_last("doc_id"), "content")
    # Salt with the input partition ID, which splits up identical rows and is stable across retries.
    partitioned = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("content"),
        F.spark_partition_id().alias("salt"),
    ).repartitionByRange(*sort_keys, "salt")
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    tokens = sorted_docs.mapInArrow(encode_partition, _TOKENS_SCHEMA)
    tokens.write.options(**layout.options()).parquet(
        f"{location}/tokens", mode="overwrite"
    )

    stored = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{location}/tokens")
    parts, start_offset = [], 0
    for part, n_docs, n_tokens, max_doc_tokens in sorted(
        stored.groupBy("part")
        .agg(F.count("*"), F.sum("n_tokens"), F.max("n_tokens"))
        .collect()
    ):
        parts.append((part, start_offset, n_docs, n_tokens, max_doc_tokens))
        start_offset += n_tokens
    save_table(
        small_table(spark, parts, _PARTS_SCHEMA).coalesce(1), f"{location}/parts"
    )
    return read_token_files(spark, location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    return _with_start_offsets(*_read_tables(spark, location))


def read_token_range(
    spark: SparkSession, location: str, start: int, end: int
) -> DataFrame:
    """Read the rows of `read_token_files` that overlap the token range ``[start, end)``.

    The range is pushed down as predicates on ``part`` and ``offset``, so Parquet can skip files,
    row groups and pages.
    """
    tokens, parts = _read_tables(spark, location)
    overlapping = parts.filter(
        (F.col("first") < end) & (F.col("first") + F.col("n_tokens") > start)
    )
    low, high = overlapping.agg(F.min(F.struct("*")), F.max(F.struct("*"))).first()
    if low is None:
        return _with_start_offsets(tokens.limit(0), parts)
    part, offset = F.col("part"), F.col("offset")
    pushdown_filter = (
        part.between(low.part, high.part)
        & ((part > low.part) | (offset > start - low.first - low.longest))
        & ((part < high.part) | (offset < end - high.first))
    )
    candidates = _with_start_offsets(tokens.filter(pushdown_filter), parts)
    return candidates.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )


def _read_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{location}/tokens"),
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{location}/parts"),
    )


def _with_start_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    # Safe to broadcast: the parts table has one row per shuffle partition.
    joined = tokens.join(F.broadcast(parts.select("part", "first")), "part")
    start = F.col("first") + F.col("offset")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")
