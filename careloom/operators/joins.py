"""Skew-resistant joins between a large fact table and a lookup table.

Adaptive query execution (AQE) does not split a skewed join whose other side is an aggregate on the
join key, as most lookups here are. These joins run one small job to choose a join strategy.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 200_000
# A lookup is broadcast only if its estimated size is below this threshold.
BROADCAST_BYTES = 64 * 2**20

_EXPECTED_SAMPLE_HITS = 200
_MAX_HOT_KEYS = 1024
_MAX_SALTS = 16_384

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def find_hot_keys(
    df: DataFrame, on: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> dict[int, int]:
    """Detect hot keys by sampling, and map each key's hash to the number of salts it needs."""
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / hot_key_rows)
    sample = df.select(*on).sample(fraction, seed=0)
    return _hot_key_salt_counts(
        sample.groupBy(F.xxhash64(*on)).agg(F.count("*") / fraction), hot_key_rows
    )


def _hot_key_salt_counts(key_counts: DataFrame, hot_key_rows: int) -> dict[int, int]:
    hot_keys = key_counts.toDF("key", "rows").filter(F.col("rows") > hot_key_rows)
    top_keys = hot_keys.orderBy(F.desc("rows")).take(_MAX_HOT_KEYS)
    return {
        key_hash: math.ceil(num_rows / hot_key_rows) for key_hash, num_rows in top_keys
    }


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    counted_in: str | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Equi-join, salting the keys from `find_hot_keys` and replicating only their lookup rows.

    Sampling only affects partitioning, never the join result: all other keys are joined as usual.
    The salt comes from the input partition ID, which is stable across task retries and distributes
    even identical rows. If the lookup has a column with each key's fact row count, pass its name
    as ``counted_in`` to skip the sampling scan.

    With ``salt_by``, the salt is a hash of that column and is kept in the result as ``_salt``.
    Grouping by the join keys, the salt and that column then needs no additional shuffle.
    """
    # Align the join key types, since equal values of different types hash differently.
    key_types = {name: facts.schema[name].dataType.simpleString() for name in on}
    cast_lookup = lookup.withColumns(
        {name: F.col(name).try_cast(key_types[name]) for name in on}
    )
    if counted_in:
        salt_counts = _hot_key_salt_counts(
            cast_lookup.select(F.xxhash64(*on), counted_in), hot_key_rows
        )
    else:
        salt_counts = find_hot_keys(facts, on, hot_key_rows)
    if not salt_counts:
        joined = facts.join(lookup, list(on), how)
        return joined.withColumn("_salt", F.lit(0)) if salt_by else joined

    num_salts = min(max(salt_counts.values()), _MAX_SALTS)
    is_hot_key = F.xxhash64(*on).isin(list(salt_counts))
    salt = F.pmod(
        F.hash(salt_by) if salt_by else F.spark_partition_id(), F.lit(num_salts)
    )
    salted_facts = facts.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
    replicated_lookup = cast_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    joined = salted_facts.join(replicated_lookup, [*on, "_salt"], how)
    return joined if salt_by else joined.drop("_salt")


def measures_small(lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a table is small enough to broadcast, estimating its size with one scan."""
    string_cols = (F.col(name).cast("string") for name in lookup.columns)
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 16 * len(lookup.columns)
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) < broadcast_bytes


def join_size_aware(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to `join_salted`.

    Intended for lookups that are cheap to scan twice, such as code lists and stored vocabularies.
    """
    if measures_small(lookup, broadcast_bytes):
        return facts.join(F.broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how)
