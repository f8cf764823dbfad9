"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes only the tokens at the ``#`` positions of a mask, so it tolerates substitutions that
would break every n-gram. Seeds at every position of the corpus are joined to the benchmark seeds,
and the context of each hit is verified token by token.

Tokens are lower-cased runs of letters and digits. A document overlaps an item if an ungapped
alignment matches at least 12 of any 16 consecutive tokens of the item. Shorter items are compared
in full, with one mismatch allowed for every two tokens beyond eight. Items under eight tokens,
including empty and null ones, are too short to prove leakage and never match.

Null text is treated as empty, and long text is never truncated. Each row is evaluated on its own
text, even if its id is null or duplicated. Other columns never affect the result. An empty
benchmark leaves every document clean, and an empty corpus produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.corpus import pack_row_struct, document_key, text_or_empty
from careloom.operators.joins import join_size_aware
from careloom.session import stage_to_parquet

# At least one of these masks matches for any placement of the tolerated substitutions.
SEED_MASKS = ("####.#", "#.#.###", "#.##..##")
WINDOW, MIN_ITEM_TOKENS = 16, 8

# A window containing a seed starts at most this many tokens before it.
_LEFT_PADDING = WINDOW - min(map(len, SEED_MASKS))
# Caps the Bloom filter at about two million 64-bit words, regardless of benchmark size.
_BLOOM_ADDRESS_BITS = 21


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row for each overlapping pair of ``document`` and ``item_id``.

    ``matched_tokens`` counts the document tokens that match the item within verified windows;
    their positions range from ``first_token`` to ``last_token``. Benchmark rows that share an id
    count as one item.
    """
    item_seeds = _benchmark_seeds(benchmark)
    seeds = _bloom_filter_seeds(
        _extract_seeds(docs.select(document_key().alias("document"), "text")),
        item_seeds,
    )
    seeds = seeds.select(
        "document", "position", "seed", _context_tokens().alias("around")
    )
    hits = join_size_aware(seeds, item_seeds, ["seed"])
    matches = hits.select(
        "document", "item_id", F.explode(_verified_token_positions()).alias("token")
    )
    return matches.groupBy("document", "item_id").agg(
        F.count_distinct("token").alias("matched_tokens"),
        F.min("token").alias("first_token"),
        F.max("token").alias("last_token"),
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matched_tokens`` for each input row.

    ``matched_tokens`` is the largest overlap with any single item. Empty text is never flagged.
    """
    overlap_stats = stage_to_parquet(
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.max("matched_tokens").alias("matched_tokens"),
        )
    )
    keys = docs.select(document_key().alias("document"))
    return join_size_aware(keys, overlap_stats, ["document"], "left").select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "matched_tokens")
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all input columns."""
    flagged_keys = stage_to_parquet(
        find_benchmark_overlaps(docs, benchmark).select("document").distinct()
    )
    keyed_docs = pack_row_struct(docs, document=document_key())
    return join_size_aware(keyed_docs, flagged_keys, ["document"], "left_anti").select(
        "row.*"
    )


def _extract_seeds(df: DataFrame) -> DataFrame:
    """Add ``tokens`` and explode to one ``seed`` per mask and ``position``, keeping input columns.

    The token array is padded with empty strings at both ends to prevent out-of-bounds lookups.
    Positions exclude the padding.
    """

    def hash_seed(mask_id: int, mask: str) -> Column:
        offsets = (
            _LEFT_PADDING + offset for offset, char in enumerate(mask) if char == "#"
        )
        return F.xxhash64(
            F.lit(mask_id), *(F.col("tokens")[F.col("position") + i] for i in offsets)
        )

    tokens = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    padded = F.concat(F.lit([""] * _LEFT_PADDING), tokens, F.lit([""] * WINDOW))
    last_position = F.greatest(_token_count() - min(map(len, SEED_MASKS)), F.lit(0))
    return (
        df.withColumn("tokens", padded)
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn(
            "seed",
            F.explode(F.array(*(hash_seed(*entry) for entry in enumerate(SEED_MASKS)))),
        )
    )


def _bloom_filter_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter seeds with a broadcast Bloom filter of ``item_seeds`` to reduce shuffle volume."""
    word_idx = F.shiftrightunsigned("seed", 64 - _BLOOM_ADDRESS_BITS)
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom = item_seeds.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (word_idx == F.col("word")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return seeds.join(F.broadcast(bloom), might_contain, "left_semi")


def _token_count() -> Column:
    return F.size("tokens") - _LEFT_PADDING - WINDOW


def _context_tokens() -> Column:
    return F.slice("tokens", F.col("position") + 1, F.lit(_LEFT_PADDING + WINDOW))


def _benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Return each benchmark seed with its context tokens and the windows that contain it.

    A window is a bitmask over the context tokens, at least ``needed`` of which must match.
    """
    length = _token_count()
    position = F.col("position")
    width = F.least(length, F.lit(WINDOW))
    first = F.greatest(position - _LEFT_PADDING, F.lit(0))
    last = F.least(position, length - width)
    window_mask = F.pow(F.lit(2), width).cast("int") - 1
    windows = F.transform(
        F.sequence(first, last),
        lambda start: F.call_function(
            "shiftleft", window_mask, start - position + _LEFT_PADDING
        ),
    )
    return stage_to_parquet(
        _extract_seeds(benchmark.select("item_id", "text"))
        .filter(length >= MIN_ITEM_TOKENS)
        .select(
            "seed",
            "item_id",
            _context_tokens().alias("expected"),
            windows.alias("windows"),
            (width - F.floor((width - MIN_ITEM_TOKENS) / 2)).alias("needed"),
        )
        .distinct()
    )


def _verified_token_positions() -> Column:
    """Return a hit's matching document positions within windows that meet the match threshold."""

    def verify_windows(match_mask: Column) -> Column:
        overlaps = F.transform("windows", lambda window: window.bitwiseAND(match_mask))
        verified = F.filter(
            overlaps, lambda overlap: F.bit_count(overlap) >= F.col("needed")
        )
        return F.aggregate(
            verified, F.lit(0), lambda acc, x: acc.bitwiseOR(x), decode_positions
        )

    def decode_positions(bits: Column) -> Column:
        offsets = F.filter(
            F.lit(list(range(_LEFT_PADDING + WINDOW))),
            lambda i: F.bit_get(bits, i) == 1,
        )
        return F.transform(
            offsets, lambda offset: F.col("position") + offset - _LEFT_PADDING
        )

    matches = F.zip_with(
        "around", "expected", lambda actual, expected: (actual == expected).cast("int")
    )
    return F.aggregate(
        F.reverse(matches), F.lit(0), lambda acc, bit: 2 * acc + bit, verify_windows
    )
