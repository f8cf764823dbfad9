"""Shingle-level verification of candidate passages against excerpts of their source documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.corpus import DOCUMENT_KEY_TYPE
from careloom.llm.expressions import split_words
from careloom.llm.passage_candidates import (
    PassageRule,
    passage_hashes,
    self_repeat_distances,
)
from careloom.llm.shingles import (
    Words,
    enumerate_repeats,
    find_equal_runs,
    counts_to_offsets,
    text_bytes,
    text_chunks,
    hash_word_ngrams,
)
from careloom.models.arrays import Ragged
from careloom.operators.joins import join_size_aware, join_salted
from careloom.session import stage_to_parquet

# Split each source once into fixed-size pages, so an excerpt only tokenizes the pages it overlaps.
_PAGE_WORDS = 64
_PAGE_PATTERN = rf"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){{1,{_PAGE_WORDS}}}+"
# Each candidate is joined to a full text, so the hot key threshold is much lower than usual.
_HOT_SOURCE_ROWS = 250
_VERIFICATION_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start int, end int, start_byte int, end_byte int,"
    f" source_start int, source {DOCUMENT_KEY_TYPE}, is_frayed boolean"
)


def verify_passages(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return verified candidate passages, plus passages that occur earlier in the same document.

    Any other passage with enough previously seen min-hashes is returned with a null source.
    ``is_frayed`` flags passages whose first or last shingle differs from the source even though
    their first and last words match.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield from _verify_chunk(chunk, rule)

    return _with_excerpts(candidates, texts, rule).mapInArrow(
        verify_partition, _VERIFICATION_SCHEMA
    )


def lookup_texts(texts: DataFrame, df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``text`` of each distinct document referenced by ``key_col`` in ``df``."""
    keys = stage_to_parquet(df.select(key_col).distinct())
    matched_texts = join_size_aware(
        texts.toDF(key_col, "text"), keys, [key_col], "left_semi"
    )
    return matched_texts.dropDuplicates([key_col])


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return one row per candidate ``document`` with its ``text`` and ``candidates`` array.

    Each candidate includes an ``excerpt`` of its source, starting at word index ``offset``.
    """
    min_source_start = F.array_min(
        F.transform("ranges", lambda r: r["first"] + r["shift"])
    )
    max_source_start = F.array_max(
        F.transform("ranges", lambda r: r["last"] + r["shift"])
    )
    candidates = candidates.withColumns(
        {
            "is_self": F.col("source").eqNullSafe(F.col("document")),
            "offset": F.greatest(min_source_start - rule.drift, F.lit(0)),
        }
    )
    length = max_source_start + rule.min_words + rule.drift - F.col("offset")
    page = F.expr(f"int(offset div {_PAGE_WORDS})")
    page_offset = F.col("offset") % _PAGE_WORDS
    pages = F.slice(
        "pages", page + 1, F.ceil((page_offset + length) / _PAGE_WORDS).cast("int")
    )
    excerpt = F.array_join(
        F.slice(split_words(F.array_join(pages, "")), page_offset + 1, length), " "
    )
    sources = lookup_texts(texts, candidates, "source").select(
        "source", F.regexp_extract_all("text", F.lit(_PAGE_PATTERN), 0).alias("pages")
    )
    has_source = F.col("source").isNotNull()
    candidates_with_pages = join_salted(
        candidates.filter(has_source),
        sources,
        ["source"],
        hot_key_rows=_HOT_SOURCE_ROWS,
    )
    candidate = F.struct("source", "is_self", "offset", "excerpt", "ranges")
    return (
        candidates_with_pages.select(*candidates.columns, excerpt.alias("excerpt"))
        .union(candidates.filter(~has_source).withColumn("excerpt", F.lit("")))
        .groupBy("document")
        .agg(F.collect_list(candidate).alias("candidates"))
        .join(lookup_texts(texts, candidates, "document"), "document")
    )


def _verify_chunk(chunk: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Verify a chunk's passages, identifying each by the chunk-wide index of its first shingle."""
    candidates = chunk["candidates"].flatten()
    ranges = candidates.field("ranges")
    candidate_idx = ranges.value_parent_indices().to_numpy()
    rows = chunk["candidates"].value_parent_indices().to_numpy()[candidate_idx]
    first, last, shift = (field.to_numpy() for field in ranges.flatten().flatten())
    sources = candidates.field("source").take(candidate_idx)
    texts = chunk["text"], candidates.field("excerpt")
    doc_words, excerpt_words = (
        Words.of(pc.utf8_lower(text)).hashes() for text in texts
    )
    shingles, excerpt_shingles = (
        hash_word_ngrams(hashes, rule.shingle_words)
        for hashes in (doc_words, excerpt_words)
    )
    content_hashes = passage_hashes(shingles, rule.span)
    shingle_rows = shingles.owners
    words = Words.of(chunk["text"])
    text_offsets = text_bytes(chunk["text"]).offsets

    def build_batch(
        first, last, shift, source: pa.Array, is_frayed: bool = False
    ) -> pa.RecordBatch:
        row = shingle_rows[first]
        start = first - shingles.offsets[row]
        end = last - shingles.offsets[row] + rule.min_words
        int_columns = {
            "start": start,
            "end": end,
            "start_byte": words.starts[words.offsets[row] + start] - text_offsets[row],
            "end_byte": words.ends[words.offsets[row] + end - 1] - text_offsets[row],
            "source_start": np.maximum(start + shift, 0),
        }
        return pa.record_batch(
            {"document": chunk["document"].take(row)}
            | {name: column.astype(np.int32) for name, column in int_columns.items()}
            | {"source": source, "is_frayed": np.full(len(row), is_frayed)}
        )

    range_ids, step = enumerate_repeats(last - first + rule.span)
    positions = (shingles.offsets[rows] + first)[range_ids] + step
    starts = np.flatnonzero(step <= (last - first)[range_ids])
    source_positions = (first + shift)[range_ids] + step
    alignment = (source_positions, candidate_idx[range_ids], shift[range_ids])
    is_match = _occurs_in_excerpt(
        shingles.items[positions], excerpt_shingles, *alignment, candidates, rule
    )
    similar = _filter_similar_starts(is_match, starts, rule)
    edges_match = is_match[similar] & is_match[similar + rule.span - 1]
    similar, edge_mismatches = similar[edges_match], similar[~edges_match]
    for edge in (0, rule.min_words - 1):
        range_idx = range_ids[edge_mismatches]
        word = doc_words.items[
            doc_words.offsets[rows[range_idx]]
            + first[range_idx]
            + step[edge_mismatches]
            + edge
        ]
        alignment = (
            source_positions[edge_mismatches] + edge,
            candidate_idx[range_idx],
            shift[range_idx],
        )
        edge_mismatches = edge_mismatches[
            _occurs_in_excerpt(word, excerpt_words, *alignment, candidates, rule)
        ]
    pos = positions[edge_mismatches]
    range_idx = range_ids[edge_mismatches]
    yield build_batch(
        pos, pos, shift[range_idx], sources.take(range_idx), is_frayed=True
    )

    run_starts, run_lengths = find_equal_runs(similar - np.arange(len(similar)))
    pos = positions[similar[run_starts]]
    range_idx = range_ids[similar[run_starts]]
    yield build_batch(
        pos, pos + run_lengths - 1, shift[range_idx], sources.take(range_idx)
    )

    distances = self_repeat_distances(shingles, content_hashes, rule.span)
    repeats = np.flatnonzero(distances)
    run_starts, run_lengths = find_equal_runs(repeats - np.arange(len(repeats)))
    pos = repeats[run_starts]
    yield build_batch(
        pos,
        pos + run_lengths - 1,
        -distances[pos],
        chunk["document"].take(shingle_rows[pos]),
    )

    has_null_source = sources.is_null().to_numpy(zero_copy_only=False)
    is_unresolved = np.zeros(len(content_hashes), bool)
    is_unresolved[positions[starts[has_null_source[range_ids[starts]]]]] = True
    is_unresolved[positions[similar]] = is_unresolved[repeats] = False
    unresolved = np.flatnonzero(is_unresolved)
    run_starts, run_lengths = find_equal_runs(unresolved - np.arange(len(unresolved)))
    pos = unresolved[run_starts]
    yield build_batch(pos, pos + run_lengths - 1, 0, pa.nulls(len(pos), sources.type))


def _occurs_in_excerpt(
    tokens: np.ndarray,
    excerpts: Ragged,
    source_positions: np.ndarray,
    candidate_idx: np.ndarray,
    shift: np.ndarray,
    candidates: pa.StructArray,
    rule: PassageRule,
) -> np.ndarray:
    """Check whether each token occurs near its expected position in its candidate's excerpt."""
    is_self = candidates.field("is_self").to_numpy(zero_copy_only=False)[candidate_idx]
    # Within the same document, a shingle must match an earlier position, never itself.
    max_drift = np.where(is_self, -shift - 1, rule.drift)
    low = excerpts.offsets[candidate_idx]
    high = excerpts.offsets[candidate_idx + 1]
    expected_pos = (
        low + source_positions - candidates.field("offset").to_numpy()[candidate_idx]
    )
    is_match = np.zeros(len(tokens), bool)
    for drift in range(-rule.drift, rule.drift + 1):
        pos = expected_pos + drift
        is_allowed = (low <= pos) & (pos < high) & (drift <= max_drift)
        is_match |= is_allowed & (excerpts.items.take(pos, mode="clip") == tokens)
    return is_match


def _filter_similar_starts(
    is_match: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the start indices of passages with enough matching shingles."""
    prefix_sums = counts_to_offsets(is_match)
    match_counts = prefix_sums[starts + rule.span] - prefix_sums[starts]
    return starts[match_counts >= rule.span - rule.spare]
