"""Generate candidate duplicate passages from compact windows with equal min-hashes.

Each window is matched only to the earliest window in the corpus with the same min-hash, so a
passage in a million documents yields a million matches rather than all pairs. Passages become
candidates where the matched windows of enough hash functions overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.llm.compact_windows import MAX_SPAN, Windows, compact_windows
from careloom.llm.corpus import DOCUMENT_KEY_TYPE, stage_and_release_shuffles
from careloom.llm.shingles import (
    enumerate_repeats,
    find_equal_runs,
    mix64,
    counts_to_offsets,
    shingles,
    text_chunks,
)
from careloom.models.arrays import Ragged
from careloom.operators.joins import join_salted

# Maximum windows per min-hash and batch considered for the earliest; the rest are salted.
_CONTENDERS = 4
_CANDIDATES_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, source {DOCUMENT_KEY_TYPE},"
    " ranges array<struct<first: int, last: int, shift: int>>"
)
# A candidate's ranges start within this many words of each other in the source.
_PAGE_WORDS = 128


@dataclass(frozen=True)
class PassageRule:
    """Criteria for treating a passage of ``min_words`` words as a duplicate of earlier text.

    The source must contain the passage's first and last words and enough shingles to meet the
    Jaccard ``similarity``, each within ``drift`` words of its expected position. A passage is a
    candidate if ``collisions`` of its ``hashes`` min-hashes occur earlier, which gives 97% recall
    at the threshold.

    A match whose first or last shingle differs is superseded by one within `spare` words that
    matches both. Otherwise, a coincidental word match would extend the span over unrelated words.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    drift: int = 2
    hashes: int = 4
    collisions: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.span < MAX_SPAN or not 1 <= self.collisions <= self.hashes:
            raise ValueError(
                f"Passages need 2 to {MAX_SPAN} shingles, and collisions need hashes."
            )

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def spare(self) -> int:
        """The maximum number of a passage's shingles that may be missing from its source."""
        shared = np.arange(1, self.span + 1)
        return int(np.sum(shared / (2 * self.span - shared) >= self.similarity)) - 1


def find_matching_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each ``window`` of a ``document`` whose ``min_hash`` occurs earlier in the corpus."""
    return _match_earlier_windows(_build_windows(texts, rule))


def find_candidate_passages(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the ``ranges`` of each ``document`` that may duplicate one part of a ``source``.

    A range covers passages starting at word positions ``first`` through ``last``; adding ``shift``
    gives their expected positions in the source. Ranges with a null source cover passages with
    enough min-hash collisions against any earlier text.
    """
    match = F.struct("min_hash", "window", "source", "source_centre")
    # A document has only a few distinct matches per passage length, even if its row is duplicated.
    matches = matches.groupBy("document").agg(F.collect_set(match))
    return matches.toDF("document", "matches").mapInArrow(
        lambda batches: (
            result for batch in batches for result in _join_intervals(batch, rule)
        ),
        _CANDIDATES_SCHEMA,
    )


def passage_hashes(tokens: Ragged, span: int) -> np.ndarray:
    """Compute an order-sensitive hash at each position that starts ``span`` tokens of one text."""
    hashes, covered = tokens.items, 1
    while step := min(covered, span - covered):
        hashes = mix64(hashes) + np.roll(hashes, -step)
        covered = covered + step
    return hashes


def self_repeat_distances(tokens: Ragged, hashes: np.ndarray, span: int) -> np.ndarray:
    """Return each passage hash's distance back to its first occurrence in the same text, or 0."""
    text_idx, start = enumerate_repeats(np.maximum(tokens.lengths - span + 1, 0))
    start += tokens.offsets[text_idx]
    keys = mix64(hashes[start], text_idx)
    order = np.argsort(keys)
    run_starts, counts = find_equal_runs(keys[order])
    start = start[order]
    distances = np.zeros(len(hashes), np.int64)
    distances[start] = start - np.repeat(np.minimum.reduceat(start, run_starts), counts)
    return distances


def _build_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Build compact windows, salting those that cannot be the earliest for their min-hash.

    When a text repeats itself, only the first passage of each repeated span needs windows. That
    makes the text a candidate, and verification finds the rest without reading any other text.
    """

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = shingles(chunk["text"], rule.shingle_words)
        is_new = (
            self_repeat_distances(tokens, passage_hashes(tokens, rule.span), rule.span)
            == 0
        )
        required_cumsum = counts_to_offsets(is_new | np.roll(is_new, 1))
        for seed in range(rule.hashes):
            hashes = mix64(tokens.items, seed)
            text_idx, windows = compact_windows(
                Ragged(tokens.offsets, hashes), rule.span
            )
            left, centre, right = tokens.offsets[text_idx] + windows
            rows = chunk.drop_columns("text").take(text_idx)
            rows = rows.add_column(
                0, "min_hash", pa.array(hashes[centre].view(np.int64))
            )
            rows = rows.append_column("window", pa.array(windows.packed()))
            yield rows.filter(
                required_cumsum[right - rule.span + 2] > required_cumsum[left]
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.concat_batches(
                [p for chunk in text_chunks([batch]) for p in process_chunk(chunk)]
            )
            # Pack row numbers into the low bits so the sort is stable for equal min-hashes.
            row_bits = len(rows).bit_length()
            keys = rows["min_hash"].to_numpy() >> row_bits << row_bits | np.arange(
                len(rows)
            )
            rows = rows.take(np.sort(keys) & (2**row_bits - 1))
            _, rank = enumerate_repeats(find_equal_runs(rows["min_hash"].to_numpy())[1])
            salt = np.where(rank < _CONTENDERS, 0, TaskContext.get().partitionId() + 1)
            yield rows.append_column("salt", pa.array(salt, pa.int32()))

    schema = "min_hash bigint, doc_id bigint, text_hash bigint, window bigint, salt int"
    # Sort so that a retried task builds the same batches and assigns the same salts.
    sorted_texts = texts.select("document.*", "text").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    return sorted_texts.mapInArrow(process_batches, schema)


def _match_earlier_windows(windows: DataFrame) -> DataFrame:
    """Return windows whose min-hash occurs earlier, with the ``source`` of its first occurrence."""
    window_spec = (
        Window.partitionBy("min_hash", "salt")
        .orderBy("doc_id", "text_hash", "window")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    document = F.struct("doc_id", "text_hash")
    location = F.struct(
        document.alias("source"), F.shiftright("window", 32).alias("source_centre")
    )
    is_salted = F.col("salt") > 0
    later_windows = stage_and_release_shuffles(
        windows.withColumns(
            {
                "earliest": F.first(location).over(window_spec),
                "rank": F.row_number().over(window_spec),
            }
        )
        .filter(is_salted | (F.col("rank") > 1))
        .withColumn("is_second", ~is_salted & (F.col("rank") == 2))
        .drop("rank")
    )
    earliest_by_hash = later_windows.filter("is_second").select("min_hash", "earliest")
    salted = join_salted(
        later_windows.filter(is_salted).drop("earliest"), earliest_by_hash, ["min_hash"]
    )
    return (
        later_windows.filter(~is_salted)
        .unionByName(salted)
        .filter(F.col("earliest") != location)
        .select(document.alias("document"), "min_hash", "window", "earliest.*")
    )


def _join_intervals(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Find candidate ranges with a sweep line over each document's matched start intervals."""
    row = batch["matches"].value_parent_indices().to_numpy()
    matches = batch["matches"].flatten()
    windows = Windows.unpacked(matches.field("window").to_numpy())
    first = windows.left
    stop = windows.right - rule.span + 2
    shift = matches.field("source_centre").to_numpy() - windows.centre
    sources = matches.field("source")

    def build_candidates(
        groups: np.ndarray, rows: np.ndarray, source_keys: pa.Array, *fields
    ) -> pa.RecordBatch:
        """Build one candidate for each run of consecutive ranges in the same group."""
        run_starts, counts = find_equal_runs(groups)
        columns = [pa.array(field, pa.int32()) for field in fields]
        ranges = pa.StructArray.from_arrays(columns, ["first", "last", "shift"])
        return pa.record_batch(
            {
                "document": batch["document"].take(rows[run_starts]),
                "source": source_keys.take(run_starts),
                "ranges": pa.ListArray.from_arrays(
                    counts_to_offsets(counts).astype(np.int32), ranges
                ),
            }
        )

    # Each hash function's intervals are disjoint, so overlap depth equals the collision count.
    endpoints, indices = np.unique(
        [row << 32 | first, row << 32 | stop], return_inverse=True
    )
    start_idx, stop_idx = indices.reshape(2, -1)
    depth = np.cumsum(np.bincount(indices.ravel(), np.repeat([1, -1], len(row))))
    enter_idx, exit_idx = (
        np.flatnonzero(np.diff(depth >= rule.collisions, prepend=False))
        .reshape(-1, 2)
        .T
    )
    rows, range_starts = np.divmod(endpoints[enter_idx], 2**32)
    null_sources = pa.nulls(len(rows), sources.type)
    yield build_candidates(
        rows,
        rows,
        null_sources,
        range_starts,
        endpoints[exit_idx] % 2**32 - 1,
        np.zeros_like(rows),
    )

    # Merge overlapping or adjacent intervals with the same source and shift.
    qualifying_cumsum = counts_to_offsets(depth >= rule.collisions)
    selected = np.flatnonzero(
        qualifying_cumsum[stop_idx] > qualifying_cumsum[start_idx]
    )
    pair_keys = mix64(sources.field("text_hash").to_numpy().view(np.uint64), row)
    alignment = (
        np.unique(mix64(pair_keys, shift)[selected], return_inverse=True)[1] << 32
    )
    order = np.argsort(alignment | first[selected])
    selected = selected[order]
    alignment = alignment[order]
    max_stop = np.maximum.accumulate(np.append(-1, alignment | stop[selected]))
    starts = np.flatnonzero((alignment | first[selected]) > max_stop[:-1])
    indices = selected[starts]
    last = max_stop[np.append(starts, len(selected))[1:]] % 2**32 - 1

    page_keys = mix64(pair_keys, (first + shift) // _PAGE_WORDS)
    order = np.argsort(page_keys[indices])
    indices, last = indices[order], last[order]
    yield build_candidates(
        page_keys[indices],
        row[indices],
        sources.take(indices),
        first[indices],
        last,
        shift[indices],
    )
