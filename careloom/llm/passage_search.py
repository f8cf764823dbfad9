"""Search all earlier windows sharing a passage's min-hashes when the earliest ones do not match.

Windows with the same min-hash form a bucket, and their excerpts are aligned on that shingle. Large
buckets are partitioned into tiles, each pairing a block of query windows (askers) with a block of
candidate source windows (holders). Within a tile, sources are deduplicated, and each passage is
compared only with those containing its rarest shingles or words, stopping at the first match.
Neither optimization can miss a match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.compact_windows import MAX_SPAN
from careloom.llm.corpus import DOCUMENT_KEY_TYPE, stage_and_release_shuffles
from careloom.llm.passage_candidates import PassageRule
from careloom.llm.passage_verification import lookup_texts
from careloom.llm.shingles import (
    Words,
    enumerate_repeats,
    find_equal_runs,
    mix64,
    text_bytes,
    text_chunks,
    hash_word_ngrams,
)
from careloom.models.arrays import Ragged, iter_slices
from careloom.operators.joins import join_size_aware

# Approximate maximum number of source windows per tile; the same limit applies to query windows.
_TILE_WINDOWS = 8192
# Batch sizes for excerpts and passage pairs, respectively.
_BATCH_WINDOWS, _BATCH_PAIRS = 1024, 2**15
# Bin size, in words, for the range join between windows and unmatched passages.
_PAGE_WORDS = 128
_SPAN_COLUMNS = ("start", "end", "start_byte", "end_byte")
_WINDOW_COLUMNS = ("min_hash", "centre", "ranges", "holder_blocks", "asker_blocks")
_EXCERPTS_SCHEMA = (
    "min_hash bigint, centre bigint, ranges array<struct<first: bigint, last: bigint>>,"
    f" holder_blocks bigint, asker_blocks bigint, document {DOCUMENT_KEY_TYPE},"
    " offset bigint, offset_byte bigint, text string"
)
_RESULTS_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, source {DOCUMENT_KEY_TYPE},"
    " start int, end int, start_byte int, end_byte int, source_start int, is_frayed boolean"
)


def search_passage_sources(
    unmatched_spans: DataFrame, matches: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the duplicate passages within the unmatched spans, each with its earliest source."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield from _extract_excerpts(chunk, rule)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            if len(pruned := _prune_tile_rows(tiles)):
                yield from _search_tiles(pruned, rule)

    source_windows = stage_and_release_shuffles(
        _candidate_source_windows(unmatched_spans, matches, rule)
    )
    excerpts = (
        source_windows.groupBy("document")
        .agg(F.collect_set(F.struct(*_WINDOW_COLUMNS)).alias("windows"))
        .join(lookup_texts(texts, source_windows, "document"), "document")
        .mapInArrow(extract_batches, _EXCERPTS_SCHEMA)
    )
    return (
        _partition_into_tiles(excerpts)
        .mapInArrow(search_batches, _RESULTS_SCHEMA)
        .groupBy("document", *_SPAN_COLUMNS, "is_frayed")
        .agg(F.min(F.struct("source", "source_start")).alias("earliest"))
        .select("document", *_SPAN_COLUMNS, "earliest.*", "is_frayed")
    )


def _candidate_source_windows(
    unmatched_spans: DataFrame, matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each bucket's windows up to its last query window.

    Query windows have non-empty ``ranges`` of unmatched passage start positions.
    """
    start_range = F.struct(
        F.col("start").alias("first"), (F.col("end") - rule.min_words).alias("last")
    )
    pages = F.sequence(
        *(F.floor(F.col(name) / _PAGE_WORDS) for name in ("start", "end"))
    )
    ranges_by_page = stage_and_release_shuffles(
        unmatched_spans.withColumn("page", F.explode(pages))
        .groupBy("document", "page")
        .agg(F.sort_array(F.collect_list(start_range)).alias("stretches"))
    )
    centre = F.shiftright("window", 32)
    first = centre - F.expr(f"window div {MAX_SPAN}") % MAX_SPAN
    last = centre + F.col("window") % MAX_SPAN - rule.span + 1
    clipped_ranges = F.transform(
        "stretches",
        lambda s: F.struct(
            F.greatest(s["first"], first).alias("first"),
            F.least(s["last"], last).alias("last"),
        ),
    )
    ranges = F.coalesce(
        F.filter(clipped_ranges, lambda r: r["first"] <= r["last"]), F.array()
    )
    paged_matches = matches.withColumns(
        {"centre": centre, "page": F.floor(centre / _PAGE_WORDS)}
    )
    windows = join_size_aware(
        paged_matches, ranges_by_page, ["document", "page"], "left"
    )
    windows = windows.withColumn("ranges", ranges)

    is_query = F.size("ranges") > 0
    doc_id = F.col("document.doc_id")
    # Skip buckets with a single later window: it was already compared with its only source.
    buckets = stage_and_release_shuffles(
        windows.groupBy("min_hash", "source", "source_centre")
        .agg(
            F.count("*").alias("followers"),
            F.count_if(is_query).alias("askers"),
            F.max(F.when(is_query, doc_id)).alias("last_asker"),
        )
        .filter((F.col("followers") > 1) & (F.col("askers") > 0))
        .select(
            "min_hash",
            "last_asker",
            F.col("source").alias("document"),
            F.col("source_centre").alias("centre"),
            F.ceil(F.col("followers") / _TILE_WINDOWS).alias("holder_blocks"),
            F.ceil(F.col("askers") / _TILE_WINDOWS).alias("asker_blocks"),
        )
    )
    later_windows = join_size_aware(
        windows, buckets.drop("document", "centre"), ["min_hash"]
    )
    later_windows = later_windows.filter(
        F.coalesce(doc_id <= F.col("last_asker"), F.lit(True))
    )
    earliest_windows = buckets.drop("last_asker").withColumn("ranges", F.array())
    return later_windows.select("document", *_WINDOW_COLUMNS).unionByName(
        earliest_windows
    )


def _context_radius(rule: PassageRule) -> int:
    """Return the maximum distance from a window's centre to the start of a compared shingle."""
    return rule.span - 1 + rule.drift


def _extract_excerpts(
    chunk: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield each window with its surrounding ``text``, which starts at word ``offset``."""
    words = Words.of(chunk["text"])
    text_offsets = text_bytes(chunk["text"]).offsets
    data = words.data.tobytes()
    windows = pa.RecordBatch.from_struct_array(chunk["windows"].flatten())
    windows = windows.append_column("row", chunk["windows"].value_parent_indices())
    for batch in iter_slices(windows, _BATCH_WINDOWS):
        row = batch["row"].to_numpy()
        centre = batch["centre"].to_numpy()
        offset = np.maximum(centre - _context_radius(rule), 0)
        end_word = (
            words.offsets[row] + centre + _context_radius(rule) + rule.shingle_words
        )
        start_byte = words.starts[words.offsets[row] + offset]
        end_byte = words.ends[np.minimum(end_word, words.offsets[row + 1]) - 1]
        texts = [data[a:b] for a, b in zip(start_byte.tolist(), end_byte.tolist())]
        yield pa.record_batch(
            {name: batch[name] for name in _WINDOW_COLUMNS}
            | {
                "document": chunk["document"].take(row),
                "offset": offset,
                "offset_byte": start_byte - text_offsets[row],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _partition_into_tiles(excerpts: DataFrame) -> DataFrame:
    """Partition excerpts by ``tile``, earliest first, covering each query-source pair once."""
    source_blocks = F.col("holder_blocks")
    query_blocks = F.col("asker_blocks")
    tile_number = F.col("number")
    source_block_id, query_block_id = (
        F.pmod(F.xxhash64("document", "centre"), n)
        for n in (source_blocks, query_blocks)
    )
    source_tiles = F.sequence(
        source_block_id,
        (query_blocks - 1) * source_blocks + source_block_id,
        source_blocks,
    )
    query_tiles = F.sequence(
        query_block_id * source_blocks, (query_block_id + 1) * source_blocks - 1
    )
    tile_numbers = F.when(
        F.size("ranges") > 0, F.array_union(source_tiles, query_tiles)
    ).otherwise(source_tiles)
    is_query = F.floor(tile_number / source_blocks) == query_block_id
    return (
        excerpts.withColumn("number", F.explode(tile_numbers))
        .select(
            F.xxhash64("min_hash", "number").alias("tile"),
            (tile_number % source_blocks == source_block_id).alias("is_holder"),
            F.when(is_query, F.col("ranges")).otherwise(F.array()).alias("ranges"),
            *("document", "centre", "offset", "offset_byte", "text"),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "document", "centre")
        .withColumn("owner", F.xxhash64("document"))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches that end on tile boundaries."""
    pending = []
    for chunk in (
        chunk for batch in batches for chunk in iter_slices(batch, _BATCH_WINDOWS)
    ):
        last_tile_start = find_equal_runs(chunk["tile"].to_numpy())[0][-1]
        if last_tile_start or (pending and pending[-1]["tile"][0] != chunk["tile"][0]):
            yield pa.concat_batches([*pending, chunk[:last_tile_start]])
            pending = []
        pending.append(chunk[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _prune_tile_rows(tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Keep query rows and the deduplicated source rows that precede a query in their tile."""
    tile, centre, offset = (
        tiles[name].to_numpy() for name in ("tile", "centre", "offset")
    )
    keep_mask = pc.list_value_length(tiles["ranges"]).to_numpy() > 0
    tile_starts, counts = find_equal_runs(tile)
    query_cumsum = np.cumsum(keep_mask)
    precedes_query = query_cumsum < np.repeat(
        query_cumsum[tile_starts + counts - 1], counts
    )
    source_rows = np.flatnonzero(
        tiles["is_holder"].to_numpy(zero_copy_only=False) & precedes_query
    )
    text_ids = tiles["text"].dictionary_encode().indices.to_numpy()
    excerpt_keys = mix64(mix64(tile.view(np.uint64), text_ids), centre - offset)
    keep_mask[
        source_rows[np.unique(excerpt_keys[source_rows], return_index=True)[1]]
    ] = True
    return tiles.filter(keep_mask)


class _InvertedIndex:
    """Map each key to a posting list of the rows containing it, in ascending order.

    Each entry stores its row number in the key's low bits. Any resulting key collisions only add
    extra rows to compare.
    """

    def __init__(self, keys: np.ndarray, rows: np.ndarray, row_count: int) -> None:
        self.mask = np.uint64(2 ** row_count.bit_length() - 1)
        self.entries = np.sort(
            keys & ~self.mask | rows.astype(np.uint64)[:, None], axis=None
        )

    def before(self, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the posting list bounds for each row's keys, restricted to earlier rows."""
        low = keys & ~self.mask
        high = (low | rows.astype(np.uint64)[:, None]).ravel()
        # Binary search is several times faster when the lookup keys are sorted.
        order = np.argsort(high)
        positions = np.empty((2, keys.size), np.int64)
        for out, bounds in zip(positions, (low, high)):
            out[order] = np.searchsorted(self.entries, bounds.take(order))
        return positions.reshape(2, *keys.shape)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the row numbers stored at the given entry positions."""
        return (self.entries.take(positions, mode="clip") & self.mask).astype(np.int64)


def _search_tiles(tiles: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Find the earliest matching source for each query passage within its tile.

    A passage is identified by the row of its window and the column of its first word.
    """
    tile, doc_hash, centre, offset, offset_byte = (
        tiles[name].to_numpy()
        for name in ("tile", "owner", "centre", "offset", "offset_byte")
    )
    origin = centre - _context_radius(rule)
    drifts = np.arange(-rule.drift, rule.drift + 1)

    def align_windows(values: Ragged, width: int) -> np.ndarray:
        """Build one row per window, aligning centres and salting values to keep tiles disjoint."""
        first = (offset - origin)[:, None]
        columns = np.arange(width)
        matrix = np.zeros((len(tiles), width), np.uint64)
        matrix[(first <= columns) & (columns < first + values.lengths[:, None])] = (
            values.items
        )
        matrix += mix64(tile.view(np.uint64))[:, None]
        return matrix

    hashes = Words.of(pc.utf8_lower(tiles["text"])).hashes()
    tokens = align_windows(
        hash_word_ngrams(hashes, rule.shingle_words), 2 * _context_radius(rule) + 1
    )
    words = align_windows(hashes, 2 * _context_radius(rule) + rule.shingle_words)
    boundaries = (0, rule.min_words - 1)
    positional_hashes = mix64(words, np.arange(words.shape[1]))
    source_rows = np.flatnonzero(tiles["is_holder"].to_numpy(zero_copy_only=False))
    source_rows = source_rows[
        np.unique(positional_hashes[source_rows].sum(axis=1), return_index=True)[1]
    ]
    index = _InvertedIndex(
        np.hstack([tokens[source_rows], positional_hashes[source_rows]]),
        source_rows,
        len(tiles),
    )

    def get_max_drift(row: np.ndarray, source: np.ndarray) -> np.ndarray:
        # Within the same document, a shingle must match an earlier position, never itself.
        return np.where(
            doc_hash[row] == doc_hash[source],
            centre[row] - centre[source] - 1,
            rule.drift,
        )

    def find_matches(strict_boundaries: bool, row, column, source) -> np.ndarray:
        """Return indices of passages matching their source, comparing each window pair once."""
        pairs, pair_idx = np.unique(row * len(tiles) + source, return_inverse=True)
        own, other = np.divmod(pairs, len(tiles))
        occurs = _occurring(
            tokens[own], tokens[other], get_max_drift(own, other), rule.drift
        )
        match_cumsum = np.zeros((len(pairs), occurs.shape[1] + 1), np.int32)
        np.cumsum(occurs, axis=1, dtype=np.int32, out=match_cumsum[:, 1:])
        is_similar = (
            match_cumsum[:, rule.span :] - match_cumsum[:, : -rule.span]
            >= rule.span - rule.spare
        )
        if strict_boundaries:
            is_similar &= occurs[:, : rule.span] & occurs[:, -rule.span :]
        matched = np.flatnonzero(
            is_similar.take(pair_idx * rule.span + column - rule.drift)
        )
        for boundary in () if strict_boundaries else boundaries:
            own = row[matched]
            other = source[matched]
            nearby_cols = column[matched, None] + boundary + drifts
            values = (
                words[own[:, None], nearby_cols],
                words[other[:, None], nearby_cols],
            )
            matched = matched[
                _occurring(*values, get_max_drift(own, other), rule.drift)[:, 0]
            ]
        return matched

    range_rows = tiles["ranges"].value_parent_indices().to_numpy()
    query_rows, query_idx = np.unique(range_rows, return_inverse=True)
    first, last = (field.to_numpy() for field in tiles["ranges"].flatten().flatten())
    range_idx, step = enumerate_repeats(last - first + 1)
    query_idx = query_idx[range_idx]
    columns = (first - origin[range_rows])[range_idx] + step
    postings = index.before(tokens[query_rows], query_rows)
    unseen_cumsum = np.pad(
        np.cumsum(postings[0] == postings[1], axis=1), ((0, 0), (1, 0))
    )
    unseen_counts = (
        unseen_cumsum[query_idx, columns + rule.span]
        - unseen_cumsum[query_idx, columns]
    )
    candidates = np.flatnonzero(unseen_counts <= rule.spare)
    postings = postings.reshape(2, -1)
    frequency_keys = (postings[1] - postings[0]) << 32 | np.arange(postings.shape[1])

    word_spans = Words.of(tiles["text"])
    byte_shift = offset_byte - text_bytes(tiles["text"]).offsets[:-1]
    for batch_start in range(0, len(candidates), _BATCH_WINDOWS):
        batch = candidates[batch_start : batch_start + _BATCH_WINDOWS]
        row, column = query_rows[query_idx[batch]], columns[batch]
        # A source must contain one of any ``spare + 1`` shingles (prefix filtering), and both
        # boundary shingles or words.
        positions = query_idx[batch] * tokens.shape[1] + column
        by_frequency = np.sort(
            sliding_window_view(frequency_keys, rule.span)[positions], axis=1
        )
        rarest = postings.take(by_frequency[:, : rule.spare + 1] % 2**32, axis=1)
        choices = [rarest] + [
            postings.take(positions[:, None] + end, axis=1)
            for end in (0, rule.span - 1)
        ]
        source = _find_earliest_source(
            index, choices, row, column, partial(find_matches, True)
        )
        needs_fallback = source == row
        fallback_rows, starts = row[needs_fallback], column[needs_fallback]
        choices = [rarest[:, needs_fallback]] + [
            index.before(
                mix64(words[fallback_rows, pos, None], pos[:, None] + drifts),
                fallback_rows,
            )
            for pos in (starts + boundary for boundary in boundaries)
        ]
        source[needs_fallback] = _find_earliest_source(
            index, choices, fallback_rows, starts, partial(find_matches, False)
        )
        has_match = source < row
        row, column, source = row[has_match], column[has_match], source[has_match]
        start = origin[row] + column
        word_idx = word_spans.offsets[row] + start - offset[row]
        span_fields = {
            "start": start,
            "end": start + rule.min_words,
            "start_byte": word_spans.starts[word_idx] + byte_shift[row],
            "end_byte": word_spans.ends[word_idx + rule.min_words - 1]
            + byte_shift[row],
            "source_start": np.maximum(origin[source] + column, 0),
        }
        yield pa.record_batch(
            {
                "document": tiles["document"].take(row),
                "source": tiles["document"].take(source),
            }
            | {name: values.astype(np.int32) for name, values in span_fields.items()}
            | {"is_frayed": needs_fallback[has_match]}
        )


def _occurring(
    own: np.ndarray, other: np.ndarray, most: np.ndarray, drift: int
) -> np.ndarray:
    """Flag values in ``own`` that occur in ``other`` at a column offset of ``-drift`` to ``most``.

    The result excludes the first and last ``drift`` columns.
    """
    width = own.shape[1] - 2 * drift
    inner = own[:, drift : drift + width]
    occurs = np.zeros((len(own), width), bool)
    for start in range(2 * drift + 1):
        is_equal = other[:, start : start + width] == inner
        is_equal[most < start - drift] = False
        occurs |= is_equal
    return occurs


def _find_earliest_source(
    index: _InvertedIndex,
    choices: list[np.ndarray],
    row: np.ndarray,
    column: np.ndarray,
    find_matches: Callable,
) -> np.ndarray:
    """Return each passage's earliest matching row, or its own row if there is no match.

    Each choice is a set of posting lists covering all possible sources. Only the shortest choice
    is scanned.
    """
    shortest = np.argmin([(high - low).sum(axis=1) for low, high in choices], axis=0)
    choice_idx = np.repeat(
        np.arange(len(choices)), [postings.shape[2] for postings in choices]
    )
    low, high = np.concatenate(choices, axis=2)
    passage, list_idx = np.nonzero((choice_idx == shortest[:, None]) & (low < high))
    low, high, earliest, stride = (
        low[passage, list_idx],
        high[passage, list_idx],
        row.astype(np.int64),
        1,
    )
    while len(passage):
        cursor_idx, step = enumerate_repeats(np.minimum(high - low, stride))
        query_idx = passage[cursor_idx]
        source = index.rows(low[cursor_idx] + step)
        matched = find_matches(row[query_idx], column[query_idx], source)
        np.minimum.at(earliest, query_idx[matched], source[matched])
        low = low + stride
        is_active = (low < high) & (index.rows(low) < earliest[passage])
        passage, low, high = passage[is_active], low[is_active], high[is_active]
        stride = min(2 * stride, _BATCH_PAIRS // (len(passage) + 1) + 1)
    return earliest
