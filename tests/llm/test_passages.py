import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careloom.llm import passage_search, queries
from careloom.llm.compact_windows import Windows, compact_windows
from careloom.llm.passage_candidates import PassageRule
from careloom.llm.passages import remove_repeated_passages, find_repeated_passages
from careloom.llm.shingles import mix64, counts_to_offsets, shingles
from careloom.models.arrays import Ragged
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_document_rows,
    random_words,
    split_words,
    read_document_rows,
    substitute_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows

RANKS = st.lists(st.integers(0, 9), min_size=1, max_size=80)


def reference_tree_windows(ranks, left, right, span):
    if right - left + 1 >= span:
        centre = min(range(left, right + 1), key=ranks.__getitem__)
        yield from reference_tree_windows(ranks, left, centre - 1, span)
        yield max(left, centre - span + 1), centre, min(right, centre + span - 1)
        yield from reference_tree_windows(ranks, centre + 1, right, span)


def reference_remove_exact_repeats(rows, width):
    seen = set()
    for doc_id, text, _ in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width]).lower()
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            removed
        )


def notices():
    """Generate notices from a two-field template. Each consecutive pair shares the first field."""
    template = random_words(0, 50)
    return [
        substitute_words(substitute_words(template, [15], f"a{n // 2}"), [35], f"b{n}")
        for n in range(60)
    ]


def common_lines():
    """Generate synthetic texts from a few frequent lines, with one unique word per text."""
    rng = random.Random(1)
    lines = [random_words(n, 14 + n) for n in range(4)]
    texts = [sum(rng.choices(lines, k=5), []) for _ in range(40)]
    return [
        substitute_words(text, [rng.randrange(25, 45)], f"w{n}")
        for n, text in enumerate(texts)
    ]


def brute_force_near_duplicates(texts):
    """Map each repeated passage to its highest MinHash collision count with any source passage."""
    doc_shingles = [
        [tuple(text[i : i + 5]) for i in range(len(text) - 4)] for text in texts
    ]
    inverted_index = defaultdict(list)
    max_collisions = {}

    def find_minhash_positions(text):
        hashes = shingles(pa.array([" ".join(text)]), 5).items
        ranks = np.array([mix64(hashes, seed) >> 32 for seed in range(4)])
        return [
            start + ranks[:, start : start + 46].argmin(1)
            for start in range(len(text) - 49)
        ]

    def match_with_drift(target, source, shift):
        shifts = [
            s for s in range(shift - 2, shift + 3) if target is not source or s < 0
        ]
        source = dict(enumerate(source))
        return [
            any(source.get(i + s) == value for s in shifts)
            for i, value in enumerate(target)
        ]

    minhash_positions = [find_minhash_positions(text) for text in texts]
    for n, target_shingles in enumerate(doc_shingles):
        alignments = set()
        for i, shingle in enumerate(target_shingles):
            alignments.update((m, j - i) for m, j in inverted_index[shingle])
            inverted_index[shingle].append((n, i))
        for m, shift in alignments:
            shingle_matches = match_with_drift(target_shingles, doc_shingles[m], shift)
            word_matches = match_with_drift(texts[n], texts[m], shift)
            source_minhashes = {
                (k, j, doc_shingles[m][j])
                for positions in minhash_positions[m]
                for k, j in enumerate(positions)
            }
            for start, positions in enumerate(minhash_positions[n]):
                overlap = sum(shingle_matches[start : start + 46])
                if (
                    overlap / (92 - overlap) >= 0.8
                    and word_matches[start]
                    and word_matches[start + 49]
                ):
                    collisions = sum(
                        (k, i + shift, target_shingles[i]) in source_minhashes
                        for k, i in enumerate(positions)
                    )
                    max_collisions[n, start] = max(
                        max_collisions.get((n, start), 0), collisions
                    )
    return max_collisions


def passage_starts(passages):
    return {
        (row.document.doc_id, start)
        for row in passages
        for start in range(row.start, row.end - 49)
    }


@settings(deadline=None)
@given(st.lists(RANKS, min_size=1), st.integers(2, 20))
def test_compact_windows_match_wide_cartesian_subtrees(rank_lists, span):
    hashes = np.concatenate(rank_lists).astype(np.uint64) << 32
    text_indices, windows = compact_windows(
        Ragged(counts_to_offsets(list(map(len, rank_lists))), hashes), span
    )
    expected = [
        (n, *w)
        for n, ranks in enumerate(rank_lists)
        for w in reference_tree_windows(ranks, 0, len(ranks) - 1, span)
    ]
    assert list(zip(text_indices, *Windows.unpacked(windows.packed()))) == expected


def test_removes_all_exact_repeats_built_from_common_lines(corpus, as_if_large):
    rng = random.Random(0)
    lines = [random_words(n, 9 + n) for n in range(6)]
    rows = make_document_rows(
        [sum(rng.choices(lines, k=12), []) for _ in range(80)] + ["la " * 300]
    )
    deduped_rows = remove_repeated_passages(
        corpus(rows), PassageRule(similarity=1.0, drift=0)
    ).collect()
    actual = sorted(
        (row.doc_id, split_words(row.text), row.removed_words) for row in deduped_rows
    )
    assert actual == list(reference_remove_exact_repeats(rows, 50))
    assert 20 < sum(row.removed_words > 0 for row in deduped_rows) < 80


def test_finds_near_duplicate_passages_and_ignores_short_overlaps(corpus):
    passage = random_words(0, 70)
    variants = [
        passage,
        [word.upper() for word in passage],
        substitute_words(passage, [35]),
        [*passage[:35], "extra", *passage[35:]],
        passage[:49],
        substitute_words(passage, range(0, 70, 8)),
    ]
    texts = [
        random_words(10 + n, 20 + n) + variant + random_words(20 + n, 30)
        for n, variant in enumerate(variants)
    ]
    passages_df = find_repeated_passages(corpus(make_document_rows(texts)))
    assert_rows_equal(
        passages_df.groupBy("document.doc_id", "source.doc_id").agg(
            F.min("start"), F.max("end")
        ),
        [(1, 0, 21, 91), (2, 0, 22, 92), (3, 0, 23, 94)],
    )


@pytest.mark.parametrize("tile_windows", [None, 7])
@pytest.mark.parametrize("make", [notices, common_lines])
def test_finds_near_duplicates_beyond_first_shingle_occurrence(
    corpus, monkeypatch, make, tile_windows
):
    if tile_windows:
        monkeypatch.setattr("careloom.llm.passage_search._TILE_WINDOWS", tile_windows)
    texts = make()
    expected = brute_force_near_duplicates(texts)
    actual = find_repeated_passages(corpus(make_document_rows(texts))).collect()
    colliding = {passage for passage, collisions in expected.items() if collisions >= 2}
    assert colliding <= passage_starts(actual) <= expected.keys()
    assert len(passage_starts(actual)) >= 0.97 * len(expected) > 0
    for row in actual:
        words = texts[row.document.doc_id]
        passage_bytes = " ".join(words).encode()[row.start_byte : row.end_byte]
        assert passage_bytes.decode() == " ".join(words[row.start : row.end])


def test_window_pair_is_compared_once_for_all_passages(monkeypatch):
    comparison_counts = []
    original_occurring = passage_search._occurring

    def count_comparisons(target, *args):
        if target.shape[1] >= PassageRule().span:
            comparison_counts.append(len(target))
        return original_occurring(target, *args)

    # All 46 passages of this synthetic text contain the shingle at word 45.
    window = {"tile": 0, "centre": 45, "offset": 0, "offset_byte": 0, "is_holder": True}
    window["text"] = " ".join(random_words(0, 95))
    rows = [
        window | {"document": n, "owner": n, "ranges": ranges}
        for n, ranges in enumerate([[], [{"first": 0, "last": 45}]])
    ]
    monkeypatch.setattr(passage_search, "_occurring", count_comparisons)
    (result_batch,) = passage_search._search_tiles(
        pa.RecordBatch.from_pylist(rows), PassageRule()
    )
    matches = [
        (row["source"], row["start"], row["is_frayed"])
        for row in result_batch.to_pylist()
    ]
    assert matches == [(0, start, False) for start in range(46)]
    assert sum(comparison_counts) == 1


@pytest.mark.parametrize("has_earlier_variant", [False, True])
def test_tolerates_substitution_except_at_passage_boundaries(
    corpus, has_earlier_variant
):
    positions = [0, 1, 2, 3, 4, 45, 46, 47, 48, 49]
    texts = []
    for position in positions:
        passage = random_words(position, 50)
        variant = (
            substitute_words(passage, [24, 28], "v") if has_earlier_variant else []
        )
        texts += [variant, passage, substitute_words(passage, [position])]
    actual = passage_starts(
        find_repeated_passages(corpus(make_document_rows(texts))).collect()
    )
    assert actual == {
        (3 * n + 2, 0) for n, position in enumerate(positions) if 0 < position < 49
    }


def test_shared_passage_is_kept_only_in_first_document(corpus):
    rows = make_document_rows(
        random_words(n, 10) + random_words(0, 55) + random_words(1000 + n, 10)
        for n in range(1, 400)
    )
    deduped_df = remove_repeated_passages(corpus(rows)).select(
        "doc_id", "removed_words", "shared_words"
    )
    assert_rows_equal(deduped_df, [(n, 55 if n else 0, 55) for n in range(399)])


def test_edge_case_rows_are_unchanged_except_for_intra_document_repeats(corpus):
    deduped_df = remove_repeated_passages(corpus(EDGE_CASE_ROWS)).drop(
        "removed_words", "shared_words"
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        corpus([*EDGE_CASE_ROWS[:-1], (11, "so  ", "web")])
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).count() == 0


def test_report_removes_all_exact_repeats_with_few_extra_words(spark, warehouse):
    report_df = queries.texts_without_repeats(spark, warehouse)
    rows = read_document_rows(warehouse)
    removed_counts = dict(
        collect_sorted_rows(report_df.select("doc_id", "removed_words"))
    )
    exact_counts = {
        doc_id: count
        for doc_id, _, count in reference_remove_exact_repeats(sorted(rows), 50)
    }
    assert removed_counts.keys() == exact_counts.keys() and all(
        removed_counts[n] >= exact_counts[n] for n in exact_counts
    )
    assert sum(removed_counts.values()) < 1.3 * sum(exact_counts.values())
