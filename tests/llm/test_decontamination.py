import random
import re
from itertools import combinations

from careloom.llm.decontamination import (
    SEED_MASKS,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_document_rows,
    random_words,
    substitute_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_matched_tokens(text, item):
    doc_tokens, item_tokens = (re.findall(r"[^\W_]+", t.lower()) for t in (text, item))
    width, matched = min(len(item_tokens), 16), set()
    for shift in range(-len(item_tokens), len(doc_tokens)) if width >= 8 else ():
        aligned_matches = [
            i
            for i, token in enumerate(item_tokens)
            if doc_tokens[max(i + shift, 0) :][:1] == [token]
        ]
        for start in range(len(item_tokens) - width + 1):
            window_matches = [
                i + shift
                for i in aligned_matches
                if start <= i < start + width and i + shift >= 0
            ]
            matched.update(
                window_matches
                if len(window_matches) >= width - (width - 8) // 2
                else ()
            )
    return matched


def test_seed_masks_cover_all_tolerated_substitutions():
    for width in range(8, 17):
        placements = [
            {start + i for i, char in enumerate(mask) if char == "#"}
            for mask in SEED_MASKS
            for start in range(width - len(mask) + 1)
        ]
        for substituted in combinations(range(width), (width - 8) // 2):
            assert any(positions.isdisjoint(substituted) for positions in placements)


def test_overlaps_match_brute_force_alignment(corpus, table):
    rng = random.Random(0)
    items = [random_words(n, size) for n, size in enumerate((7, 8, 11, 16, 30))]
    texts = []
    for n in range(150):
        item = items[n % 5]
        variant = substitute_words(
            item, rng.sample(range(len(item)), rng.randint(0, len(item) // 2))
        )
        segments = (
            random_words(100 + n, n % 3),
            variant[n % 2 :],
            random_words(300 + n, n % 4),
        )
        texts.append(rng.choice([" ", ", ", "\n"]).join(sum(segments, [])).title())
    benchmark_rows = [(n, " ".join(item)) for n, item in enumerate(items)]
    expected = [
        (doc_id, item_id, len(positions), min(positions), max(positions))
        for doc_id, text in enumerate(texts)
        for item_id, item in benchmark_rows
        if (positions := reference_matched_tokens(text, item))
    ]
    overlaps_df = find_benchmark_overlaps(
        corpus(make_document_rows(texts)), table(benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        overlaps_df.select("document.doc_id", *overlaps_df.columns[1:]), expected
    )
    assert 30 < len(expected) < 120


def test_edge_case_rows_are_flagged_by_text_not_id(corpus, table):
    leaked_items = [
        (None, " ".join(random_words(5, 20))),
        (1, " ".join(random_words(6, 20))),
    ] * 2
    benchmark_df = table(
        [*leaked_items, (2, None), (3, ""), (4, "so so")], BENCHMARK_SCHEMA
    )
    docs = corpus(EDGE_CASE_ROWS)
    flags_df = flag_contamination(docs, benchmark_df)
    assert flags_df.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        flags_df.filter("contaminated"), [(4, True, 1, 20), (None, True, 1, 20)]
    )
    clean_df = corpus(EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[7:])
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(clean_df)


def test_empty_tables(corpus, table):
    assert (
        flag_contamination(
            corpus([]), table([(1, "a b c d e f g h")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            corpus(EDGE_CASE_ROWS[:5]), table([], BENCHMARK_SCHEMA)
        ).count()
        == 5
    )
