import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm import near_duplicates, queries
from careloom.llm.bag_minhash import bag_signatures
from careloom.llm.components import connected_components
from careloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from careloom.llm.shingles import Bags, Words, mix64, shingles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_document_rows,
    random_words,
    count_shingles,
    split_words,
    read_document_rows,
    substitute_words,
    weighted_jaccard,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_duplicate_clusters(rows):
    bags = {doc_id: count_shingles(text) for doc_id, text, _ in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    return list(reference_connected_components(bags, edges).items())


def make_bags(weights):
    bag_ids, elements = np.nonzero(weights)
    return Bags(bag_ids, mix64(elements.astype(np.uint64)), weights[bag_ids, elements])


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\x00 😀", max_size=60), min_size=1, max_size=5))
def test_word_and_shingle_hashes_match_iff_inputs_match(texts):
    column = pa.array(["skipped", *texts])[1:]
    expected = [word for text in texts for word in split_words(text)]
    hashes = Words.of(column).hashes().items
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )
    bags = Bags.of(shingles(column, 3))
    for index, text in enumerate(texts):
        assert sorted(bags.counts[bags.owners == index]) == sorted(
            count_shingles(text, 3).values()
        )


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(3, 4), (200, 2), (30, 50), (4, 100_000)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    weights = np.random.default_rng(elements).integers(0, heaviest, (2, elements))
    left, right = bag_signatures(make_bags(weights), 8000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.02)


def test_union_signature_is_elementwise_minimum_of_signatures():
    weights = np.random.default_rng(0).integers(0, 40, (20, 6))
    union_signature = bag_signatures(
        make_bags(weights.max(axis=0, keepdims=True)), 125
    )[0]
    assert (
        union_signature == bag_signatures(make_bags(weights), 125).min(axis=0)
    ).all()


@pytest.mark.parametrize("broadcast_links", [0, 1000])
def test_connected_components_match_reference(table, broadcast_links):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:20], nodes[1:21]),
        *((nodes[30], n) for n in nodes[31:]),
        (7, 7),
    ]
    components_df = connected_components(
        table(edges, "node bigint, root bigint"), broadcast_links
    )
    assert_rows_equal(
        components_df,
        [
            pair
            for pair in reference_connected_components(nodes, edges).items()
            if len({*pair}) > 1
        ],
    )


@pytest.mark.parametrize("block_texts", [512, 3])
def test_clusters_match_all_pairs_comparison(corpus, block_texts):
    rng = random.Random(1)
    base = random_words(0, 200)
    repeated_phrase = random_words(1, 10)
    texts = [
        substitute_words(base, rng.sample(range(200), n % 7), f"v{n}x")
        for n in range(50)
    ]
    texts += [
        substitute_words(random_words(2, 200), range(0, 30 * n, 10)) for n in range(6)
    ]
    texts += [random_words(3, 100) + random_words(100 + n, 2 * n) for n in range(30)]
    texts += [
        repeated_phrase * 2,
        repeated_phrase * 10,
        repeated_phrase * 11,
        "Short one",
        "short  ONE",
        "short two",
    ]
    texts += [
        random_words(4, 44),
        random_words(4, 54),
        random_words(5, 43),
        random_words(5, 54),
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    clusters_df = near_duplicate_classes(
        corpus(rows), SimilarityConfig(block_texts=block_texts)
    )
    assert_rows_equal(clusters_df, brute_force_duplicate_clusters(rows))


def test_large_clusters_and_shared_passages_need_no_second_verification_pass(
    corpus, monkeypatch
):
    candidate_counts = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda df, *args: candidate_counts.append(df.count())
        or original_verify(df, *args),
    )
    variants = [substitute_words(random_words(0, 300), [n]) for n in range(300)]
    shared_prefix_texts = [
        random_words(1, 100) + random_words(10 + n, 40) for n in range(300)
    ]
    clusters_df = near_duplicate_classes(
        corpus(make_document_rows(variants + shared_prefix_texts)),
        SimilarityConfig(block_texts=16),
    )
    assert_rows_equal(clusters_df, [(n, 0 if n < 300 else n) for n in range(600)])
    assert candidate_counts[0] <= 25 * 600 and candidate_counts[1] == 0


def test_edge_case_rows_deduplicate_to_one_row_per_cluster(corpus):
    docs = corpus(EDGE_CASE_ROWS)
    expected_clusters = [
        (doc_id, doc_id if split_words(text) else 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(near_duplicate_classes(docs), expected_clusters)
    expected_rows = {
        EDGE_CASE_ROWS[0],
        *(row for row in EDGE_CASE_ROWS if split_words(row[1])),
    }
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        corpus(expected_rows)
    )


def test_empty_corpus_returns_no_clusters(corpus):
    assert near_duplicate_classes(corpus([])).count() == 0


def test_report_matches_exact_similarity_join(spark, warehouse):
    bags = {
        doc_id: count_shingles(text)
        for doc_id, text, _ in read_document_rows(warehouse)
    }
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle, count in bag.items():
            for occurrence in range(count):
                inverted_index[shingle, occurrence].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if n / (sizes[a] + sizes[b] - n) >= 0.8
    ]
    clusters_df = queries.duplicate_classes(spark, warehouse)
    assert_rows_equal(
        clusters_df, list(reference_connected_components(bags, edges).items())
    )
