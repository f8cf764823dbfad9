from collections import Counter

import pytest

from careloom.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, random_words, split_words
from tests.support import collect_sorted_rows

SOURCES = ["hot"] * 6 + ["a", "B", "c", "é", None, "a"]
ROWS = [(n, " ".join(random_words(n, 5 + n % 37)), SOURCES[n % 12]) for n in range(600)]


def source_sizes(rows):
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(split_words(text))
    return sizes


def reference_mixture_targets(rows, weight_cycle, share, max_epochs):
    sizes = source_sizes(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weight_cycle[n % len(weight_cycle)]
        for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (share * sizes.total() - sum(targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            s
            for s, weight in uncapped_weights.items()
            if scale * weight > max_epochs * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            del uncapped_weights[source]


@pytest.mark.parametrize(
    ("rows", "share", "slack"),
    [(ROWS, 1.5, 0.5), (ROWS, 0.3, 0.5), (ROWS, 5, 0), (EDGE_CASE_ROWS, 1.5, 2)],
)
def test_each_source_is_sampled_to_its_target_size(
    corpus, as_if_large, rows, share, slack
):
    allocations = (
        plan_mix(corpus(rows), cyclic_weights((3, 1, 2)), share, 2).amounts().collect()
    )
    assert len(allocations) == len(rows)
    for source, target in reference_mixture_targets(rows, (3, 1, 2), share, 2).items():
        source_rows = [row for row in allocations if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes(rows)[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= slack
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert (
            len(
                {row.doc_id for row in source_rows if row.size and row.taken % row.size}
            )
            <= 1
        )


def test_mixed_documents_match_plan_regardless_of_partitioning(corpus):
    docs = corpus(ROWS + EDGE_CASE_ROWS[:3])
    weights = named_weights({"hot": 1, "a": 1}, others=0)
    allocations = plan_mix(docs, weights, 0.7).amounts().filter("size > 0").collect()
    mixed_df = plan_mix(docs.repartition(5), weights, 0.7).documents(docs)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in allocations}
    )
    assert Counter(row[0] for row in collect_sorted_rows(mixed_df)) == expected_copies
    assert max(expected_copies.values()) == 3 and set(
        source_sizes(collect_sorted_rows(mixed_df))
    ) == {"hot", "a"}


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS])
def test_exact_mix_matches_planned_word_counts(corpus, rows):
    docs = corpus(rows)
    mix = plan_mix(docs, cyclic_weights((3, 1, 2)), 1.5, 2)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mix.amounts().collect():
        planned_counts[row.doc_id, row.source] += row.taken
    mixed_df = mix.documents(docs, exact=True)
    assert mixed_df.columns == docs.columns
    for doc_id, text, source, *_ in mixed_df.collect():
        actual_counts[doc_id, source] += len(split_words(text))
        assert any(
            (full_text or "").startswith(text)
            for n, full_text, _ in rows
            if n == doc_id
        )
    assert actual_counts == planned_counts


def test_empty_corpus_returns_empty_mix(corpus):
    mix = plan_mix(corpus([]), cyclic_weights((1,)))
    assert mix.amounts().count() == mix.documents(corpus([])).count() == 0
