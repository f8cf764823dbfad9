import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careloom.llm import queries
from careloom.llm.corpus import read_corpus_table
from careloom.llm.label_model import fit_balanced, fit_failure_modes
from careloom.llm.quality_classifier import fit_knn_classifier, latent_vectors
from careloom.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_document_rows,
    random_sentences,
    split_words,
    read_document_rows,
)
from tests.support import assert_rows_equal, pairwise_auc, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def reference_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    length_stats = (len(words), len("".join(words)))
    return (
        doc_id,
        *length_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_statistics_match_reference(corpus, warehouse):
    edge_case_texts = [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\n<y>",
        "a b c d e f g h | a b c d e f g h",
    ]
    rows = (
        read_document_rows(warehouse)
        + EDGE_CASE_ROWS
        + make_document_rows(edge_case_texts)
    )
    quality_df = apply_quality_rules(corpus(rows))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = [reference_statistics(doc_id, text) for doc_id, text, _ in rows]
    assert_rows_equal(quality_df.select("doc_id", *count_cols, "base_failed"), expected)
    for row in quality_df.collect():
        assert 0 <= row.quality <= 1 and row.kept == (
            row.quality >= 0.5 and not row.base_failed
        )


def test_quality_rules_agree_with_unseen_labels(spark, warehouse):
    labels_df = read_corpus_table(spark, warehouse, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, warehouse)
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    keep_rate = (
        verdicts_df.where("n_words >= 20").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.1


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(
        rng.random((60_000, 4)) < true_accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    model = fit_balanced(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_label_model_ignores_isolated_rule_failure_but_not_correlated_failures():
    patterns = np.ones((4, 7), int)
    patterns[1, :2] = patterns[2, 2:4] = patterns[3, 6] = -1
    prob_good = fit_failure_modes(patterns, np.array([8000, 900, 200, 900])).posteriors(
        patterns
    )[:, 0]
    assert (prob_good > 0.5).tolist() == [True, False, False, True]


def test_classifier_is_accurate_on_held_out_documents(spark, warehouse):
    labels_df = read_corpus_table(spark, warehouse, "labels")
    scores_df = queries.quality_scores(spark, warehouse)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.95
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95


def test_scores_match_exact_knn_and_ignore_held_out_labels(spark, warehouse):
    docs_df, labels_df = (
        read_corpus_table(spark, warehouse, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_model = queries.standard_quality_model(
        docs_df, labels_df.withColumn("quality", flipped_label)
    )
    scored_pdf = flipped_model.score(docs_df.repartition(5)).toPandas()

    model = queries.standard_quality_model(docs_df, labels_df)
    vectors = latent_vectors(pa.array(scored_pdf.text), model.projection).astype(float)
    similarities = vectors @ model.vectors.T
    weights = similarities * (
        similarities >= np.sort(similarities)[:, [-model.neighbours]]
    )
    assert scored_pdf.score.to_numpy() == pytest.approx(
        weights @ model.labels / weights.sum(axis=1)
    )


def test_classifier_handles_edge_case_rows_and_labels(corpus, table):
    docs_df = corpus(EDGE_CASE_ROWS).withColumn("score", F.lit("old"))
    labels_df = table(
        [(4, 1), (4, 1), (11, 0), (9, 0), (9, 1), (None, 0), (3, None), (99, 0)],
        LABEL_SCHEMA,
    )
    model = fit_knn_classifier(docs_df, labels_df, neighbours=1)
    assert sorted(model.labels) == [0, 0.5, 1]
    scores = collect_sorted_rows(model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(1, 0.5), (2, 0.5), (4, 1.0), (11, 0.0)} <= set(scores)


def test_max_examples_limits_training_sample(corpus, table):
    docs_df = corpus(make_document_rows(random_sentences(n, 30) for n in range(40)))
    labels_df = table([(doc_id, doc_id % 2) for doc_id in range(40)], LABEL_SCHEMA)
    assert len(fit_knn_classifier(docs_df, labels_df, max_examples=7).labels) == 7


def test_empty_tables(corpus, table):
    model = fit_knn_classifier(corpus([]), table([], LABEL_SCHEMA))
    assert (
        model.score(corpus([])).count() == apply_quality_rules(corpus([])).count() == 0
    )
    assert model.score(corpus([(1, "some words", None)])).first().score == 0.5
