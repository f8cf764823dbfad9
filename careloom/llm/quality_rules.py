"""Heuristic text quality rules combined using weak supervision.

Each rule votes that a text is good or bad, or abstains if the text is too short or its metric falls
between the rule's thresholds. A label model estimates each rule's accuracy from the whole corpus.
Texts are filtered on their posterior probability of being good and need not pass every rule.

Null texts are treated as empty, and long texts are not truncated. Ids are passed through, even if
null or duplicated. Other columns are ignored. Empty input produces empty output.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.numbers import array_total
from careloom.llm.corpus import text_or_empty
from careloom.llm.expressions import bind, split_words
from careloom.llm.label_model import (
    MAX_LABELLERS,
    LabelModel,
    count_patterns,
    fit_failure_modes,
    vote,
)
from careloom.session import stage_to_parquet

REPEAT_WINDOW = 8
# Texts below this word count or above this percentage of repeated words fail regardless of votes.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Regexes to count in each text, keyed by output column.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
    "n_sentence_ends": r"[.!?\u3002]",
    "n_stray_marks": r"\p{Punct}(?:\p{Punct}{2,}|(?<=\s.)(?=\s))",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text counts for each row. All counts are 0 for an empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct word counts.
    - ``word_chars``: code points in words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-word window that occurs more than once.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_sentence_ends``: character counts.
    - ``n_stray_marks``: isolated punctuation marks and runs of three or more.
    """
    text = text_or_empty()

    def compute_word_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.size(F.array_distinct(words)).alias("n_distinct_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        num_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), num_duplicates.alias("n_dup_lines")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    statistics = docs.select(
        "doc_id",
        bind(split_words(text), compute_word_stats).alias("words"),
        bind(lines, compute_line_stats).alias("lines"),
        *(
            F.regexp_count(text, F.lit(p)).alias(name)
            for name, p in _COUNT_PATTERNS.items()
        ),
    ).select("doc_id", "words.*", "lines.*", *_COUNT_PATTERNS)
    return statistics.select(
        "doc_id", *(F.col(name).cast("bigint") for name in statistics.columns[1:])
    )


def standard_rules() -> dict[str, Column]:
    """Return the default language-independent rules as vote expressions over `text_statistics`."""

    def safe_ratio(numerator: str, denominator: str, min_count: int) -> Column:
        return F.when(
            F.col(denominator) >= min_count, F.col(numerator) / F.col(denominator)
        )

    def vote_on_ratio(
        ratio: Column, good_threshold: float, bad_threshold: float
    ) -> Column:
        return vote(ratio <= good_threshold, ratio > bad_threshold)

    avg_word_length = safe_ratio("word_chars", "n_words", 10)
    sentence_ratio = safe_ratio("n_sentence_ends", "n_words", 20)
    # Vocabulary grows roughly as a power of length (Heaps' law), so the exponent suits any length.
    lexical_diversity = F.when(
        F.col("n_words") >= 20, F.log("n_distinct_words") / F.log("n_words")
    )
    return {
        "symbols": vote_on_ratio(safe_ratio("n_symbols", "n_words", 5), 0.05, 0.2),
        "stray_marks": vote_on_ratio(
            safe_ratio("n_stray_marks", "n_words", 5), 0.05, 0.2
        ),
        "capitals": vote_on_ratio(safe_ratio("n_capitals", "word_chars", 30), 0.2, 0.4),
        "non_letters": vote_on_ratio(
            safe_ratio("n_non_letters", "word_chars", 30), 0.12, 0.25
        ),
        "word_length": vote(
            avg_word_length.between(3, 8), ~avg_word_length.between(2.5, 12)
        ),
        "sentences": vote(
            sentence_ratio.between(0.02, 0.3), ~sentence_ratio.between(0.005, 0.6)
        ),
        "variety": vote(lexical_diversity >= 0.78, lexical_diversity < 0.7),
        "repeated_lines": vote_on_ratio(
            safe_ratio("n_dup_lines", "n_lines", 3), 0.1, 0.3
        ),
        "repeated_words": vote_on_ratio(
            safe_ratio("n_repeat_words", "n_words", 20), 0.1, 0.2
        ),
    }


def fit_rule_model(statistics: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Estimate each rule's accuracy, in rule order, from the votes on all ``statistics`` rows."""
    if len(rules) > MAX_LABELLERS:
        raise ValueError(
            f"At most {MAX_LABELLERS} rules are supported, not {len(rules)}."
        )
    return fit_failure_modes(*count_patterns(statistics, list(rules.values())))


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `text_statistics` for each row, with the rules' ``votes`` and the filtering decision.

    ``quality`` is the posterior probability that the text is good. ``base_failed`` flags texts that
    are too short (including empty) or too repetitive. ``kept`` is true if the text is not flagged
    and its quality meets the threshold. Duplicate rows are counted separately when fitting.
    """
    rules = rules or standard_rules()
    statistics = stage_to_parquet(text_statistics(docs))
    model = fit_rule_model(statistics, rules)

    def compute_posterior(votes: Column) -> Column:
        return model.probability([votes[name] for name in rules])

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        statistics.withColumn(
            "votes", F.struct(*(rule.alias(n) for n, rule in rules.items()))
        )
        .withColumn("quality", bind(F.col("votes"), compute_posterior))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, skipping the sort for texts that have none."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return array_total(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    def count_from_windows(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            bind(
                bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_window
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, bind(windows, count_from_windows)),
        F.lit(0),
    )
