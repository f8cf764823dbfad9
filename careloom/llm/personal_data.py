"""Personal data (PII) detection using weak supervision (Ratner et al., 2016).

Permissive regexes generate candidate spans. Four labelling functions vote on each span or abstain:
a strict pattern, a checksum, gazetteers, and the preceding words. Expectation-maximisation over all
votes in the corpus estimates each function's accuracy. The resulting soft labels train a logistic
span classifier that also uses the span's kind, length and context. Both models are fitted from
counts of a bounded number of feature combinations, and the classifier runs as a column expression.

Null texts are treated as empty, and long texts are not truncated. Spans of different kinds may
overlap. Ids are passed through, even if null or duplicated. Other columns do not affect detection.
Empty input produces empty output.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.numbers import array_literal
from careloom.functions.scores import sigmoid
from careloom.llm.corpus import text_or_empty
from careloom.llm.expressions import bind, find_matches, mask_spans, running_max_end
from careloom.llm.label_model import LabelModel, count_patterns, fit_balanced, vote
from careloom.llm.personal_kinds import IMPERSONAL_CUES, KINDS, PersonalDataKind
from careloom.models.arrays import logistic
from careloom.session import stage_to_parquet

LABELLERS = ("shape", "checksum", "gazetteer", "context")

# Each span feature is an integer in [0, cardinality), giving at most 106,920 combinations.
_FEATURE_CARDINALITIES = dict.fromkeys(LABELLERS, 3) | {
    "kind": len(KINDS),
    "length": 6,
    "left": 5,
    "right": 4,
}
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_CARDINALITIES.values()])
_PENALTY, _NEWTON_STEPS = 0.01, 50


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted label model and logistic regression weights for one-hot encoded span features."""

    labellers: LabelModel
    weights: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with these features is personal data."""
        weights = array_literal(self.weights)
        offsets = array_literal(_FEATURE_OFFSETS)
        terms = F.transform(features, lambda value, i: weights[offsets[i] + value])
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term, sigmoid)

    def spans(self, candidates: Column, threshold: float) -> Column:
        """Return accepted candidates as ``(kind, start, end, base, probability)`` structs.

        Base spans are always kept. Other spans are kept if their probability meets the threshold
        and they are not nested in an accepted span. Results are sorted by kind and start.
        """

        def add_probability(candidate: Column) -> Column:
            return candidate.withField(
                "probability", self.probability(candidate["features"])
            )

        def drop_nested_spans(spans: Column) -> Column:
            return bind(
                running_max_end(spans),
                lambda max_ends: F.filter(
                    spans, lambda s, i: s["base"] | (s["end"] > max_ends[i])
                ),
            )

        def select_fields(spans: Column, *names: str) -> Column:
            return F.transform(
                spans, lambda s: F.struct(*(s[n].alias(n) for n in names))
            )

        accepted = F.filter(
            F.transform(candidates, add_probability),
            lambda s: s["base"] | (s["probability"] >= threshold),
        )
        output_fields = ("kind", "start", "end", "base", "probability")
        output_spans = bind(F.sort_array(accepted), drop_nested_spans)
        return select_fields(
            F.sort_array(select_fields(output_spans, "rank", *output_fields)),
            *output_fields,
        )


def find_span_candidates(text: Column) -> Column:
    """Return all candidate spans in a text as ``(start, rank, end, kind, base, features)``."""
    candidate_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*(_find_kind_candidates(text, kind) for kind in kinds)),
        ).otherwise(F.array())
        for prefilter, kinds in groupby(
            sorted(KINDS, key=lambda k: k.clue), lambda k: k.clue
        )
    ]
    return F.concat(*candidate_arrays)


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit the label model and then the classifier on all spans in the ``candidates`` column."""
    spans = candidates_df.select(F.explode("candidates.features").alias("features"))
    features, counts = count_patterns(
        spans, [F.col("features")[i] for i in range(len(_FEATURE_CARDINALITIES))]
    )
    votes = features[:, : len(LABELLERS)] - 1
    label_model = fit_balanced(votes, counts)
    soft_labels = label_model.posteriors(votes)[:, 0]

    design = np.zeros((len(features), _FEATURE_OFFSETS[-1]))
    np.put_along_axis(design, features + _FEATURE_OFFSETS[:-1], 1.0, axis=1)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predictions = logistic(design @ weights)
        gradient = (
            design.T @ (counts * (predictions - soft_labels)) + _PENALTY * weights
        )
        hessian = design.T * (counts * predictions * (1 - predictions)) @ design
        weights -= np.linalg.solve(hessian + _PENALTY * np.eye(len(weights)), gradient)
    return SpanClassifier(label_model, weights)


def find_personal_data(
    docs: DataFrame, threshold: float = 0.7
) -> tuple[DataFrame, SpanClassifier]:
    """Return ``doc_id`` and `SpanClassifier.spans` for each row, along with the fitted classifier.

    Texts are scanned once. Empty texts have no spans, and duplicate rows are counted and returned
    separately. A span scores about 0.5 when all labelling functions abstain, so the default
    threshold is set above that.
    """
    candidates_df = stage_to_parquet(
        docs.select("doc_id", find_span_candidates(text_or_empty()).alias("candidates"))
    )
    classifier = fit_span_classifier(candidates_df)
    spans = classifier.spans(F.col("candidates"), threshold)
    return candidates_df.select("doc_id", spans.alias("spans")), classifier


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Replace personal data in each document with ``[KIND]`` placeholders. Null texts stay null."""
    spans = classifier.spans(find_span_candidates(text_or_empty()), threshold)
    return docs.withColumn("text", mask_spans(F.col("text"), spans))


def _find_kind_candidates(text: Column, kind: PersonalDataKind) -> Column:
    rank = F.lit(KINDS.index(kind))

    def vote_on_patterns(column: Column, *patterns: str | None) -> Column:
        return vote(
            *(
                column.rlike(pattern) if pattern else F.lit(False)
                for pattern in patterns
            )
        )

    def find_pattern_index(column: Column, *patterns: str) -> Column:
        return F.array_position(F.array(*map(column.rlike, patterns)), True).cast("int")

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        votes = (
            vote_on_patterns(value, *kind.shape),
            F.when(kind.check(value), 1).otherwise(-1) if kind.check else F.lit(0),
            vote_on_patterns(value, *kind.gazetteer),
            vote_on_patterns(match["before"], kind.cues, IMPERSONAL_CUES),
        )
        features = F.array(
            *(labeller_vote + 1 for labeller_vote in votes),
            rank,
            F.least((F.length(value) / 6).cast("int"), F.lit(5)),
            find_pattern_index(
                match["before"], r"[:=] ?\z", r"(?:[.!?] |\n|^)\z", r"\p{L} \z", r"\s\z"
            ),
            find_pattern_index(match["after"], r"^(?:[.!?\n]|\z)", r"^[,;)]", r"^\s"),
        )
        return F.struct(
            match["start"].alias("start"),
            rank.alias("rank"),
            match["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.lit(kind.base).alias("base"),
            features.alias("features"),
        )

    matches = find_matches(text, kind.pattern)
    if kind.base and kind.check:
        matches = F.filter(matches, lambda match: kind.check(match["value"]))
    return F.transform(matches, build_candidate)
