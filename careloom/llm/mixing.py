"""Mix sources to target weights using cumulative word counts in a seeded hash order.

A source whose target exceeds its size is repeated for as many full epochs as fit. Its final epoch
is ordered by each document's random key and cut off when the word budget is exhausted. Only that
cutoff has to be stored, so applying a mix needs one row per source and does not shuffle text.

A null source is treated like any other. Duplicate rows each count and are sampled identically, so
a cutoff that falls on them can undershoot the budget by less than one word per copy. Null or empty
text has size 0, and long text is counted in full. Other columns are ignored during planning and
passed through to the output unchanged. Empty input produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.corpus import pack_row_struct, text_or_empty
from careloom.llm.expressions import truncate_words, split_words
from careloom.operators.joins import join_size_aware
from careloom.operators.ordering import add_row_number, add_running_totals
from careloom.session import stage_to_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source default to ``others``."""
    _check_weights([*weights.values(), others])
    entries = chain.from_iterable(
        (F.lit(n), F.lit(float(w))) for n, w in weights.items()
    )
    weight = F.coalesce(F.create_map(*entries)[F.col("source")], F.lit(float(others)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _check_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, [], [F.asc_nulls_last("source")], "rank")
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: per-document ``sizes`` and per-source targets and cutoffs (``cuts``)."""

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def amounts(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken``.

        Each source contributes exactly its target, rounded to whole words.
        """
        last_epoch_words = (
            F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size"))
            .otherwise(0)
        )
        sampled_words = F.col("epochs") * F.col("size") + last_epoch_words
        return join_size_aware(self.sizes, self.cuts, ["origin"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "origin.source",
        )

    def documents(self, docs: DataFrame, exact: bool = False) -> DataFrame:
        """Return the sampled documents, with one row for each epoch that includes them.

        The document at the cutoff is included in full if at least half of it fits the budget. With
        ``exact``, it is truncated to the budget instead, so word counts match `amounts`.
        Documents with no words contribute nothing and are dropped.
        """
        keyed_docs = pack_row_struct(
            docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")),
            origin=F.struct("source"),
            key=_random_key(self.seed),
        )
        at_cutoff = F.col("key") == F.col("cut_key")
        remaining = F.col("cut_words")
        has_budget = remaining > 0 if exact else 2 * remaining >= F.col("cut_size")
        extra_copy = F.when(
            (F.col("key") < F.col("cut_key")) | at_cutoff & has_budget, 1
        ).otherwise(0)
        num_copies = (F.col("epochs") + extra_copy).cast("int")
        mixed = join_size_aware(keyed_docs, self.cuts, ["origin"]).select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias("epoch", "copy"),
        )
        if exact:
            is_partial = (
                at_cutoff
                & (F.col("epoch") == F.col("epochs"))
                & (remaining < F.col("cut_size"))
            )
            truncated = F.col("row").withField(
                "text", truncate_words(F.col("row.text"), remaining)
            )
            mixed = mixed.withColumn(
                "row", F.when(is_partial, truncated).otherwise(F.col("row"))
            )
        return mixed.select("row.*")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    corpus_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``corpus_share`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed to the rest.
    """
    if corpus_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share must not be negative, and the epochs must be positive."
        )
    sizes = stage_to_parquet(
        docs.select(
            "doc_id",
            # Structs with null fields compare equal, which makes this join key null-safe.
            F.struct("source").alias("origin"),
            _random_key(seed).alias("key"),
            F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
        )
    )
    sources = sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    budgets = _allocate_budgets(
        stage_to_parquet(weighting(sources)), corpus_share, max_epochs
    )
    return MixPlan(
        sizes,
        stage_to_parquet(
            budgets.join(_compute_cutoffs(sizes, budgets), "origin", "left")
        ),
        seed,
    )


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("There must be weights, and none may be negative.")


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), text_or_empty())


def _allocate_budgets(
    sources: DataFrame, corpus_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and remaining words (``rest``).

    Uses water-filling: targets are ``min(limit, level * weight)`` at the level that exhausts the
    total budget. Sources saturate in order of ``limit / weight``. Assuming exactly the first k
    saturate gives a lower bound on the level that is tight for some k, so the maximum is exact.
    """
    total_budget = corpus_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    total_limit = weighted.agg(F.sum(limit)).first()[0] or 0
    unsaturated = add_running_totals(
        weighted,
        [],
        [(limit / weight).desc(), "source"],
        {"limits": limit, "weights": weight},
    )
    levels = (total_budget - (total_limit - F.col("limits"))) / F.col("weights")
    target = F.least(limit, (unsaturated.agg(F.max(levels)).first()[0] or 0.0) * weight)
    budget = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    return sources.select(
        F.struct("source").alias("origin"),
        "source_size",
        target.cast("double").alias("target"),
    ).withColumns(
        {"epochs": F.call_function("div", budget, size), "rest": budget % size}
    )


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the key that ends each source's final epoch and the word budget left for that key."""
    key_totals = (
        sizes.filter(F.col("size") > 0)
        .groupBy("origin.source", "key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    )
    cumulative = add_running_totals(
        key_totals, ["source"], ["key"], {"through": F.col("words")}
    )
    remaining = F.col("rest") - (F.col("through") - F.col("words"))
    return (
        join_size_aware(
            cumulative.withColumn("origin", F.struct("source")), budgets, ["origin"]
        )
        .filter(remaining.between(1, F.col("words")))
        .select(
            "origin",
            F.col("key").alias("cut_key"),
            F.call_function("div", remaining, F.col("copies")).alias("cut_words"),
            F.expr("words div copies").alias("cut_size"),
        )
    )
