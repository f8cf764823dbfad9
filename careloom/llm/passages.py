"""Detection and removal of exact and near-duplicate passages in a corpus.

Words are lowercased before comparison, and a passage is a duplicate if it repeats earlier text.
Text is ordered by document id (nulls first, ties broken by a hash of the text), then by position
within the document. Duplicate rows count as one document and are not matched against each other.

Candidates are verified against the texts in which their min-hashes first occur. A passage may have
been copied from a different text, so candidates that fail are then compared with all other earlier
texts containing their min-hashes. This finds every exact duplicate, and every near-duplicate that
shares enough min-hashes with its source.

Null or empty texts have no passages, and long texts are not truncated. Other columns are preserved
unless an output column has the same name. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions.numbers import array_total
from careloom.llm.corpus import (
    pack_row_struct,
    document_key,
    stage_and_release_shuffles,
    text_or_empty,
)
from careloom.llm.expressions import bind, running_max_end
from careloom.llm.passage_candidates import (
    PassageRule,
    find_candidate_passages,
    find_matching_windows,
)
from careloom.llm.passage_search import search_passage_sources
from careloom.llm.passage_verification import verify_passages
from careloom.operators.joins import join_size_aware
from careloom.session import stage_to_parquet


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find the passages in each ``document`` that repeat a ``source`` at ``source_start``.

    ``start`` and ``end`` are word offsets, and ``start_byte`` and ``end_byte`` give the same span
    in UTF-8 bytes. Ends are exclusive. Passages within a document may overlap. Texts shorter than
    ``min_words`` words have no passages.
    """
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    matches = stage_and_release_shuffles(find_matching_windows(texts, rule))
    candidates = stage_and_release_shuffles(find_candidate_passages(matches, rule))
    first_pass = stage_and_release_shuffles(verify_passages(candidates, texts, rule))
    has_source = F.col("source").isNotNull()
    second_pass = stage_and_release_shuffles(
        search_passage_sources(first_pass.filter(~has_source), matches, texts, rule)
    )
    passages = first_pass.filter(has_source).unionByName(second_pass)

    edge_matches = passages.filter("NOT is_frayed").alias("firm")
    edge_mismatches = passages.filter("is_frayed").alias("own")
    is_covered = (
        (F.col("own.document") == F.col("firm.document"))
        & (F.col("own.start") >= F.col("firm.start") - rule.spare)
        & (F.col("own.end") <= F.col("firm.end") + rule.spare)
    )
    return edge_matches.union(
        edge_mismatches.join(edge_matches, is_covered, "left_anti")
    ).drop("is_frayed")


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from each row's ``text``.

    All rows, the first occurrence of each passage and surrounding whitespace are preserved.
    ``removed_words`` counts the removed words; ``shared_words`` also includes words that later
    passages were found to repeat. Null texts and texts without repeated passages are unchanged.
    """
    passages = stage_to_parquet(find_repeated_passages(docs, rule))
    start, end = F.col("start"), F.col("end")
    removal_spans = passages.select(
        "document",
        _span(start, end).alias("shared"),
        _span(start, end).alias("removed"),
        _span(F.col("start_byte"), F.col("end_byte")).alias("bytes"),
    )
    source_span = _span(F.col("source_start"), F.col("source_start") + end - start)
    source_spans = passages.select(
        F.col("source").alias("document"), source_span.alias("shared")
    )
    changes = stage_to_parquet(
        removal_spans.unionByName(source_spans, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(name)
                for name in removal_spans.columns[1:]
            )
        )
        .select(
            "document",
            "bytes",
            *(_covered_length(n).alias(n) for n in ("removed", "shared")),
        )
    )
    packed_docs = pack_row_struct(
        docs.drop("removed_words", "shared_words"), document=document_key()
    )
    deduped_text = F.when(
        F.size("bytes") > 0, _remove_spans(F.col("row.text"), F.col("bytes"))
    )
    return (
        join_size_aware(packed_docs, changes, ["document"], "left")
        .withColumn(
            "row",
            F.col("row").withField("text", deduped_text.otherwise(F.col("row.text"))),
        )
        .select(
            "row.*",
            *(
                F.coalesce(n, F.lit(0)).alias(f"{n}_words")
                for n in ("removed", "shared")
            ),
        )
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _covered_length(spans_col: str) -> Column:
    """Return the total length covered by sorted spans, counting overlaps once."""

    def added_lengths(max_ends: Column) -> Column:
        return F.transform(
            spans_col,
            lambda s, i: max_ends[i + 1] - F.greatest(s["start"], max_ends[i]),
        )

    return array_total(bind(running_max_end(F.col(spans_col)), added_lengths))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans from the text. The spans must be sorted."""

    def concat_gaps(data: Column, max_ends: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(spans, i)["start"], F.length(data))
            return data.substr(start + 1, F.greatest(end - start, F.lit(0))).cast(
                "string"
            )

        return F.array_join(F.transform(max_ends, extract_gap), "")

    return bind(
        text.cast("binary"),
        lambda data: bind(running_max_end(spans), lambda ends: concat_gaps(data, ends)),
    )
