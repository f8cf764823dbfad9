"""Column expressions for word tokenization and text spans.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst would otherwise recompute it for each element of any array function that uses it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into non-empty words on space, tab, line feed, vertical tab, form feed and CR."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def truncate_words(text: Column, count: Column) -> Column:
    """Truncate text after ``count`` words (see `split_words`), preserving inner whitespace."""
    suffix = F.element_at(
        F.split(text, F.lit(r"[^\x20\x09-\x0D]+"), (count + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative numbers in ``O(n log n)``."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return bind(numbers, scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches as ``(value, start, end, before, after)``.

    ``before`` and ``after`` contain short context snippets, bounded by the neighbouring matches.
    ``prefilter`` is a cheap necessary condition for a match; rows that fail it skip the search.
    """

    def locate(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(F.split(text, pattern), lambda g: locate(values, g)),
        )

    matches = bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any)
    return F.coalesce(
        matches if prefilter is None else F.when(prefilter, matches), F.array()
    )


def running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans.

    Spans must be sorted by start offset.
    """
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each ``(kind, start, end)`` span with ``[KIND]``, merging overlapping spans."""

    def redact(ordered: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = text.substr(max_ends[i] + 1, span["start"] - max_ends[i])
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= max_ends[i], F.concat(gap, placeholder))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(ordered, build_segment), ""), suffix)

    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda s: F.struct(*(s[n].alias(n) for n in ("start", "end", "kind"))),
        )
    )
    return bind(
        sorted_spans,
        lambda ordered: bind(
            running_max_end(ordered), lambda ends: redact(ordered, ends)
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
