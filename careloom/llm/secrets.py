"""Secret scanning that uses ownership counts to distinguish copied examples from live credentials.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked key appears
under a single owner. Each candidate is therefore hashed, and its distinct owners and repositories
are counted across the corpus. Only hashes are shuffled and stored, never plaintext secrets.

Null text is treated as empty, and long text is scanned in full. Spans of different kinds may
overlap. Each row gets the spans of its own text, even if its ID is null or duplicated. Other
columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.corpus import pack_row_struct, document_key, text_or_empty
from careloom.llm.expressions import bind, find_matches, mask_spans
from careloom.operators.joins import join_size_aware
from careloom.session import stage_to_parquet


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret. ``group`` captures the secret, which comes last in the match.

    Matches from ``base`` detectors are always reported; others only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False
    # Optional prefilter: run the regex only on text containing one of these substrings.
    clues: tuple[str, ...] = ()


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
        clues=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True, clues=("AKIA",)),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    # Documented token prefixes for common code, chat, payment and cloud services.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|npm_|hf_|AIza)[\w-]{20,}",
        clues=("_", "-", "AIza"),
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", clues=("eyJ",)),
    Detector("bearer", r"[Bb]earer ([\w.~+/=-]{20,})", group=1, clues=("earer ",)),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1, clues=("://",)),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+-----END [A-Z ]+-----",
        clues=("PRIVATE KEY",),
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

# Common placeholder values used instead of real secrets.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your|redacted|password|x{5}|0{8}|12345678"
    r"|\$\{|^<"
)


def find_secret_candidates(
    docs: DataFrame, owner_col: str, repository_col: str
) -> DataFrame:
    """Return each row's ``document`` key, ``owner``, ``repository`` and detected ``candidates``."""
    text = text_or_empty()
    detections = [
        _detect(text, detector, rank) for rank, detector in enumerate(DETECTORS)
    ]
    return docs.select(
        document_key().alias("document"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        F.concat(*detections).alias("candidates"),
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``owners`` and ``repositories`` for each secret ``digest``.

    Each step partially aggregates before the shuffle, so a very common secret causes no task skew.
    """
    return (
        candidates.select(
            F.explode("candidates.digest").alias("digest"), "owner", "repository"
        )
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``document`` key and secret ``spans`` sorted by start and kind.

    A span covers only the secret. The full match, including the variable name in an assignment,
    begins at ``match_start``. The ``verdict`` is:

    - ``example`` if the secret appears under at least ``min_example_owners`` owners and in at
      least ``min_example_repos`` repositories;
    - otherwise ``weak`` if it is a placeholder or has under ``min_entropy`` bits per character;
    - otherwise ``live``.

    Null owners count as a single owner, and likewise for repositories. Duplicate rows do not
    affect the counts but are preserved in the output.
    """
    candidates = stage_to_parquet(
        find_secret_candidates(docs, owner_col, repository_col)
    )
    matches = candidates.select("document", F.inline("candidates")).distinct()
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repos
    )
    is_weak = F.col("placeholder") | (F.col("entropy") < min_entropy)
    evidence_cols = "verdict", "owners", "repositories", "digest"
    span = F.struct(
        "start", "rank", "kind", "end", "base", *evidence_cols, "match_start"
    )
    spans = stage_to_parquet(
        join_size_aware(
            matches,
            stage_to_parquet(count_owners_and_repositories(candidates)),
            ["digest"],
        )
        .withColumn(
            "verdict",
            F.when(is_example, "example").when(is_weak, "weak").otherwise("live"),
        )
        .filter(F.col("base") | (F.col("verdict") == "live"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    output_spans = F.coalesce(
        F.transform("spans", lambda s: s.dropFields("rank")), F.array()
    )
    return join_size_aware(
        candidates.select("document"), spans, ["document"], "left"
    ).select("document.doc_id", "document", output_spans.alias("spans"))


def expand_to_full_matches(spans: Column) -> Column:
    """Expand base spans to their full regex match, then sort all spans by start and kind."""
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def expand_span(span: Column) -> Column:
        return F.struct(
            F.when(span["base"], span["match_start"])
            .otherwise(span["start"])
            .alias("start"),
            F.array_position(kinds, span["kind"]).alias("rank"),
            *(span[name].alias(name) for name in ("kind", "end", "base", "verdict")),
        )

    return F.sort_array(F.transform(spans, expand_span))


def redact_secrets(
    docs: DataFrame, scan: DataFrame, keep_examples: bool = True
) -> DataFrame:
    """Replace the secrets in the scanned documents with ``[KIND]``. Null text stays null."""
    to_redact = F.filter(
        "spans", lambda s: (s["verdict"] != "example") | F.lit(not keep_examples)
    )
    spans = scan.select("document", to_redact.alias("spans")).filter(
        F.size("spans") > 0
    )
    joined = join_size_aware(
        pack_row_struct(docs, document=document_key()),
        stage_to_parquet(spans.distinct()),
        ["document"],
        "left",
    )
    redacted = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        mask_spans(F.col("row.text"), F.col("spans"))
    )
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _detect(text: Column, detector: Detector, rank: int) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        # The capture group is always the last occurrence of the secret within the match.
        end = match["end"] - (
            F.position(F.reverse(secret), F.reverse(match["value"])) - 1
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(detector.base).alias("base"),
            (end - F.length(secret)).alias("start"),
            end.alias("end"),
            match["start"].alias("match_start"),
            F.sha2(secret, 256).alias("digest"),
            _entropy(secret).alias("entropy"),
            secret.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
        )

    def extract_candidate(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], detector.pattern, detector.group)
        return bind(secret, lambda bound_secret: build_candidate(match, bound_secret))

    prefilter = (
        F.exists(F.lit(list(detector.clues)), text.contains) if detector.clues else None
    )
    candidates = F.transform(
        find_matches(text, detector.pattern, prefilter), extract_candidate
    )
    return F.filter(candidates, lambda c: c["end"] - c["start"] >= detector.min_length)


def _entropy(secret: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(secret, character)) / F.length(secret)
        return acc - probability * F.log2(probability)

    characters = F.regexp_extract_all(secret, F.lit("(?s)."), 0)
    return F.aggregate(F.array_distinct(characters), F.lit(0.0), add_entropy_term)
